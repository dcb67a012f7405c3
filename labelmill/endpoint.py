"""HTTP client used by the API sink and the chat categorizer."""

import base64
import http.client
import time
import urllib.request
from collections.abc import Mapping
from email.utils import mktime_tz, parsedate_tz
from typing import NamedTuple, Protocol
from urllib.parse import unquote, urlsplit

from labelmill.errors import SettingsError, require_at_least, require_non_blank

DEFAULT_TIMEOUT_SECONDS = 30


class Response(NamedTuple):
    """An HTTP response. ``status_code`` is None if no response was received."""

    status_code: int | None
    text: str = ""
    #: Seconds to wait before retrying, if the service specified a delay.
    retry_after: float | None = None

    @property
    def accepted(self) -> bool:
        return self.status_code is not None and 200 <= self.status_code <= 299

    def unless_rate_limited(self) -> "Response":
        """Return this response, or raise ``RateLimited`` on a 429 or on a 503 with Retry-After."""
        if self.status_code == 429 or (
            self.status_code == 503 and self.retry_after is not None
        ):
            raise RateLimited(self)
        return self


class RateLimited(ConnectionError):
    """The service throttled a request. Jobs wait and retry without counting it as an attempt."""

    def __init__(self, response: Response):
        super().__init__(
            f"the service answered {response.status_code}: {response.text}"
        )
        self.response = response


class Endpoint(Protocol):
    """Interface for an endpoint that accepts JSON POST requests."""

    def post(self, body: str, headers: Mapping[str, str] | None = None) -> Response: ...


class HttpEndpoint:
    """Posts JSON to one URL. Each task gets its own copy, which reuses one connection for all its batches.

    Redirects are returned rather than followed, so the token is never sent to another host. The executor's
    ``http_proxy``, ``https_proxy`` and ``no_proxy`` environment variables are respected.
    """

    def __init__(
        self,
        base_url: str,
        path: str,
        token: str | None = None,
        timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS,
    ):
        require_non_blank(base_url=base_url, path=path)
        require_at_least(1, timeout_seconds=timeout_seconds)
        self.url = f"{base_url.strip().rstrip('/')}/{path.strip().lstrip('/')}"
        self.timeout_seconds = timeout_seconds
        self._parts = urlsplit(self.url)
        if self._parts.scheme not in ("http", "https") or not self._parts.hostname:
            raise SettingsError(
                f"base_url must start with http:// or https:// and a host, not {base_url!r}"
            )
        self._headers = {"Content-Type": "application/json"}
        if token and token.strip():
            self._headers["Authorization"] = f"Bearer {token.strip()}"
        self._connection = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_connection": None}

    def post(self, body: str, headers: Mapping[str, str] | None = None) -> Response:
        """POST the body and return the response regardless of status. Connection errors are raised."""
        if self._connection is None:
            self._connect()
        try:
            self._connection.request(
                "POST",
                self._resource,
                body.encode(),
                {**self._sent_headers, **(headers or {})},
            )
            raw_response = self._connection.getresponse()
            text = raw_response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            self._connection.close()
            self._connection = None
            raise
        response = Response(raw_response.status, text)
        return (
            response
            if response.accepted
            else response._replace(
                retry_after=_parse_retry_after(raw_response.getheader("Retry-After"))
            )
        )

    def _connect(self) -> None:
        target = self._parts
        is_https = self._parts.scheme == "https"
        connection_cls = (
            http.client.HTTPSConnection if is_https else http.client.HTTPConnection
        )
        self._resource, self._sent_headers = (
            target._replace(scheme="", netloc="").geturl(),
            self._headers,
        )
        proxy_url = urllib.request.getproxies().get(target.scheme)
        if not proxy_url or urllib.request.proxy_bypass(target.netloc):
            self._connection = connection_cls(
                target.hostname, target.port, timeout=self.timeout_seconds
            )
            return

        proxy = urlsplit(proxy_url if "://" in proxy_url else f"http://{proxy_url}")
        proxy_headers = {}
        if proxy.username:
            credentials = unquote(f"{proxy.username}:{proxy.password or ''}")
            proxy_headers["Proxy-Authorization"] = (
                f"Basic {base64.b64encode(credentials.encode()).decode()}"
            )
        self._connection = connection_cls(
            proxy.hostname,
            proxy.port or http.client.HTTP_PORT,
            timeout=self.timeout_seconds,
        )
        if is_https:
            self._connection.set_tunnel(target.hostname, target.port, proxy_headers)
        else:
            self._resource, self._sent_headers = self.url, self._headers | proxy_headers


def _parse_retry_after(retry_after: str | None) -> float | None:
    """Parse a Retry-After header, either a number of seconds or an HTTP date, into a delay in seconds."""
    if retry_after and retry_after.strip().isdecimal():
        return float(retry_after)
    retry_at = parsedate_tz(retry_after)
    return max(0.0, mktime_tz(retry_at) - time.time()) if retry_at else None
