"""Encode and decode WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

import gzip
import string
import uuid
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
# WARC requires a target URI, so pages without a URL use this placeholder.
_PLACEHOLDER_URL = "about:invalid"


def encode_record(page: dict, date: str, compression_level: int) -> bytes:
    """Encode a page as a gzipped WARC record.

    The page must have ``page_id``, ``url``, ``payload``, ``payload_digest`` and ``refers_to``.
    """
    digest = page["payload_digest"]
    refers_to = page["refers_to"]
    block = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + (
        page["payload"] if refers_to is None else b""
    )
    fields = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF,
        compression_level,
        mtime=0,
    )


def decode_record(member: bytes) -> dict:
    """Decode a gzip member written by ``encode_record``.

    ``payload`` is None for revisit records. Corrupt data fails the gzip checksum and raises.
    """
    header, _, body = gzip.decompress(member).partition(_DOUBLE_CRLF)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(_DOUBLE_CRLF)[2]
    return {
        "page_id": _parse_optional_int(fields.get("Page-ID")),
        "target_uri": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if fields["WARC-Type"] == RESPONSE else None,
    }


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
