"""Pluggable senders that post a single request body to an API from inside a Spark task."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from labelmill.endpoint import Endpoint, Response

IDEMPOTENCY_KEY_HEADER = "Idempotency-Key"


class PostRequest(NamedTuple):
    """A single attempt to post a batch. All retries, including Spark task retries, use the same key and body."""

    batch_key: str
    batch_index: int
    attempt: int
    body: str


#: Returns the API response or raises. Must be picklable because it is sent to the executors.
Sender = Callable[[PostRequest], Response]


@dataclass(frozen=True)
class HttpSender:
    """Posts each body with its batch key in the idempotency header so the receiver can deduplicate batches."""

    endpoint: Endpoint

    def __call__(self, post: PostRequest) -> Response:
        return self.endpoint.post(post.body, {IDEMPOTENCY_KEY_HEADER: post.batch_key})
