"""Fakes for the model, API and database, used to run jobs and simulate failures offline."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.categorizers.protocol import BatchRequest, Categorizer, format_reply
from labelmill.categorizers.rules import RuleCategorizer
from labelmill.endpoint import Response
from labelmill.functions.labels import MAX_LABEL_WORDS
from labelmill.operators.frames import union_all
from labelmill.sinks.api import LOADED
from labelmill.sinks.senders import PostRequest
from labelmill.sources.base import Source


@dataclass(frozen=True)
class LengthLimitedCategorizer(RuleCategorizer):
    """Simulates a small context window: fails any request with an oversized value, without identifying the value."""

    max_length: int = 2000

    def __call__(self, request: BatchRequest) -> str:
        if any(len(value) > self.max_length for value in request.raw_values):
            raise OverflowError("the request is too long")
        return super().__call__(request)


@dataclass(frozen=True)
class LongLabelCategorizer:
    """Echoes each value as its label, truncating it on correction requests unless the value exceeds ``max_length``."""

    max_length: int = 2000

    def __call__(self, request: BatchRequest) -> str:
        def build_label(value: str) -> str:
            should_truncate = request.correction and len(value) <= self.max_length
            return (
                " ".join(value.split()[:MAX_LABEL_WORDS]) if should_truncate else value
            )

        return format_reply(
            request.column_name,
            ((value, [build_label(value)]) for value in request.raw_values),
        )


@dataclass(frozen=True)
class FirstWordCategorizer:
    """Labels each value with its first word and fails any request containing the value ``fails_on``."""

    fails_on: str | None = None

    def __call__(self, request: BatchRequest) -> str:
        if self.fails_on in request.raw_values:
            raise TimeoutError("the model gave no answer")
        return format_reply(
            request.column_name,
            ((value, value.split()[:1]) for value in request.raw_values),
        )


@dataclass(frozen=True)
class OfflineDatabase:
    """Fake database reader backed by another source. Like a real one, it doesn't preserve order within a partition."""

    tables: Source

    def column_names(self, sql: str) -> list[str]:
        return self.tables.query(sql).columns

    def read(self, sql: str, predicates: Sequence[str] = ()) -> DataFrame:
        df = self.tables.query(sql)
        unordered_partitions = (
            df.filter(predicate).sortWithinPartitions(F.hash(*df.columns))
            for predicate in predicates
        )
        return union_all(unordered_partitions) if predicates else df


@dataclass(frozen=True)
class OfflineChatEndpoint:
    """Fake chat completions endpoint that wraps a categorizer's output in the service's response format."""

    model: Categorizer = RuleCategorizer()

    def post(self, body: str, headers: Mapping[str, str] | None = None) -> Response:
        _system_message, user_message, *corrections = json.loads(body)["messages"]
        reply = self.model(
            BatchRequest(
                **json.loads(user_message["content"]), correction=bool(corrections)
            )
        )
        return Response(
            200,
            json.dumps(
                {"choices": [{"message": {"role": "assistant", "content": reply}}]}
            ),
        )


@dataclass(frozen=True)
class EchoSender:
    """Echoes each request body so the post log records it. Returns 503 for requests matching ``refuse``."""

    refuse: Callable[[PostRequest], bool] | None = None

    def __call__(self, post: PostRequest) -> Response:
        return (
            Response(503, "refused")
            if self.refuse and self.refuse(post)
            else Response(200, post.body)
        )


def exceeds_max_length(key: str, max_length: int) -> Callable[[PostRequest], bool]:
    """Return a predicate matching requests in which any row's ``key`` value exceeds the target column's length limit."""
    return lambda post: any(
        len(row[key] or "") > max_length for row in json.loads(post.body)["rows"]
    )


def get_posted_rows(post_log: DataFrame, schema: str, *log_columns: str) -> DataFrame:
    """Return the rows an ``EchoSender`` accepted or rejected, with ``log_columns`` and their ``row_index`` in the body."""
    body = F.from_json(
        F.coalesce("refused_body", "response"),
        f"rows array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    exploded = post_log.select(
        *log_columns, F.posexplode(body["rows"]).alias("place", "row")
    )
    return exploded.select(
        "row.*", *log_columns, (F.col("place") + 1).alias("row_index")
    )


def get_accepted_rows(post_log: DataFrame, schema: str, *log_columns: str) -> DataFrame:
    """Return the result of ``get_posted_rows`` for accepted batches only."""
    return get_posted_rows(
        post_log.filter(F.col("outcome") == LOADED), schema, *log_columns
    )
