"""HTTP API sink that posts rows in numbered batches, with retries and dead-letter handling.

Spark encodes the rows and builds the request bodies; Python only passes them to the sender. Delivery is at least once:
when a lost task is retried, it resends its batches with the same rows and batch keys.
"""

import functools
import logging
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from labelmill.endpoint import RateLimited, Response
from labelmill.errors import LoadAborted
from labelmill.functions.encoding import to_json_safe
from labelmill.functions.json_text import to_json_text
from labelmill.operators.batching import (
    BatchPolicy,
    collect_batches_round_robin,
    with_batch_index,
)
from labelmill.operators.columns import normalize_names, find_shadowed_columns
from labelmill.operators.ordering import ROW_NO, add_row_numbers, get_numbered_row_count
from labelmill.operators.sending import BatchDispatcher, StopSignal, create_stop_signal
from labelmill.sinks.base import LoadFailure, LoadResult
from labelmill.sinks.files import JsonLinesSink
from labelmill.sinks.senders import PostRequest, Sender
from labelmill.stores.run_state import RunState

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"
MAX_REPORTED_FAILURES = 5
DEFAULT_LOAD_POLICY = BatchPolicy(batch_size=10, max_attempts=4, pause_seconds=2)
POST_LOG_SCHEMA = """batch_index bigint, batch_key string, n_rows bigint, outcome string, attempts int, status_code int,
    response string, refused_body string"""

_log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = pa.schema(
    {
        "outcome": pa.string(),
        "attempts": pa.int32(),
        "status_code": pa.int32(),
        "response": pa.string(),
        "refused_body": pa.string(),
    }
)


@dataclass(frozen=True)
class ApiSink:
    """Posts rows with normalized keys as ``{"rows": [...]}`` request bodies, with batches numbered in row order.

    A batch that exhausts its retries aborts the load unless ``dead_letter_path`` is set. In that case its rows are
    written there as JSON Lines, overwriting those from earlier loads, and the load continues.
    """

    sender: Sender
    policy: BatchPolicy = DEFAULT_LOAD_POLICY
    dead_letter_path: str | None = None
    #: Prefix for batch keys. Defaults to a new UUID for each load.
    load_key: str | None = None
    #: Persists the request bodies and post log, so a rerun only posts batches that haven't been accepted.
    state: RunState | None = None

    keeps_order = True

    def check(self, df: DataFrame) -> None:
        encoded = self.encode(df)
        if self.dead_letter_path:
            JsonLinesSink(self.dead_letter_path).check(encoded)

    def encode(self, df: DataFrame) -> DataFrame:
        return to_json_safe(normalize_names(df.drop(ROW_NO)))

    def load(self, df: DataFrame) -> LoadResult:
        self.check(df)
        if shadowed_columns := find_shadowed_columns(df.columns):
            _log.warning(
                "not delivered, as a later column has the same API key: %s",
                ", ".join(shadowed_columns),
            )
        continue_on_failure = bool(self.dead_letter_path)
        dispatcher = build_post_dispatcher(
            self.sender,
            self.policy,
            None if continue_on_failure else create_stop_signal(df.sparkSession),
        )
        if self.state:
            result = load_result(
                *dispatcher.resume(self.state, lambda: self._bodies(df)[0])
            )
        else:
            result = load_result(*dispatcher.run(*self._bodies(df)))
        if continue_on_failure:
            rejected_rows = F.from_json("refused_body", "rows array<string>")["rows"]
            dead_letters = result.post_log.where(F.col("outcome") == FAILED).select(
                F.explode(rejected_rows)
            )
            JsonLinesSink(self.dead_letter_path).load_lines(dead_letters)
        elif result.failures:
            raise LoadAborted(*result.failures[0], result)
        return result

    def _bodies(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return the batches (index, key, size and body), partitioned round-robin across tasks, and the row count."""
        encoded = to_json_safe(normalize_names(df, keep=[ROW_NO]))
        numbered = encoded if ROW_NO in encoded.columns else add_row_numbers(encoded)
        row_structs = numbered.select(
            ROW_NO, F.struct(numbered.drop(ROW_NO).columns).alias("rows")
        )
        n_rows = get_numbered_row_count(numbered)
        n_tasks = self.policy.task_count(df.sparkSession, n_rows)
        batches = collect_batches_round_robin(
            with_batch_index(row_structs, self.policy.batch_size),
            ["batch_index"],
            ROW_NO,
            n_tasks,
        )
        return (
            batches.select(
                "batch_index",
                *build_body_columns(F.lit(self.load_key or uuid.uuid4().hex)),
            ),
            n_rows,
        )


def build_body_columns(load_key: Column) -> Sequence[Column]:
    """Build ``batch_key``, ``n_rows`` and ``body`` from a batch's ``batch_index`` and ``rows`` array of structs."""
    return [
        F.concat_ws(
            "-", load_key.cast("string"), F.col("batch_index").cast("string")
        ).alias("batch_key"),
        F.array_size("rows").cast("bigint").alias("n_rows"),
        to_json_text(F.struct("rows")).alias("body"),
    ]


def build_post_dispatcher(
    sender: Sender, policy: BatchPolicy, stop: StopSignal | None = None
) -> BatchDispatcher:
    """Build a dispatcher that posts batches. Its post log is the input with ``body`` replaced by outcome columns."""
    partition_fn = functools.partial(
        _post_partition, sender=sender, policy=policy, stop=stop
    )

    def post_batches(batches: DataFrame) -> DataFrame:
        schema = StructType(
            [*batches.drop("body").schema, *from_arrow_schema(_OUTCOME_SCHEMA)]
        )
        return batches.sortWithinPartitions("batch_index").mapInArrow(
            partition_fn, schema
        )

    is_loaded = F.col("outcome") == LOADED
    is_failed = F.col("outcome") == FAILED
    metrics = {
        "total_records": F.zeroifnull(F.sum("n_rows")),
        "loaded_records": F.zeroifnull(F.sum(F.when(is_loaded, F.col("n_rows")))),
        "failed_records": F.zeroifnull(F.sum(F.when(is_failed, F.col("n_rows")))),
        "failed_batches": F.count_if(is_failed),
    }
    return BatchDispatcher(["batch_key"], post_batches, is_loaded, policy, metrics)


def load_result(post_log: DataFrame, metrics: dict) -> LoadResult:
    """Build a ``LoadResult`` from a dispatcher's post log and metrics, including the first few failures."""
    is_failed = F.col("outcome") == FAILED
    failures = []
    if metrics["failed_batches"]:
        reason = F.concat_ws(" ", F.col("status_code").cast("string"), "response")
        failures = (
            post_log.where(is_failed)
            .select("batch_index", "attempts", reason)
            .orderBy("batch_index")
        )
        failures = failures.take(MAX_REPORTED_FAILURES)
    return LoadResult(
        "http",
        **metrics,
        failures=tuple(LoadFailure(*row) for row in failures),
        post_log=post_log,
    )


def _post_partition(
    chunks: Iterator[pa.RecordBatch],
    sender: Sender,
    policy: BatchPolicy,
    stop: StopSignal | None,
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        outcomes = []
        for batch in chunk.select(["batch_key", "batch_index", "body"]).to_pylist():
            is_skipped = stop and stop.stops(batch["batch_index"])
            outcomes.append(
                {"outcome": SKIPPED, "attempts": 0}
                if is_skipped
                else _send_batch(sender, batch, policy)
            )
            if stop and outcomes[-1]["outcome"] == FAILED:
                stop.report(batch["batch_index"])
        metadata = chunk.drop_columns("body")
        results = pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA)
        yield pa.RecordBatch.from_arrays(
            metadata.columns + results.columns,
            metadata.column_names + results.column_names,
        )


def _send_batch(sender: Sender, batch: dict, policy: BatchPolicy) -> dict:
    for attempt in policy.attempts():
        request = PostRequest(attempt=attempt, **batch)
        try:
            response = policy.patiently(lambda: sender(request).unless_rate_limited())
        except RateLimited as rate_limit_error:
            response = rate_limit_error.response
        except Exception as error:
            response = Response(None, f"{type(error).__name__}: {error}")
        if response.accepted:
            break
    outcome = {
        "attempts": attempt,
        "status_code": response.status_code,
        "response": response.text,
    }
    return outcome | (
        {"outcome": LOADED}
        if response.accepted
        else {"outcome": FAILED, "refused_body": batch["body"]}
    )
