"""Label distinct values in batches, with validation, retries and at most one correction call per attempt.

Spark numbers the values and partitions the batches; only the categorizer call runs in Python. A failed batch is
returned as a row instead of raising, because a task retry would repeat all of that task's successful calls.
"""

import enum
import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from labelmill.categorizers.protocol import (
    LONG_LABEL,
    OK,
    BatchRequest,
    Categorizer,
    ParsedReply,
    read_reply,
)
from labelmill.errors import CategorizationAborted, SettingsError
from labelmill.operators.batching import (
    BatchPolicy,
    collect_batches_round_robin,
    with_batch_index,
)
from labelmill.operators.columns import TargetColumn, validate_target_columns
from labelmill.operators.frames import create_small_dataframe
from labelmill.operators.ordering import (
    ROW_NO,
    get_latest_per_key,
    add_row_numbers,
    get_numbered_row_count,
)
from labelmill.operators.sending import BatchDispatcher, StopSignal, create_stop_signal
from labelmill.operators.values import VALUE_KEY, unpivot_text_values
from labelmill.stores.run_state import RunState

ERROR = "error"
SKIPPED = "skipped"
BATCH_KEY = ("column_name", "batch_index")
#: Full-table jobs use a larger batch size than the default policy.
TABLE_POLICY = BatchPolicy(batch_size=100)
#: Maximum request bytes a task holds as Python objects before yielding outcomes. A single batch may exceed this.
CHUNK_BYTES = 256 << 10

_LABELS_TYPE = pa.list_(pa.string())
_OUTCOME_ARROW_SCHEMA = pa.schema(
    {
        "column_name": pa.string(),
        "batch_index": pa.int64(),
        "splits": pa.int32(),
        "raw_values": pa.list_(pa.string()),
        "labels": pa.list_(_LABELS_TYPE),
        "unrequested": pa.list_(
            pa.struct({"raw_value": pa.string(), "labels": _LABELS_TYPE})
        ),
        "column_description": pa.string(),
        "status": pa.string(),
        "attempts": pa.int32(),
        "calls": pa.int32(),
        "error_type": pa.string(),
        "error_message": pa.string(),
    }
)
#: One row per batch, or per sub-batch after a split. ``labels`` is aligned by index with ``raw_values``.
OUTCOME_SCHEMA = from_arrow_schema(_OUTCOME_ARROW_SCHEMA)


class OnFailure(enum.StrEnum):
    """How to handle a batch that has exhausted its retries."""

    #: Record the error and continue, leaving the batch's values unlabelled.
    RECORD = "record"
    #: Stop sending requests and raise ``CategorizationAborted``.
    ABORT = "abort"
    #: Bisect the batch recursively until only the values that cause the failure remain unlabelled.
    SPLIT = "split"


@dataclass(frozen=True)
class CategorizationResult:
    """The materialized outcomes of a run. Evaluating its DataFrames never calls the categorizer again."""

    outcomes: DataFrame
    targets: Sequence[TargetColumn]
    total_values: int
    total_batches: int
    failed_batches: int
    unrequested_values: int
    #: Column name, batch index, attempts and error message of the failed batch with the lowest key.
    first_failure: tuple | None

    def require_success(self) -> None:
        """Raise ``CategorizationAborted`` if any batch has failed."""
        if self.first_failure:
            raise CategorizationAborted(*self.first_failure, self.total_batches)

    def values(self) -> DataFrame:
        """Return one row per requested value with its call's outcome. ``labels`` is null if the call failed."""
        return explode_requested_values(self.outcomes)

    def mappings(self) -> DataFrame:
        """Return ``labels`` per column and value. If several batches labelled a value, use the latest batch."""
        requested = (
            self.values()
            .where(F.col("status") == OK)
            .select(*VALUE_KEY, "batch_index", "labels")
        )
        if not self.unrequested_values:
            return requested
        unrequested = self.outcomes.select(*BATCH_KEY, F.inline("unrequested"))
        return get_latest_per_key(
            requested.unionByName(unrequested), VALUE_KEY, ["batch_index"]
        )

    def batches(self) -> DataFrame:
        """Return one row per batch with its size, status, attempts, calls and last error."""
        batch_size = F.array_size("raw_values").alias("n_values")
        return self.outcomes.select(
            *BATCH_KEY, batch_size, "status", "attempts", "calls", "error_message"
        )

    def errors(self) -> DataFrame:
        """Return one row per failed batch. ``error_type`` is the reply's validation error or the exception class."""
        return self.outcomes.where(F.col("status") == ERROR).select(
            *BATCH_KEY, "error_type", "error_message"
        )

    def report(self) -> DataFrame:
        """Summarize each target column, even if empty: its hint, first successful batch's description and counts."""
        is_ok = F.col("status") == OK
        hints = [(target.name, target.hint) for target in self.targets]
        targets = create_small_dataframe(
            self.outcomes.sparkSession, hints, "column_name string, column_hint string"
        )
        return (
            self.outcomes.unionByName(targets, allowMissingColumns=True)
            .groupBy("column_name")
            .agg(
                F.max("column_hint").alias("column_hint"),
                F.min_by(
                    "column_description", F.when(is_ok, F.col("batch_index"))
                ).alias("column_description"),
                F.zeroifnull(F.sum(F.array_size("raw_values"))).alias("total_values"),
                F.zeroifnull(F.sum(F.array_size("labels"))).alias("labelled_values"),
                F.count_if(is_ok).alias("ok_batches"),
                F.count_if(~is_ok).alias("error_batches"),
            )
        )


def categorize_columns(
    df: DataFrame,
    targets: Iterable[TargetColumn | str],
    categorizer: Categorizer,
    policy: BatchPolicy = BatchPolicy(),
    on_failure: OnFailure = OnFailure.RECORD,
    allow_any_type: bool = False,
    source_name: str = "the source",
    state: RunState | None = None,
) -> CategorizationResult:
    """Categorize each distinct value of the target columns once, using a single scan of the input."""
    targets = validate_target_columns(targets)
    values = unpivot_text_values(
        df, [target.name for target in targets], allow_any_type, source_name
    ).distinct()
    return categorize_values(values, targets, categorizer, policy, on_failure, state)


def categorize_values(
    values: DataFrame,
    targets: Sequence[TargetColumn],
    categorizer: Categorizer,
    policy: BatchPolicy = BatchPolicy(),
    on_failure: OnFailure = OnFailure.RECORD,
    state: RunState | None = None,
) -> CategorizationResult:
    """Eagerly categorize distinct (``column_name``, ``raw_value``) pairs and materialize the outcomes.

    With ``state``, batches and outcomes are checkpointed so a later run sends only batches that haven't succeeded.
    """
    if state and on_failure == OnFailure.SPLIT:
        raise SettingsError("batches that may be split cannot be resumed")
    is_error = F.col("status") == ERROR
    totals = {
        "total_values": F.zeroifnull(F.sum(F.array_size("raw_values"))),
        "total_batches": F.count("*"),
        "failed_batches": F.count_if(is_error),
        "unrequested_values": F.zeroifnull(F.sum(F.array_size("unrequested"))),
        "first_failure": F.min(
            F.when(is_error, F.struct(*BATCH_KEY, "attempts", "error_message"))
        ),
    }
    stop = (
        create_stop_signal(values.sparkSession)
        if on_failure == OnFailure.ABORT
        else None
    )
    send_requests = functools.partial(
        call_categorizer,
        categorizer=categorizer,
        policy=policy,
        may_split=on_failure == OnFailure.SPLIT,
        stop=stop,
    )
    # Include the values in the key because the sub-batches of a split batch share its index.
    dispatcher = BatchDispatcher(
        (*BATCH_KEY, "raw_values"), send_requests, F.col("status") == OK, policy, totals
    )
    if state:
        outcomes, totals = dispatcher.resume(
            state, lambda: plan_requests(values, targets, policy)
        )
    else:
        numbered = _number_values(values)
        outcomes, totals = dispatcher.run(
            _build_batch_requests(numbered, targets, policy),
            get_numbered_row_count(numbered),
        )
    result = CategorizationResult(outcomes, targets, **totals)
    if on_failure == OnFailure.ABORT:
        result.require_success()
    return result


def plan_requests(
    values: DataFrame, targets: Sequence[TargetColumn], policy: BatchPolicy
) -> DataFrame:
    """Split each column's distinct values, in code-point order, into batches numbered from 1.

    Sorting groups similar values into the same call and makes batching deterministic across runs.
    """
    return _build_batch_requests(_number_values(values), targets, policy)


def call_categorizer(
    requests: DataFrame,
    categorizer: Categorizer,
    policy: BatchPolicy,
    may_split: bool = False,
    stop: StopSignal | None = None,
) -> DataFrame:
    """Return the outcomes of planned requests. Each evaluation repeats the calls, so materialize the result first."""
    process_batch = functools.partial(
        _process_batch, categorizer, policy=policy, may_split=may_split
    )
    process_partition = functools.partial(
        _categorize_partition, settle=process_batch, stop=stop
    )
    return requests.sortWithinPartitions(*BATCH_KEY).mapInArrow(
        process_partition, OUTCOME_SCHEMA
    )


def explode_requested_values(outcomes: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode batch outcomes into one row per requested value, keeping any ``extra_columns``."""
    return outcomes.select(
        *BATCH_KEY,
        *extra_columns,
        "status",
        "splits",
        F.array_size("raw_values").alias("call_values"),
        F.inline(F.arrays_zip("raw_values", F.coalesce("labels", F.array()))).alias(
            "raw_value", "labels"
        ),
    )


def _number_values(values: DataFrame) -> DataFrame:
    return add_row_numbers(
        values.select(*VALUE_KEY).orderBy(*VALUE_KEY), restart_at="column_name"
    )


def _build_batch_requests(
    numbered: DataFrame, targets: Sequence[TargetColumn], policy: BatchPolicy
) -> DataFrame:
    n_tasks = policy.task_count(numbered.sparkSession, get_numbered_row_count(numbered))
    batches = collect_batches_round_robin(
        with_batch_index(numbered, policy.batch_size), BATCH_KEY, ROW_NO, n_tasks
    )
    hints = F.create_map(
        [
            F.lit(part).cast("string")
            for target in targets
            for part in (target.name, target.hint)
        ]
    )
    return batches.select(
        *BATCH_KEY,
        hints[F.col("column_name")].alias("column_hint"),
        F.col("raw_value").alias("raw_values"),
    )


def _categorize_partition(
    chunks: Iterator[pa.RecordBatch],
    settle: Callable[[BatchRequest], Iterator[dict]],
    stop: StopSignal | None,
) -> Iterator[pa.RecordBatch]:
    for chunk in _split_large_chunks(chunks):
        outcomes = []
        for row in chunk.to_pylist():
            if stop and stop.stops(row["batch_index"], row["column_name"]):
                outcomes.append(row | {"status": SKIPPED})
                continue
            request = BatchRequest(
                row["column_name"], row["column_hint"], row["raw_values"]
            )
            outcomes += [row | outcome for outcome in settle(request)]
            if stop and outcomes[-1]["status"] == ERROR:
                stop.report(row["batch_index"], row["column_name"])
        yield pa.RecordBatch.from_pylist(outcomes, _OUTCOME_ARROW_SCHEMA)


def _split_large_chunks(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        if len(chunk) > 1 and chunk.nbytes > CHUNK_BYTES:
            midpoint = len(chunk) // 2
            yield from _split_large_chunks([chunk[:midpoint], chunk[midpoint:]])
        else:
            yield chunk


def _process_batch(
    categorizer: Categorizer,
    request: BatchRequest,
    policy: BatchPolicy,
    may_split: bool,
    splits: int = 0,
) -> Iterator[dict]:
    """Send a batch with retries and yield its outcome. On failure, bisect it recursively if ``may_split`` is set."""
    values, n_calls = request.raw_values, 0
    for attempt in policy.attempts():
        reply = _call_categorizer(categorizer, request, policy)
        n_calls += 1
        if reply.verdict == LONG_LABEL:
            reply = _call_categorizer(
                categorizer, request._replace(correction=True), policy
            )
            n_calls += 1
        if reply.verdict == OK:
            break

    outcome = {
        "raw_values": values,
        "splits": splits,
        "attempts": attempt,
        "calls": n_calls,
    }
    if reply.verdict == OK:
        labels_by_value = dict(reply.mappings)
        requested_values = {value.strip() for value in values}
        yield outcome | {
            "status": OK,
            "column_description": reply.column_description,
            "labels": [labels_by_value[value.strip()] for value in values],
            "unrequested": [
                mapping
                for mapping in reply.mappings
                if mapping.raw_value not in requested_values
            ],
        }
    elif may_split and len(values) > 1:
        midpoint = (len(values) + 1) // 2
        for half in (values[:midpoint], values[midpoint:]):
            yield from _process_batch(
                categorizer,
                request._replace(raw_values=half),
                policy,
                may_split,
                splits + 1,
            )
    else:
        yield outcome | {
            "status": ERROR,
            "error_type": reply.verdict,
            "error_message": reply.message,
        }


def _call_categorizer(
    categorizer: Categorizer, request: BatchRequest, policy: BatchPolicy
) -> ParsedReply:
    try:
        return read_reply(
            policy.patiently(lambda: categorizer(request)), request.raw_values
        )
    except Exception as error:
        return ParsedReply(type(error).__name__, str(error))
