"""Record jobs: convert ID/value pairs into categorized records, deliver them, and replay dead letters."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.categorizers.protocol import Categorizer, get_model_name
from labelmill.functions.encoding import LOAD_ENCODING
from labelmill.functions.times import format_iso_timestamp
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.categorize import (
    BATCH_KEY,
    TABLE_POLICY,
    CategorizationResult,
    OnFailure,
    categorize_values,
)
from labelmill.operators.columns import TargetColumn
from labelmill.operators.mappings import RECORD_COLUMNS, label_records
from labelmill.operators.ordering import get_latest_per_key, sort_rows
from labelmill.operators.values import extract_raw_records
from labelmill.plans.delivery import CATEGORIZE_STEP, LOAD_STEP, Extract, make_resumable
from labelmill.sinks.api import MAX_REPORTED_FAILURES
from labelmill.sinks.base import LoadResult, Sink
from labelmill.sources.record_files import quarantine_bad_lines
from labelmill.stores.run_state import RunState
from labelmill.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class RecordRunSummary:
    """Summary of a record job run."""

    total_input_rows: int
    categorization: CategorizationResult
    load_result: LoadResult

    def to_dict(self) -> dict:
        """Return the totals as a JSON-serializable dict. ``total_errors`` counts failed model and load batches."""
        result = self.categorization
        model_errors = (
            result.errors().orderBy(*BATCH_KEY).take(MAX_REPORTED_FAILURES)
            if result.failed_batches
            else []
        )
        return {
            "total_input_rows": self.total_input_rows,
            "total_distinct_values": self.categorization.total_values,
            "total_categorized_records": self.load_result.total_records,
            "total_errors": self.categorization.failed_batches
            + self.load_result.failed_batches,
            "model_errors": [error.asDict() for error in model_errors],
            "load_result": self.load_result.to_dict(),
        }


def run_record_etl(
    extract: Extract,
    sink: Sink,
    categorizer: Categorizer,
    policy: BatchPolicy = TABLE_POLICY,
    categorized_at: datetime | None = None,
    on_failure: OnFailure = OnFailure.RECORD,
    state: RunState | None = None,
) -> RecordRunSummary:
    """Categorize the rows that have an ID and a value, and deliver one six-field record for each.

    Records whose value was in a failed batch are skipped. If every batch fails, the job raises
    ``CategorizationAborted`` before writing to the sink. API sinks receive records sorted by ID and value. With
    ``state``, a rerun resumes the job; failed model batches are retried only if the load batches are not yet planned.
    """
    target = TargetColumn(extract.value_column)
    records_df = extract_raw_records(
        extract.limited(), extract.id_column, target.name, extract.name
    )
    sink.check(records_df.drop("source_id"))
    if state:
        records_df = state.keep("records", lambda: records_df)
    elif not extract.can_read_twice:
        records_df = materialize(records_df)
    counts_df = records_df.groupBy(
        F.lit(target.name).alias("column_name"), "raw_value"
    ).count()
    values_df, metrics = materialize_with_metrics(
        counts_df, records=F.zeroifnull(F.sum("count"))
    )
    categorize_state = state and state.step(
        CATEGORIZE_STEP, is_closed=state.step(LOAD_STEP).has("batches")
    )
    categorization = categorize_values(
        values_df, [target], categorizer, policy, on_failure, categorize_state
    )
    if categorization.failed_batches == categorization.total_batches:
        categorization.require_success()
    mappings_df = categorization.mappings().withColumn(
        "model_name", F.lit(get_model_name(categorizer))
    )
    categorized_df = label_records(records_df, mappings_df, categorized_at)
    if sink.keeps_order:
        categorized_df = sort_rows(categorized_df, "source_id", "raw_value")
    result = make_resumable(sink, state).load(categorized_df.select(*RECORD_COLUMNS))
    return RecordRunSummary(metrics["records"], categorization, result)


def replay_dead_letters(
    lines_df: DataFrame, sink: Sink, quarantine_path: str
) -> LoadResult:
    """Redeliver dead-lettered records, deduplicated to the latest per event and sorted lexicographically by event ID.

    ``lines_df`` must have a ``line_text`` column; an optional ``line_id`` breaks ties on ``categorized_at``. Lines that
    are not valid records are written to ``quarantine_path`` instead.
    """
    order_by = (
        ["categorized_at", "line_id"]
        if "line_id" in lines_df.columns
        else ["categorized_at"]
    )
    valid_df = (
        quarantine_bad_lines(lines_df, quarantine_path)
        .filter("is_valid")
        .drop("is_valid", "bad_line")
    )
    latest_df = get_latest_per_key(valid_df, ["source_event_id"], order_by)
    formatted_df = latest_df.withColumn(
        "categorized_at",
        F.concat(
            format_iso_timestamp(F.col("categorized_at")),
            F.lit(LOAD_ENCODING.utc_suffix),
        ),
    )
    return sink.load(formatted_df.select(*RECORD_COLUMNS).orderBy("source_event_id"))
