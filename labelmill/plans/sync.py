"""Incremental API sync that posts only new and changed events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.errors import LoadAborted
from labelmill.functions.text import has_text, strip
from labelmill.functions.times import to_utc_ntz, timestamp_literal
from labelmill.operators.batching import with_batch_index
from labelmill.operators.joins import lookup_join
from labelmill.operators.load_log import LOAD_BATCH_KEY, is_accepted
from labelmill.operators.ordering import ROW_NO, get_latest_per_key, add_row_numbers
from labelmill.sinks.api import LOADED, ApiSink
from labelmill.sinks.base import LoadResult
from labelmill.stores.table import VERSION_COLUMN, IncrementalTable
from labelmill.workspace import materialize_with_metrics

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"

_LEDGER_SCHEMA = "source_event_id bigint, held_value string, delivered_at timestamp_ntz"


@dataclass(frozen=True)
class SyncSummary:
    """Counts of new, changed and unchanged events, and the load result for the new and changed ones."""

    new: int
    changed: int
    unchanged: int
    load_result: LoadResult


def sync_changes(
    events: DataFrame,
    manifest: DataFrame,
    attempts: DataFrame,
    sink: ApiSink,
    ledger_path: str,
) -> SyncSummary:
    """Post each event's latest value with its ``change_type``, unless it matches the value the API last accepted.

    The API's current state is derived from the ``manifest`` and ``attempts`` of earlier loads and from the ledger.
    Each sync appends its accepted records to the ledger, even if it aborts. Records are posted in id order and are
    never deleted.
    """
    ledger = IncrementalTable(
        events.sparkSession, ledger_path, _LEDGER_SCHEMA, _get_latest_deliveries
    )
    api_state = _get_latest_deliveries(
        _get_logged_deliveries(manifest, attempts).unionByName(ledger.unmerged())
    )
    change_type = F.when(F.col("held_value").isNull(), NEW).when(
        F.col("held_value") != F.col("raw_value"), CHANGED
    )
    compared, change_counts = materialize_with_metrics(
        _get_current_records(events)
        .join(api_state, "source_event_id", "left")
        .withColumn("change_type", change_type),
        **{
            kind: F.count_if(F.coalesce("change_type", F.lit(UNCHANGED)) == kind)
            for kind in (NEW, CHANGED, UNCHANGED)
        },
    )
    changes = add_row_numbers(
        compared.filter(F.col("change_type").isNotNull()).orderBy("source_event_id")
    )
    try:
        result = sink.load(
            changes.select(
                F.col("source_event_id").cast("string"),
                "raw_value",
                "change_type",
                ROW_NO,
            )
        )
    except LoadAborted as error:
        _update_ledger(ledger, changes, sink, error.result)
        raise
    _update_ledger(ledger, changes, sink, result)
    return SyncSummary(**change_counts, load_result=result)


def _get_current_records(events: DataFrame) -> DataFrame:
    records = events.filter(
        F.col("source_event_id").isNotNull() & has_text("raw_value")
    )
    stripped = records.select(
        "source_event_id", "ingested_at", strip("raw_value").alias("raw_value")
    )
    return get_latest_per_key(
        stripped, ["source_event_id"], ["ingested_at", "raw_value"]
    ).drop("ingested_at")


def _get_logged_deliveries(manifest: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return accepted manifest rows in the ledger schema, using send order as the version to break ties."""
    accepted = (
        attempts.filter(is_accepted())
        .groupBy(*LOAD_BATCH_KEY)
        .agg(F.max("sent_at").alias("delivered_at"))
    )
    return lookup_join(manifest, accepted, LOAD_BATCH_KEY, "inner").select(
        "source_event_id",
        strip("raw_value").alias("held_value"),
        "delivered_at",
        F.col("entry_id").alias(VERSION_COLUMN),
    )


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    return get_latest_per_key(
        deliveries, ["source_event_id"], ["delivered_at", VERSION_COLUMN]
    )


def _update_ledger(
    ledger: IncrementalTable, changes: DataFrame, sink: ApiSink, result: LoadResult
) -> None:
    if not result.loaded_records:
        return
    accepted_batches = result.post_log.filter(F.col("outcome") == LOADED).select(
        "batch_index"
    )
    delivered = with_batch_index(changes, sink.policy.batch_size).join(
        accepted_batches, "batch_index", "semi"
    )
    # Guard against clock skew: the timestamp must be later than that of the delivery it replaces.
    now = F.greatest(
        to_utc_ntz(timestamp_literal(None)),
        F.col("delivered_at") + F.expr("INTERVAL 1 MICROSECOND"),
    )
    ledger.add(
        delivered.withColumns({"held_value": F.col("raw_value"), "delivered_at": now})
    )
