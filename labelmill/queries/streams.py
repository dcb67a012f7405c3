"""Queries that replay a table through a streaming job in three increments, restarting from the checkpoint in between."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelmill.categorizers.rules import RuleCategorizer
from labelmill.operators.mappings import get_current_labels
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import (
    ATTEMPTS,
    EVENTS,
    MAPPINGS,
    PACKAGES,
    serialize_list_columns,
    read_table,
)
from labelmill.rehearsal import EchoSender, get_accepted_rows
from labelmill.sinks.api import ApiSink
from labelmill.sinks.files import read_json_lines
from labelmill.stores.mappings import MappingStore
from labelmill.stores.table import VERSION_COLUMN
from labelmill.streaming import deliveries, tables
from labelmill.streaming.increments import StreamConfig, backfill
from labelmill.workspace import scratch_path


def stream_record_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label streamed events using stored mappings and return the union of the mapped and unmapped outputs."""
    output_path = scratch_path(spark, "records")
    unmapped_path = scratch_path(spark, "unmapped")
    mappings = get_current_labels(
        read_table(spark, data_dir, MAPPINGS), "raw_value", "model_name"
    )
    events = read_table(spark, data_dir, EVENTS).select("source_event_id", "raw_value")
    _run_stream_backfill(
        deliveries.stream_records, events, mappings, output_path, unmapped_path
    )

    def read_records(path: str, is_mapped: bool) -> DataFrame:
        schema = "source_event_id string, raw_value string, labels array<string>, model_name string"
        df = read_json_lines(spark, path, schema).withColumn(
            "is_mapped", F.lit(is_mapped)
        )
        return df.select(
            "source_event_id", "raw_value", "is_mapped", "labels", "model_name"
        )

    return serialize_list_columns(
        read_records(output_path, True).union(read_records(unmapped_path, False)),
        "labels",
    )


STREAM_RECORD_ETL_SQL = f"""
SELECT source_event_id, raw_value, mapping_id IS NOT NULL AS is_mapped, {sql.json_list("labels")} AS labels, model_name
FROM {sql.EVENT_RECORDS} LEFT JOIN {sql.EVENT_MAPPINGS} USING (raw_value)
"""


def stream_raw_to_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post streamed packages in keyed batches and return the accepted rows, keeping one request body per batch key."""
    post_log = deliveries.post_log_table(spark, scratch_path(spark, "post-log"))
    packages = read_table(spark, data_dir, PACKAGES).select(
        "id", "title", "amount", "updated_at"
    )
    _run_stream_backfill(
        deliveries.stream_to_api, packages, ApiSink(EchoSender()), post_log
    )
    return get_accepted_rows(
        post_log.read(), "id bigint, title string, amount double, updated_at string"
    ).drop("row_index")


STREAM_RAW_TO_API_SQL = f"""
SELECT id, title, {sql.decimal_to_double("amount")} AS amount, {sql.iso_time("updated_at")} AS updated_at
FROM original_data
"""


def stream_new_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each distinct event value when first seen and maintain its running event count."""
    table = tables.seen_values_table(spark, scratch_path(spark, "values"))
    events = read_table(spark, data_dir, EVENTS).select("raw_value", "ingested_at")
    _run_stream_backfill(tables.stream_values, events, table, RuleCategorizer())
    return serialize_list_columns(table.read().drop(VERSION_COLUMN), "labels")


STREAM_NEW_VALUES_SQL = f"""
SELECT raw_value, {sql.rule_labels("raw_value")} AS labels, first_ingested_at, n_rows
FROM (
    SELECT {sql.strip("raw_value")} AS raw_value, min(ingested_at) AS first_ingested_at, count(*) AS n_rows
    FROM event_raw_staging GROUP BY ALL
)
WHERE raw_value <> ''
"""


def stream_daily_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain event counts per day and label. Late-arriving events update the count for their event date."""
    table = tables.label_counts_table(spark, scratch_path(spark, "counts"))
    mappings = get_current_labels(read_table(spark, data_dir, MAPPINGS), "raw_value")
    events = read_table(spark, data_dir, EVENTS).select("event_time", "raw_value")
    _run_stream_backfill(tables.stream_label_counts, events, table, mappings)
    return table.read().drop(VERSION_COLUMN)


STREAM_DAILY_LABEL_COUNTS_SQL = f"""
SELECT event_day, label, count(*) AS n_rows
FROM (
    SELECT event_time::DATE AS event_day, unnest({sql.labels_or_placeholder("labels")}) AS label
    FROM (SELECT event_time, {sql.strip("raw_value")} AS raw_value FROM event_raw_staging)
    LEFT JOIN {sql.EVENT_MAPPINGS} USING (raw_value) WHERE event_time IS NOT NULL AND raw_value <> ''
)
GROUP BY ALL
"""


def stream_mapping_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed model results, keeping the latest mapping per value regardless of arrival order."""
    store = MappingStore(spark, scratch_path(spark, "mappings"))
    _run_stream_backfill(
        tables.stream_mappings, read_table(spark, data_dir, MAPPINGS), store
    )
    mappings = store.read().select(
        "column_name",
        "raw_value",
        "mapping_id",
        "model_name",
        "categorized_at",
        "labels",
    )
    return serialize_list_columns(mappings, "labels")


STREAM_MAPPING_UPSERT_SQL = f"""
SELECT column_name, raw_value, mapping_id, model_name, categorized_at, {sql.json_list("labels")} AS labels
FROM {sql.CURRENT_MAPPINGS}
"""


def stream_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-minute metrics for each API load: requests, failures, retries and accepted rows."""
    table = tables.load_health_table(spark, scratch_path(spark, "health"))
    _run_stream_backfill(
        tables.stream_health, read_table(spark, data_dir, ATTEMPTS), table
    )
    return table.read().drop(VERSION_COLUMN)


STREAM_LOAD_HEALTH_SQL = """
SELECT load_id, date_trunc('minute', sent_at) AS minute_start, count(*) AS posts,
       posts - count(*) FILTER (status_code BETWEEN 200 AND 299) AS failed_posts,
       count(*) FILTER (attempt > 1) AS retry_posts,
       sum(if(status_code BETWEEN 200 AND 299, n_rows, 0))::BIGINT AS accepted_rows, max(duration_ms) AS slowest_ms
FROM (SELECT DISTINCT * FROM load_attempts) GROUP BY load_id, minute_start
"""


def _run_stream_backfill(
    job: Callable[..., StreamingQuery], df: DataFrame, *job_args
) -> None:
    config = StreamConfig(scratch_path(df.sparkSession, "progress"))
    backfill(df, lambda stream: job(stream, config, *job_args))
