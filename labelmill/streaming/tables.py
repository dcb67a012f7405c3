"""Streaming queries that incrementally update a table. Results are the same even if rows are late or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelmill.categorizers.protocol import Categorizer
from labelmill.functions.text import has_text, strip
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.categorize import (
    BATCH_KEY,
    TABLE_POLICY,
    call_categorizer,
    plan_requests,
    explode_requested_values,
)
from labelmill.operators.columns import TargetColumn
from labelmill.operators.joins import lookup_join, materialize_with_size
from labelmill.operators.label_counts import count_daily_labels, build_label_lookup
from labelmill.operators.load_log import is_accepted
from labelmill.operators.mappings import get_current_mappings
from labelmill.operators.ordering import get_latest_per_key
from labelmill.operators.sending import waves
from labelmill.stores.mappings import MappingStore
from labelmill.stores.table import VERSION_COLUMN, IncrementalTable
from labelmill.streaming.increments import StreamConfig, stream_into_table
from labelmill.workspace import materialize_with_metrics


def stream_mappings(
    mappings: DataFrame, progress: StreamConfig, store: MappingStore
) -> StreamingQuery:
    """Upsert incoming model results into the store. A late-arriving older result never replaces a newer one."""
    return stream_into_table(
        mappings,
        progress,
        store.table,
        lambda df, _: get_current_mappings(df, "model_name"),
    )


def seen_values_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the table maintained by ``stream_values``: labels, first ingestion time and event count per value."""

    def merge(df: DataFrame) -> DataFrame:
        aggregations = {
            "labels": F.max,
            "first_ingested_at": F.min,
            "n_rows": F.sum,
            VERSION_COLUMN: F.max,
        }
        return df.groupBy("raw_value").agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )

    schema = "raw_value string, labels array<string>, first_ingested_at timestamp_ntz, n_rows bigint"
    return IncrementalTable(spark, path, schema, merge)


def stream_values(
    events: DataFrame,
    progress: StreamConfig,
    table: IncrementalTable,
    categorizer: Categorizer,
    policy: BatchPolicy = TABLE_POLICY,
) -> StreamingQuery:
    """Categorize each ``raw_value`` when it first appears, and count its events.

    Model results are committed before the counts, so a failure between the two writes repeats no calls. A value the
    model fails on doesn't block the stream: it keeps null labels and is retried the next time it appears.
    """

    def label_and_count(batch_df: DataFrame, _tag: str) -> DataFrame:
        value_counts = materialize_with_size(
            batch_df.filter(has_text("raw_value"))
            .groupBy(strip("raw_value").alias("raw_value"))
            .agg(
                F.min("ingested_at").alias("first_ingested_at"),
                F.count("*").alias("n_rows"),
            )
        )
        labelled_df = (
            table.unmerged().filter(F.col("labels").isNotNull()).select("raw_value")
        )
        unlabelled_df = value_counts.rows.join(
            lookup_join(labelled_df, value_counts, ["raw_value"], "semi"),
            "raw_value",
            "anti",
        )
        values_df = unlabelled_df.withColumn("column_name", F.lit("raw_value"))
        requests = plan_requests(values_df, [TargetColumn("raw_value")], policy)
        for request_group, _ in waves(
            requests, BATCH_KEY, policy, policy.wave_size(batch_df.sparkSession)
        ):
            results_df = explode_requested_values(
                call_categorizer(request_group, categorizer, policy, may_split=True)
            )
            table.add(
                results_df.withColumns(
                    {"first_ingested_at": F.lit(None), "n_rows": F.lit(0)}
                )
            )
        return value_counts.rows.withColumn("labels", F.lit(None))

    return stream_into_table(events, progress, table, label_and_count)


def label_counts_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the table maintained by ``stream_label_counts``: event counts per day and label."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("event_day", "label").agg(
            F.sum("n_rows").alias("n_rows"), F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
        )

    return IncrementalTable(
        spark, path, "event_day date, label string, n_rows bigint", merge
    )


def stream_label_counts(
    events: DataFrame,
    progress: StreamConfig,
    table: IncrementalTable,
    mappings: DataFrame,
) -> StreamingQuery:
    """Count incoming events per day and label. Counts are additive, so late events need no streaming state."""
    label_lookup = build_label_lookup(mappings)
    return stream_into_table(
        events, progress, table, lambda df, _tag: count_daily_labels(df, label_lookup)
    )


def load_health_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the table maintained by ``stream_health``: health metrics per load and minute."""
    schema = """load_id bigint, minute_start timestamp_ntz, posts bigint, failed_posts bigint, retry_posts bigint,
        accepted_rows bigint, slowest_ms int"""
    keys = ["load_id", "minute_start"]
    return IncrementalTable(
        spark, path, schema, lambda df: get_latest_per_key(df, keys, [VERSION_COLUMN])
    )


def stream_health(
    attempts: DataFrame, progress: StreamConfig, table: IncrementalTable
) -> StreamingQuery:
    """Count posts, failures, retries and accepted rows per load and minute, ignoring duplicate posts.

    The query is stateless. Incoming posts are appended to the table's ``posts`` subfolder, partitioned by send date,
    and only the affected minutes are recomputed from it, so late posts are never dropped.
    """
    history_path = f"{table.path}/posts"
    keys = ["load_id", "minute_start"]
    minute = F.col("sent_at") - F.make_dt_interval(
        secs=F.extract(F.lit("second"), "sent_at")
    )
    columns = [
        "post_id",
        "attempt",
        "n_rows",
        "status_code",
        "duration_ms",
        "load_id",
        minute.alias("minute_start"),
    ]

    def recompute_metrics(batch_df: DataFrame, _tag: str) -> DataFrame:
        day = F.col("minute_start").cast("date").cast("string")
        posts_df, metrics = materialize_with_metrics(
            batch_df.select(columns).distinct(), days=F.collect_set(day)
        )
        posts_df.withColumn("day", day).hint("rebalance", "day").write.parquet(
            history_path, "append", partitionBy="day"
        )
        affected_partitions = [
            f"{history_path}/day={value}" for value in metrics["days"]
        ]
        history_df = batch_df.sparkSession.read.schema(posts_df.schema).parquet(
            *affected_partitions
        )
        return (
            lookup_join(history_df, posts_df.select(keys).distinct(), keys, "semi")
            .distinct()
            .groupBy(keys)
            .agg(
                F.count("*").alias("posts"),
                F.count_if(~is_accepted()).alias("failed_posts"),
                F.count_if(F.col("attempt") > 1).alias("retry_posts"),
                F.sum(F.when(is_accepted(), F.col("n_rows")).otherwise(0)).alias(
                    "accepted_rows"
                ),
                F.max("duration_ms").alias("slowest_ms"),
            )
        )

    return stream_into_table(attempts, progress, table, recompute_metrics)
