"""Store labelled events partitioned by month, and backfill their labels without reading the source or calling a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators.joins import Measured
from labelmill.operators.mappings import (
    LABELS_SUFFIX,
    label_rows,
    materialize_label_lookup,
)
from labelmill.stores.partitions import PartitionedTable

PARTITION_COLUMN = "ingest_month"

_NEW_LABELS_COL = "raw_value" + LABELS_SUFFIX


def get_labelled_events_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the events table. ``labels`` is JSON text; ``previous_labels`` is the value a backfill last replaced."""
    schema = f"source_event_id bigint, raw_value string, labels string, previous_labels string, {PARTITION_COLUMN} string"
    return PartitionedTable(spark, path, schema, PARTITION_COLUMN)


def store_labelled_events(
    events_df: DataFrame, mappings_df: DataFrame, table: PartitionedTable
) -> None:
    """Label events with the current mappings and overwrite their ingest month partitions.

    ``events_df`` must contain all events for each month it covers.
    """
    month_col = F.date_format(F.col("ingested_at").cast("date"), "yyyy-MM").alias(
        PARTITION_COLUMN
    )
    labelled_df = label_rows(
        events_df.select("source_event_id", "raw_value", month_col),
        mappings_df,
        ["raw_value"],
    )
    null_string = F.lit(None).cast("string")
    table.replace(
        labelled_df.withColumnRenamed(_NEW_LABELS_COL, "labels").withColumn(
            "previous_labels", null_string
        )
    )


def backfill_labels(table: PartitionedTable, mappings_df: DataFrame) -> list[str]:
    """Apply the current mappings to all stored events. Rewrite only the partitions that change and return their months."""
    stored_df = table.read()
    label_lookup = materialize_label_lookup(mappings_df, ["raw_value"])
    stale_months = _find_stale_months(stored_df, label_lookup)
    if stale_months:
        relabelled_df = label_rows(
            stored_df.filter(F.col(PARTITION_COLUMN).isin(stale_months)),
            label_lookup,
            ["raw_value"],
        )
        previous_labels = F.coalesce(
            F.nullif("labels", _NEW_LABELS_COL), "previous_labels"
        )
        table.replace(
            relabelled_df.withColumns(
                {"previous_labels": previous_labels, "labels": F.col(_NEW_LABELS_COL)}
            ).drop(_NEW_LABELS_COL)
        )
    return stale_months


def _find_stale_months(stored_df: DataFrame, label_lookup: Measured) -> list[str]:
    values_df = stored_df.groupBy("raw_value", "labels").agg(
        F.collect_set(PARTITION_COLUMN).alias("months")
    )
    stale_df = label_rows(values_df, label_lookup, ["raw_value"]).filter(
        F.col("labels") != F.col(_NEW_LABELS_COL)
    )
    return sorted(
        month for (month,) in stale_df.select(F.explode("months")).distinct().collect()
    )
