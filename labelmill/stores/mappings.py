"""The current mapping for each column and value, persisted between runs to avoid paying to categorize a value twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators.mappings import RECENCY_COLUMNS, get_current_mappings
from labelmill.operators.values import VALUE_KEY
from labelmill.stores.table import VERSION_COLUMN, IncrementalTable

_SCHEMA = """column_name string, raw_value string, labels array<string>, model_name string,
    categorized_at timestamp_ntz, mapping_id bigint"""


class MappingStore:
    """Stores the latest mapping for each column and value, regardless of arrival order or duplicates."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = IncrementalTable(
            spark,
            path,
            _SCHEMA,
            lambda df: get_current_mappings(df, "model_name", VERSION_COLUMN),
        )

    def read(self) -> DataFrame:
        """Return the current mappings, with the version that wrote each one in ``VERSION_COLUMN``."""
        return self.table.read()

    def upsert(self, mappings: DataFrame, tag: str = "") -> int:
        """Atomically upsert mappings and return the new version. An older mapping never replaces a newer one."""
        return self.table.add(get_current_mappings(mappings, "model_name"), tag)

    def upsert_with_report(self, mappings: DataFrame) -> DataFrame:
        """Upsert mappings and return the full table with a ``merge_action`` for each key.

        The action is 'inserted' for a new key and 'kept' for a key with no incoming mapping. Otherwise it is
        'confirmed' if the latest incoming labels equal the stored labels and 'updated' if they differ, regardless of
        which mapping is retained.
        """
        existing_df = self.table.unmerged()
        version = self.upsert(mappings)
        is_incoming = F.col(VERSION_COLUMN) == version
        mapping = F.struct(*RECENCY_COLUMNS, "labels", "model_name")
        comparison_df = (
            existing_df.unionByName(self.table.increment(version))
            .groupBy(*VALUE_KEY)
            .agg(
                F.max(F.when(~is_incoming, mapping)).alias("stored"),
                F.max(F.when(is_incoming, mapping)).alias("offered"),
            )
            .withColumn("winner", F.greatest("stored", "offered"))
        )
        merge_action = (
            F.when(F.col("stored").isNull(), "inserted")
            .when(F.col("offered").isNull(), "kept")
            .when(F.col("offered.labels") == F.col("stored.labels"), "confirmed")
            .otherwise("updated")
        )
        return comparison_df.select(
            *VALUE_KEY, "winner.*", merge_action.alias("merge_action")
        )

    def unmapped(self, values_df: DataFrame) -> DataFrame:
        """Filter the given distinct values to those with no stored mapping."""
        return values_df.join(
            self.table.unmerged().select(*VALUE_KEY), list(VALUE_KEY), "anti"
        )
