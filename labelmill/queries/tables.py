"""Table names and read helpers for the procurement dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from labelmill.functions.json_text import to_json_text
from labelmill.operators.frames import union_all
from labelmill.operators.values import unpivot_text_values
from labelmill.sources.tables import ParquetSource

EVENTS = "event_raw_staging"
PACKAGES = "original_data"
AGENCIES = "agencies"
TAXONOMY = "taxonomy"
MAPPINGS = "value_mappings"
REPLIES = "model_replies"
MANIFEST = "load_manifest"
ATTEMPTS = "load_attempts"
RECORD_LINES = "record_lines"

#: Columns labelled by earlier runs, keyed by table name.
LABELLED_COLUMNS = {
    EVENTS: ("raw_value",),
    PACKAGES: ("title", "supplier_name", "status"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return ParquetSource(spark, data_dir).table(name)


def read_text_values(
    spark: SparkSession, data_dir: str, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot columns from several tables into ``column_name`` and trimmed ``raw_value``, dropping blank values."""
    return union_all(
        unpivot_text_values(read_table(spark, data_dir, table), columns)
        for table, columns in columns_by_table.items()
    )


def serialize_list_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Serialize the given array columns as JSON strings."""
    return df.withColumns({name: to_json_text(name) for name in columns})
