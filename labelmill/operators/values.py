"""Extract labelling inputs from source rows: distinct values and (id, value) records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from labelmill.functions.names import rename_by_position
from labelmill.functions.text import has_text, strip
from labelmill.operators.batching import compute_num_batches
from labelmill.operators.columns import is_string_field, select_columns
from labelmill.operators.frames import create_small_dataframe

VALUE_KEY = ("column_name", "raw_value")

_CELL_SCHEMA = "struct<column_name: string, cell: string>"


def unpivot_text_values(
    df: DataFrame,
    columns: Sequence[str],
    cast_to_string: bool = False,
    source_name: str = "the source",
) -> DataFrame:
    """Unpivot ``columns`` in one scan into a row of ``column_name`` and trimmed ``raw_value`` per non-blank cell.

    Non-string columns are skipped unless ``cast_to_string`` is set.
    """
    selected, fields = rename_by_position(select_columns(df, columns, source_name))
    cells = [
        F.struct(F.lit(field.name), cell)
        for cell, field in fields
        if cast_to_string or is_string_field(field)
    ]
    unpivoted = selected.select(
        F.inline(
            F.array([cell.cast(_CELL_SCHEMA) for cell in cells]).cast(
                f"array<{_CELL_SCHEMA}>"
            )
        )
    )
    return unpivoted.filter(has_text("cell")).select(
        "column_name", strip("cell").alias("raw_value")
    )


def count_values(values: DataFrame) -> DataFrame:
    """Return each distinct column and value from ``unpivot_text_values`` with its row count as ``n_rows``."""
    return values.groupBy(*VALUE_KEY).agg(F.count("*").alias("n_rows"))


def count_column_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct text values of one column as ``raw_value``, with their row counts as ``n_rows``."""
    return (
        unpivot_text_values(df, [column])
        .groupBy("raw_value")
        .agg(F.count("*").alias("n_rows"))
    )


def group_by_column_name(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group by ``column_name``, adding a placeholder row of nulls per column so that every column has a group."""
    placeholders = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True).groupBy("column_name")


def extract_raw_records(
    df: DataFrame, id_column: str, value_column: str, source_name: str = "the source"
) -> DataFrame:
    """Return the rows that have both an id and a value, as trimmed strings ``source_event_id`` and ``raw_value``.

    Duplicates are preserved. ``source_id`` holds the id in its original type, for ordering.
    """
    candidates = _select_record_candidates(df, id_column, value_column, source_name)
    return candidates.filter(
        (F.col("source_event_id") != "") & (F.col("raw_value") != "")
    )


def compute_record_run_totals(
    df: DataFrame,
    id_column: str,
    value_column: str,
    model_batch_size: int,
    load_batch_size: int,
) -> DataFrame:
    """Return a one-row summary of how many rows a record run would use and drop, and how many batches it would send."""
    has_id = F.coalesce(F.col("source_event_id") != "", F.lit(False))
    is_valid = has_id & F.coalesce(F.col("raw_value") != "", F.lit(False))
    totals = _select_record_candidates(df, id_column, value_column, "the source").agg(
        F.count("*").alias("source_rows"),
        F.count_if(~has_id).alias("missing_id"),
        F.count_if(has_id & ~is_valid).alias("blank_value"),
        F.count_if(is_valid).alias("total_input_rows"),
        F.count_distinct(F.when(is_valid, F.col("source_event_id"))).alias(
            "distinct_ids"
        ),
        F.count_distinct(F.when(is_valid, F.col("raw_value"))).alias(
            "total_distinct_values"
        ),
    )
    return totals.withColumns(
        {
            "model_batches": compute_num_batches(
                "total_distinct_values", model_batch_size
            ),
            "load_batches": compute_num_batches("total_input_rows", load_batch_size),
        }
    )


def _select_record_candidates(
    df: DataFrame, id_column: str, value_column: str, source_name: str
) -> DataFrame:
    selected, fields = rename_by_position(
        select_columns(df, [id_column, value_column], source_name)
    )
    text_cols = [
        strip(cell) if is_string_field(field) else cell.cast("string")
        for cell, field in fields
    ]
    return selected.select(selected[0], text_cols[0], text_cols[-1]).toDF(
        "source_id", "source_event_id", "raw_value"
    )
