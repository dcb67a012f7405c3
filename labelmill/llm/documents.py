"""Helpers for reading and adding columns on document DataFrames, which may have arbitrary extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns that operators read or update. All others are passed through unchanged.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def row_key() -> Column:
    """Return a non-null join key that is equal only for rows with the same ``doc_id`` and ``text`` hash."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {name.lower() for name in docs.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(docs, "_fields")
    df = docs.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def recount_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, from ``text``."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return only the input columns, protecting pass-through columns from name collisions."""
    aliases = [
        name if name.lower() in DOCUMENT_COLUMNS else f"_carried{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
