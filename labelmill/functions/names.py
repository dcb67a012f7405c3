"""Helpers for referencing columns safely and normalizing column names into API payload keys."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

# Applied in order to a lowercased name. The patterns behave the same in Python and Java.
_KEY_REWRITES = (
    (r"[^a-z0-9]+", "_"),
    (r"^_|_$", ""),
    (r"^$", "column"),
    (r"^(?=[0-9])", "col_"),
)


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def rename_by_position(
    df: DataFrame,
) -> tuple[DataFrame, list[tuple[Column, StructField]]]:
    """Rename columns by position and return the DataFrame with a list of (renamed column, original field) pairs.

    A source query may return arbitrary column names, including duplicates that Spark cannot resolve by name.
    """
    names = [f"c{index}" for index in range(len(df.columns))]
    return df.toDF(*names), [
        (F.col(name), field) for name, field in zip(names, df.schema)
    ]


def normalize_name(name: str) -> str:
    """Convert a column name to an API payload key: '1st Amount (Rp)' becomes 'col_1st_amount_rp'."""
    key = name.lower()
    for pattern, replacement in _KEY_REWRITES:
        key = re.sub(pattern, replacement, key)
    return key


def normalize_key(name: Column) -> Column:
    """Apply the ``normalize_name`` rules to column values, such as the keys of a JSON payload."""
    key = F.lower(name)
    for pattern, replacement in _KEY_REWRITES:
        key = F.regexp_replace(key, pattern, replacement)
    return key
