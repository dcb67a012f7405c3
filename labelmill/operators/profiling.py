"""Infer the ID and value columns of a source with an unfamiliar schema.

Columns are matched by name where possible. Otherwise, one aggregation profiles all candidates over the entire source.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.errors import SettingsError, require_at_least
from labelmill.functions.names import rename_by_position
from labelmill.functions.text import has_text, is_uuid
from labelmill.operators.columns import is_string_field

# Common names for ID and value columns, in priority order.
ID_COLUMN_NAMES = (
    "source_event_id",
    "event_id",
    "source_id",
    "id",
    "uuid",
    "external_uuid",
)
VALUE_COLUMN_NAMES = (
    "raw_value",
    "value",
    "name",
    "note",
    "description",
    "title",
    "supplier_name",
    "text",
)
# Name substrings that mark a column as a candidate for categorization.
TARGET_COLUMN_KEYWORDS = (
    "value",
    "name",
    "note",
    "description",
    "title",
    "paket",
    "penyedia",
    "status",
)


class ColumnGuess(NamedTuple):
    """An inferred column name, as spelled in the source, and the name of the rule that matched it."""

    column: str | None
    matched_by: str


def count_matches(df: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Return each string column's 1-based ``column_no``, ``column_name`` and ``n_rows`` matching ``predicate``.

    ``is_first`` marks the first column with at least one match.
    """
    positional_df, fields = rename_by_position(df)
    match_counts = [
        F.struct(F.lit(column_no), F.lit(field.name), F.count_if(predicate(column)))
        for column_no, (column, field) in enumerate(fields, start=1)
        if is_string_field(field)
    ]
    profile = F.array(match_counts).cast(
        "array<struct<column_no: int, column_name: string, n_rows: bigint>>"
    )
    first_match = F.get(
        F.filter("profile", lambda stats: stats.n_rows > 0), 0
    ).column_no
    return (
        positional_df.agg(profile.alias("profile"))
        .select(F.inline("profile"), first_match.alias("first"))
        .select(
            "column_no",
            "column_name",
            "n_rows",
            F.col("column_no").eqNullSafe(F.col("first")).alias("is_first"),
        )
    )


def guess_id_column(df: DataFrame, preferred: str = ID_COLUMN_NAMES[0]) -> ColumnGuess:
    """Infer the ID column by trying ``preferred``, common names, an '_id' suffix, UUID values, then the first column."""
    if not df.columns:
        raise SettingsError("the source has no columns")
    return (
        _guess_by_name(df.columns, preferred, ID_COLUMN_NAMES)
        or _guess_first_candidate(
            [name for name in df.columns if name.lower().endswith("_id")], "suffix"
        )
        or _guess_first_candidate(_find_matching_columns(df, is_uuid), "uuid")
        or ColumnGuess(df.columns[0], "first")
    )


def guess_value_column(
    df: DataFrame, id_column: str, preferred: str = VALUE_COLUMN_NAMES[0]
) -> ColumnGuess:
    """Infer the value column: ``preferred``, a common name (any data type), or the first non-ID column with text."""
    return (
        _guess_by_name(df.columns, preferred, VALUE_COLUMN_NAMES)
        or _guess_first_candidate(
            [
                name
                for name in _find_matching_columns(df, has_text)
                if name != id_column
            ],
            "text",
        )
        or ColumnGuess(None, "none")
    )


def suggest_targets(df: DataFrame, id_column: str, limit: int = 3) -> list[ColumnGuess]:
    """Suggest up to ``limit`` columns containing text: names matching a keyword first, then other non-ID columns."""
    require_at_least(1, limit=limit)
    text_columns = _find_matching_columns(df, has_text)
    keyword_columns = [
        name
        for name in text_columns
        if any(keyword in name.lower() for keyword in TARGET_COLUMN_KEYWORDS)
    ]
    other_columns = [
        name for name in text_columns if name not in (*keyword_columns, id_column)
    ]
    return [
        ColumnGuess(name, "keyword" if name in keyword_columns else "text")
        for name in (keyword_columns + other_columns)[:limit]
    ]


def _guess_by_name(
    columns: Sequence[str], preferred: str, common_names: Sequence[str]
) -> ColumnGuess | None:
    if preferred in columns:
        return ColumnGuess(preferred, "preferred")
    return _guess_first_candidate(
        [
            name
            for common_name in common_names
            for name in reversed(columns)
            if name.lower() == common_name
        ],
        "name",
    )


def _find_matching_columns(
    df: DataFrame, predicate: Callable[[Column], Column]
) -> list[str]:
    return [
        stats.column_name
        for stats in sorted(count_matches(df, predicate).collect())
        if stats.n_rows
    ]


def _guess_first_candidate(
    candidates: Sequence[str], rule_name: str
) -> ColumnGuess | None:
    return ColumnGuess(candidates[0], rule_name) if candidates else None
