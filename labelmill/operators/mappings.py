"""Select the current value-to-label mappings and join them back to rows and records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.errors import SettingsError
from labelmill.functions.json_text import to_json_text
from labelmill.functions.names import named
from labelmill.functions.text import strip
from labelmill.functions.times import timestamp_literal
from labelmill.operators.columns import is_string_field, require_columns
from labelmill.operators.joins import Measured, lookup_join, materialize_with_size
from labelmill.operators.ordering import ROW_NO, get_latest_per_key
from labelmill.operators.values import VALUE_KEY
from labelmill.workspace import materialize

#: Columns that order the mappings of a value by recency; the greatest is the latest.
RECENCY_COLUMNS = ("categorized_at", "mapping_id")
RECORD_COLUMNS = (
    "source_event_id",
    "raw_value",
    "labels",
    "confidence_score",
    "model_name",
    "categorized_at",
)
LABELS_SUFFIX = "_categorized"

_ROW_ID_COL = "_labelmill_row"
_VALUE_COL = "_labelmill_value"
_LABELS_COL = "_labelmill_labels"


def get_current_mappings(history_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest mapping per column and value, with ``RECENCY_COLUMNS``, labels and any ``extra_columns``."""
    return get_latest_per_key(
        history_df.select(*VALUE_KEY, *RECENCY_COLUMNS, "labels", *extra_columns),
        VALUE_KEY,
        RECENCY_COLUMNS,
    )


def get_current_labels(
    history_df: DataFrame, column_name: str, *extra_columns: str
) -> DataFrame:
    """Return ``raw_value``, ``labels`` and any ``extra_columns`` from the latest mappings of one source column."""
    column_history_df = history_df.filter(F.col("column_name") == column_name).select(
        "raw_value", *RECENCY_COLUMNS, "labels", *extra_columns
    )
    return get_latest_per_key(column_history_df, ["raw_value"], RECENCY_COLUMNS).select(
        "raw_value", "labels", *extra_columns
    )


def merge_run_mappings(history_df: DataFrame) -> DataFrame:
    """Deduplicate mappings by run, column and value, keeping the latest batch. ``overridden`` counts dropped rows."""
    keys = ("run_id", *VALUE_KEY)
    order = ("batch_index", "mapping_id")
    return get_latest_per_key(
        history_df.select(*keys, *order, "labels"),
        keys,
        order,
        (F.count("*") - 1).alias("overridden"),
    )


def materialize_label_lookup(
    mappings_df: DataFrame, columns: Sequence[str]
) -> Measured:
    """Materialize the mappings for ``columns`` with labels as JSON strings, for reuse across ``label_rows`` calls."""
    filtered_df = mappings_df.filter(
        F.col("column_name").isin(*columns) & (F.col("raw_value") != "")
    )
    return materialize_with_size(
        filtered_df.select(*VALUE_KEY, to_json_text("labels").alias(_LABELS_COL))
    )


def label_rows(
    rows: DataFrame, mappings: DataFrame | Measured, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_categorized`` for each column, holding the labels of its stripped value as a JSON string.

    ``mappings`` is a DataFrame or the result of ``materialize_label_lookup``. It must have one row per column and
    value, so that the row count is preserved. Null, blank, unmapped and non-string values get '[]'. The rows are
    shuffled at most once, regardless of the number of columns.
    """
    require_columns(rows, columns)
    label_lookup = (
        mappings
        if isinstance(mappings, Measured)
        else materialize_label_lookup(mappings, columns)
    )
    temp_columns = {
        name: f"{_LABELS_COL}{index}"
        for index, name in enumerate(columns)
        if is_string_field(rows.schema[name])
    }
    join_labels = (
        _join_labels_per_column
        if label_lookup.fits_broadcast or len(temp_columns) < 2
        else _join_labels_unpivoted
    )
    label_exprs = {
        name: (
            F.coalesce(temp_columns[name], F.lit("[]"))
            if name in temp_columns
            else F.lit("[]")
        )
        for name in columns
    }
    labelled_df = join_labels(rows, label_lookup, temp_columns).withColumns(
        {name + LABELS_SUFFIX: expr for name, expr in label_exprs.items()}
    )
    return labelled_df.drop(*temp_columns.values())


def label_records(
    records_df: DataFrame,
    mappings: DataFrame | Measured,
    categorized_at: datetime | None = None,
    confidence_score: float = 0.0,
) -> DataFrame:
    """Join raw records to their labels, dropping records whose value has no mapping.

    ``mappings`` holds ``raw_value``, ``labels`` and ``model_name``. All records get the same ``categorized_at``, which
    defaults to the current time. The output has ``RECORD_COLUMNS`` first, followed by any other input columns.
    """
    if not 0 <= confidence_score <= 1:
        raise SettingsError(
            f"confidence_score must lie from 0 to 1, not {confidence_score}"
        )
    lookup = (
        mappings
        if isinstance(mappings, Measured)
        else mappings.select("raw_value", "labels", "model_name")
    )
    joined_df = lookup_join(records_df, lookup, ["raw_value"], "inner")
    categorized_df = joined_df.withColumns(
        {
            "confidence_score": F.lit(float(confidence_score)),
            "categorized_at": timestamp_literal(categorized_at),
        }
    )
    return categorized_df.select(*dict.fromkeys([*RECORD_COLUMNS, *records_df.columns]))


def _join_labels_per_column(
    rows: DataFrame, texts: Measured, slots: dict[str, str]
) -> DataFrame:
    for name, temp_column in slots.items():
        column_lookup = texts.part(
            lambda df: df.filter(F.col("column_name") == name).drop("column_name")
        )
        rows = lookup_join(
            rows.withColumn(_VALUE_COL, strip(named(name))),
            column_lookup.renamed(_VALUE_COL, temp_column),
            [_VALUE_COL],
        ).drop(_VALUE_COL)
    return rows


def _join_labels_unpivoted(
    rows: DataFrame, texts: Measured, slots: dict[str, str]
) -> DataFrame:
    """Unpivot the columns with only a row ID, look up all their labels together, and join back once on the row ID."""
    if ROW_NO in rows.columns:
        keyed_df = rows.withColumn(_ROW_ID_COL, F.col(ROW_NO))
    else:
        keyed_df = materialize(
            rows.withColumn(_ROW_ID_COL, F.monotonically_increasing_id())
        )
    name_value_pairs = F.array(
        *(F.struct(F.lit(name), strip(named(name))) for name in slots)
    )
    matched_df = lookup_join(
        keyed_df.select(_ROW_ID_COL, F.inline(name_value_pairs).alias(*VALUE_KEY)),
        texts,
        VALUE_KEY,
        "inner",
    )
    pivot_exprs = (
        F.max(F.when(F.col("column_name") == name, F.col(_LABELS_COL))).alias(
            slots[name]
        )
        for name in slots
    )
    return keyed_df.join(
        matched_df.groupBy(_ROW_ID_COL).agg(*pivot_exprs).hint("merge"),
        _ROW_ID_COL,
        "left",
    ).drop(_ROW_ID_COL)
