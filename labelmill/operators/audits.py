"""Audit the mapping history for label changes, model disagreement and labelling rule violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.labels import to_label_set, clean_labels
from labelmill.functions.text import mask_numbers, pieces
from labelmill.operators.mappings import RECENCY_COLUMNS, get_current_mappings
from labelmill.operators.ordering import (
    get_latest_per_key,
    get_top_n_per_key,
    with_previous_row,
)
from labelmill.operators.values import VALUE_KEY


def find_label_changes(history: DataFrame) -> DataFrame:
    """Return mappings whose label set differs from the value's previous one, with the added and removed labels."""
    label_sets = history.select(
        *VALUE_KEY, *RECENCY_COLUMNS, to_label_set("labels").alias("labels")
    )
    with_previous = with_previous_row(
        label_sets, VALUE_KEY, RECENCY_COLUMNS, carried=["mapping_id", "labels"]
    )
    return with_previous.filter(F.col("labels") != F.col("previous.labels")).select(
        "mapping_id",
        *VALUE_KEY,
        F.col("previous.mapping_id").alias("previous_mapping_id"),
        F.array_except("labels", "previous.labels").alias("added"),
        F.array_except("previous.labels", "labels").alias("removed"),
    )


def compare_models(history: DataFrame) -> DataFrame:
    """Compute shared values, exact label matches and mean Jaccard similarity per column and model pair.

    The history is first deduplicated to each model's latest mapping, so each side of the join has at most one row
    per value and model, no matter how often the value was labelled.
    """
    keys = (*VALUE_KEY, "model_name")
    latest_mappings = get_latest_per_key(
        history.select(*keys, *RECENCY_COLUMNS, "labels"), keys, RECENCY_COLUMNS
    )

    def build_join_side(suffix: str) -> DataFrame:
        model = F.col("model_name").alias(f"model_{suffix}")
        return latest_mappings.select(
            *VALUE_KEY, model, to_label_set("labels").alias(suffix)
        )

    jaccard = F.try_divide(
        F.array_size(F.array_intersect("a", "b")), F.array_size(F.array_union("a", "b"))
    )
    return (
        build_join_side("a")
        .join(build_join_side("b"), list(VALUE_KEY))
        .filter(F.col("model_a") < F.col("model_b"))
        .groupBy("column_name", "model_a", "model_b")
        .agg(
            F.count("*").alias("shared_values"),
            F.count_if(F.col("a") == F.col("b")).alias("equal_values"),
            F.avg(F.coalesce(jaccard, F.lit(1.0))).alias("mean_overlap"),
        )
    )


def find_merged_numeric_variants(history: DataFrame) -> DataFrame:
    """Return groups of current values that differ only in their numbers but have the same labels."""
    return (
        get_current_mappings(history)
        .groupBy(
            "column_name",
            mask_numbers("raw_value").alias("text_pattern"),
            to_label_set("labels").alias("labels"),
        )
        .agg(
            F.count("*").alias("n_values"),
            F.min("raw_value").alias("lowest_value"),
            F.max("raw_value").alias("highest_value"),
        )
        .filter(F.col("n_values") > 1)
    )


def find_unsplit_values(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return current mappings in ``columns`` where a multi-item value has fewer labels than items."""
    counts = get_current_mappings(
        history.filter(F.col("column_name").isin(*columns))
    ).select(
        *VALUE_KEY,
        "mapping_id",
        F.array_size(pieces("raw_value")).alias("n_pieces"),
        F.array_size(clean_labels("labels")).alias("n_labels"),
    )
    return counts.filter(
        (F.col("n_pieces") > 1) & (F.col("n_pieces") > F.col("n_labels"))
    )


def sample_per_label(history: DataFrame, size: int = 5) -> DataFrame:
    """Sample up to ``size`` current values per column and label, with each label's total value count.

    Taking the lowest SHA-256 digests makes the sample deterministic, so it changes only where the mappings do.
    """
    keys = ["column_name", "label"]
    value_labels = get_current_mappings(history).select(
        *VALUE_KEY, F.explode(clean_labels("labels")).alias("label")
    )
    label_counts = value_labels.groupBy(keys).agg(F.count("*").alias("label_values"))
    sampled = get_top_n_per_key(
        value_labels, keys, [F.sha2("raw_value", 256)], size, "sample_no"
    )
    return sampled.join(label_counts, keys).select(
        *keys, "sample_no", "raw_value", "label_values"
    )
