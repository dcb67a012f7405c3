"""Aggregations by label. Multi-label rows count in full under each label; unlabelled rows count under '(none)'."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.labels import NONE_LABEL, labels_or_placeholder
from labelmill.functions.text import has_text, strip
from labelmill.operators.joins import (
    Measured,
    lookup_join,
    prefilter_by_keys,
    materialize_with_size,
)
from labelmill.workspace import materialize


def build_label_lookup(mappings_df: DataFrame) -> Measured:
    """Materialize a lookup table from ``raw_value`` to its labels, for reuse across aggregations."""
    non_empty_df = mappings_df.filter(F.col("raw_value") != "")
    return materialize_with_size(
        non_empty_df.select(
            "raw_value", labels_or_placeholder("labels").alias("labels")
        )
    )


def explode_by_label(df: DataFrame, label_lookup: Measured) -> DataFrame:
    """Join to the ``build_label_lookup`` table on ``raw_value`` and return one row per input row and ``label``."""
    labels = F.coalesce("labels", F.array(F.lit(NONE_LABEL)))
    return (
        lookup_join(df, label_lookup, ["raw_value"])
        .withColumn("label", F.explode(labels))
        .drop("labels")
    )


def aggregate_spend_by_label(
    packages_df: DataFrame, agencies_df: DataFrame, title_mappings_df: DataFrame
) -> DataFrame:
    """Return the package count and exact total amount per title label, province and signing quarter."""
    enriched_df = lookup_join(
        packages_df, agencies_df.select("agency_no", "province"), ["agency_no"]
    )
    quarter = F.date_format("signed_on", "yyyy-'Q'Q").alias("signed_quarter")
    facts_df = enriched_df.select(
        strip("title").alias("raw_value"), "province", quarter, "amount"
    )
    return (
        explode_by_label(
            facts_df.fillna(NONE_LABEL, ["province", "signed_quarter"]),
            build_label_lookup(title_mappings_df),
        )
        .groupBy("label", "province", "signed_quarter")
        .agg(
            F.count("*").alias("packages"),
            F.zeroifnull(F.sum("amount")).cast("decimal(38,2)").alias("total_amount"),
        )
    )


def count_daily_labels(events_df: DataFrame, label_lookup: Measured) -> DataFrame:
    """Count events per event date and label, excluding those with no event time or no value."""
    valid_df = events_df.filter(F.col("event_time").isNotNull() & has_text("raw_value"))
    facts_df = valid_df.select(
        F.col("event_time").cast("date").alias("event_day"),
        strip("raw_value").alias("raw_value"),
    )
    # Aggregate before the join to reduce each hot key to one row per day.
    counts_df = facts_df.groupBy("event_day", "raw_value").count()
    if not label_lookup.fits_broadcast:
        counts_df = materialize(counts_df)
    labelled_df = explode_by_label(
        counts_df, prefilter_by_keys(label_lookup, counts_df.select("raw_value"))
    )
    return labelled_df.groupBy("event_day", "label").agg(F.sum("count").alias("n_rows"))
