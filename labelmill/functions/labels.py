"""Column expressions for label arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.binding import evaluate_once
from labelmill.functions.text import pieces

MAX_LABEL_WORDS = 5
# Fallback label for a value with nothing to categorize: Indonesian for "other".
OTHER_LABEL = "Lainnya"
# Placeholder for a missing label or dimension in reports.
NONE_LABEL = "(none)"


def to_label_set(labels: Column | str) -> Column:
    """Return the distinct non-null labels sorted by code point, so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(F.array_compact(labels)))


def clean_labels(labels: Column | str) -> Column:
    """Deduplicate labels and drop null or empty ones."""
    return F.array_except(labels, F.array(F.lit(""), F.lit(None)))


def labels_or_placeholder(labels: Column | str) -> Column:
    """Return the cleaned labels, or ``[NONE_LABEL]`` if there are none, so that ``explode`` drops no rows."""
    return _default_if_empty(clean_labels(labels), NONE_LABEL)


def labels_by_rule(text: Column | str) -> Column:
    """Compute the ``RuleCategorizer`` labels as a native expression: one label per conjunction-separated part."""
    truncated = F.transform(
        pieces(text), lambda part: F.substring_index(part, " ", MAX_LABEL_WORDS)
    )
    return _default_if_empty(truncated, OTHER_LABEL)


def _default_if_empty(labels: Column, fallback: str) -> Column:
    fallback_array = F.array(F.lit(fallback))
    return evaluate_once(
        labels,
        lambda items: F.when(F.array_size(items) > 0, items).otherwise(fallback_array),
    )
