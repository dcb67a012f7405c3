"""Detect synonymous labels produced by different batches and runs.

Labels that differ only in case or whitespace are always merged. Other labels are synonyms if they are assigned to
similar text. A ``PhraseModel`` predicts a label for each value, and a label is a synonym of a more frequent one if
that one is predicted for most of its values. Three rules prevent false merges:

* a value that contains its label's first word, but not the predicted label's, is correctly labelled and does not vote;
* both labels must have the same specification, that is, the same numbers with the same units;
* a label that a model assigned together with the other to a single item is a broader term, not a synonym.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.labels import clean_labels
from labelmill.functions.text import pieces, specification, text_form
from labelmill.operators.joins import lookup_join
from labelmill.operators.learning import PhraseModel
from labelmill.operators.ordering import get_latest_per_key
from labelmill.operators.spelling import (
    cluster_forms,
    most_frequent,
    count_normalized_forms,
)
from labelmill.workspace import materialize

#: Minimum leave-one-out confidence for a value to vote for its predicted label.
MIN_VOTE_CONFIDENCE = 0.5


def discover_synonyms(
    history: DataFrame, min_share: float = 0.6, min_values: int = 3
) -> DataFrame:
    """Return each non-blank ``label`` with its usage count, its group's most frequent label and the merge ``evidence``.

    ``evidence`` is 'spelling', 'usage', or null for an unchanged label. 'usage' requires another label to be predicted
    for ``min_share`` of the label's values, and for at least ``min_values`` of them. That minimum is one lower if the
    label contains every word of the other.
    """
    labels = materialize(
        history.select(F.explode(F.array_distinct("labels")).alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("n_rows"), text_form("label").alias("form"))
    ).filter(F.col("form") != "")
    forms = count_normalized_forms(labels.withColumnRenamed("label", "raw_value"))
    links = materialize(
        _find_usage_links(history, min_share, min_values).join(forms, "form")
    )
    pairs = (
        lookup_join(
            links, forms.toDF("usual", "usual_rows", "id_b"), ["usual"], "inner"
        )
        .filter(F.col("usual_rows") > F.col("n_rows"))
        .withColumnRenamed("id", "id_a")
    )

    spellings = labels.groupBy(F.col("form").alias("canonical_form")).agg(
        most_frequent("label").alias("canonical_label")
    )
    groups = lookup_join(
        cluster_forms(forms, pairs).select("form", "canonical_form"),
        spellings,
        ["canonical_form"],
    )
    usage_evidence = F.when(F.col("form") != F.col("canonical_form"), "usage")
    evidence = usage_evidence.when(
        F.col("label") != F.col("canonical_label"), "spelling"
    )
    return lookup_join(labels, groups, ["form"]).select(
        "label",
        F.col("n_rows").alias("n_mappings"),
        "canonical_label",
        evidence.alias("evidence"),
    )


def _find_usage_links(
    history: DataFrame, min_share: float, min_values: int
) -> DataFrame:
    """Pair each label's normalized ``form`` with the form predicted for most of its items (``usual``)."""
    examples = materialize(
        _split_compound_values(
            history.select("raw_value", "labels").distinct()
        ).distinct()
    )
    has_one_label = F.array_size("labels") == 1
    predictions = PhraseModel.train(examples.filter(has_one_label)).predict_left_out(
        examples, has_one_label
    )
    confident_label = F.when(
        F.col("confidence_score") >= MIN_VOTE_CONFIDENCE, F.col("predicted_label")
    )

    def contains_first_word(label_column: str) -> Column:
        return F.array_contains(
            F.split("raw_value", " "), F.substring_index(label_column, " ", 1)
        )

    votes = (
        predictions.withColumn("form", F.explode("labels"))
        .filter(~contains_first_word("form") | contains_first_word("predicted_label"))
        .groupBy("form", confident_label.alias("usual"))
        .agg(
            F.count("*").alias("votes"),
            F.bool_or(F.array_contains("labels", confident_label)).alias(
                "seen_together"
            ),
        )
    )
    top_candidates = get_latest_per_key(
        votes, ["form"], ["votes", "usual"], F.sum("votes").alias("all_votes")
    )
    contains_all_words = (
        F.array_size(F.array_except(F.split("usual", " "), F.split("form", " "))) == 0
    )
    return top_candidates.filter(
        (
            F.col("votes")
            >= F.greatest(
                min_values - contains_all_words.cast("int"),
                min_share * F.col("all_votes"),
            )
        )
        & ~F.col("seen_together")
        & (specification("form") == specification("usual"))
    ).select("form", "usual")


def _split_compound_values(mappings: DataFrame) -> DataFrame:
    """Split compound values into one row per item, normalizing both the item and its labels.

    Models return labels in item order. If the label and item counts differ, the value is not split.
    """

    def build_mapping(item: Column, item_labels: Column) -> Column:
        return F.struct(item.alias("thing"), item_labels.alias("own"))

    items, labels = F.col("things"), F.col("labels")
    paired = F.zip_with(
        items, labels, lambda item, label: build_mapping(item, F.array(label))
    )
    unsplit = F.array(build_mapping(F.col("raw_value"), labels))
    return (
        mappings.withColumn("things", pieces("raw_value"))
        .select(
            F.inline(
                F.when(F.array_size(items) == F.array_size(labels), paired).otherwise(
                    unsplit
                )
            )
        )
        .select(
            text_form("thing").alias("raw_value"),
            clean_labels(F.transform("own", text_form)).alias("labels"),
        )
    )
