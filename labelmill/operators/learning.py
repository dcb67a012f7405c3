"""A local classifier trained on earlier model labels, used in place of remote calls.

The model is a decision list (Yarowsky, 1994). Each phrase (word n-gram) in the training values becomes one rule: its
most frequent label and a confidence score. A new value gets the label of its highest-confidence phrase. Training is
a count aggregation and prediction is one lookup per phrase, so neither cost grows with the number of labels. The
model is stored as an ordinary table of any size, and its results are deterministic.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.binding import evaluate_once
from labelmill.functions.labels import MAX_LABEL_WORDS, clean_labels
from labelmill.functions.text import text_form
from labelmill.operators.frames import (
    aggregate_by_row_key,
    repartition_if_small,
    explode_with_row_key,
)
from labelmill.operators.joins import Measured, lookup_join, materialize_with_size
from labelmill.operators.ordering import get_latest_per_key

#: Confidence is ``hits / (phrase_values + CONFIDENCE_SMOOTHING)``, so rare phrases don't outrank well-supported ones.
CONFIDENCE_SMOOTHING = 2

# Sentinel phrase added to every text. Its rule predicts the most frequent label when no other phrase matches.
_FALLBACK_PHRASE_HASH = 0


@dataclass(frozen=True)
class PhraseModel:
    """A model with one ``label`` and ``confidence_score`` per hashed ``phrase``. Write out ``rules`` to persist it."""

    rules: Measured

    @classmethod
    def train(cls, examples_df: DataFrame) -> Self:
        """Train a model on distinct ``raw_value`` rows and their ``labels``."""
        counts_df = (
            repartition_if_small(examples_df.select("raw_value", "labels"))
            .select(_hash_ngrams("raw_value").alias("phrases"), "labels")
            .select(
                "phrases", F.posexplode(clean_labels("labels")).alias("offset", "label")
            )
            .withColumn("phrase", F.explode_outer("phrases"))
            .groupBy("phrase", "label")
            # Count each value only under its first label, so ``n_values`` sums to the number of values per phrase.
            .agg(
                F.count("*").alias("hits"),
                F.count_if(F.col("offset") == 0).alias("n_values"),
            )
        )
        top_labels_df = get_latest_per_key(
            counts_df,
            ["phrase"],
            ["hits", "label"],
            F.sum("n_values").alias("phrase_values"),
        )
        smoothed_precision = F.col("hits") / (
            F.col("phrase_values") + CONFIDENCE_SMOOTHING
        )
        confidence = F.when(F.col("phrase") == _FALLBACK_PHRASE_HASH, 0.0).otherwise(
            smoothed_precision
        )
        rules_df = top_labels_df.select(
            "phrase",
            "label",
            "hits",
            "phrase_values",
            confidence.alias("confidence_score"),
        )
        return cls(materialize_with_size(rules_df))

    def predict(self, values_df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``confidence_score`` to distinct rows with a ``raw_value``.

        A value with no known phrase gets the most frequent label, with a confidence of 0.
        """
        return self._apply(values_df, F.col("confidence_score"))

    def predict_left_out(
        self, examples_df: DataFrame, is_training_row: Column
    ) -> DataFrame:
        """Predict rows that have ``labels``, using leave-one-out confidence where ``is_training_row`` is true."""
        annotated_df = examples_df.withColumn(
            "_own", F.when(is_training_row, F.col("labels"))
        )
        training_labels = F.col("_own")
        hits = F.col("hits") - F.zeroifnull(
            F.array_contains(training_labels, F.col("label")).cast("int")
        )
        smoothed_precision = hits / (
            F.col("phrase_values")
            - training_labels.isNotNull().cast("int")
            + CONFIDENCE_SMOOTHING
        )
        confidence = F.when(F.col("phrase") == _FALLBACK_PHRASE_HASH, 0.0).otherwise(
            smoothed_precision
        )
        return self._apply(annotated_df, confidence, "_own").drop("_own")

    def _apply(
        self, values_df: DataFrame, confidence: Column, *passthrough_columns: str
    ) -> DataFrame:
        phrases_df = explode_with_row_key(
            repartition_if_small(values_df),
            _hash_ngrams("raw_value"),
            *passthrough_columns
        ).withColumnRenamed("item", "phrase")
        best_rule = F.max(F.struct(confidence.alias("confidence_score"), "label"))
        return aggregate_by_row_key(
            lookup_join(phrases_df, self.rules, ["phrase"]),
            best_rule.label.alias("predicted_label"),
            F.zeroifnull(best_rule.confidence_score).alias("confidence_score"),
        )


def filter_labelled_examples(mappings_df: DataFrame) -> DataFrame:
    """Return the mappings with at least one non-null, non-empty label."""
    return mappings_df.filter(F.array_size(clean_labels("labels")) > 0)


def evaluate_predictions(model: PhraseModel, examples_df: DataFrame) -> DataFrame:
    """Predict held-out examples from their text; ``is_hit`` is true if the prediction is among their labels."""
    predictions_df = model.predict(examples_df.select("raw_value", "labels"))
    is_hit = F.coalesce(
        F.array_contains("labels", F.col("predicted_label")), F.lit(False)
    )
    return predictions_df.select(
        "raw_value", "predicted_label", "confidence_score", is_hit.alias("is_hit")
    )


def compute_hit_rates_by_threshold(evaluation_df: DataFrame) -> DataFrame:
    """Compute the count and hit rate of ``evaluate_predictions`` rows per ``min_confidence``, in steps of 0.1."""
    threshold_steps = F.sequence(
        F.lit(0), F.floor(F.col("confidence_score") * 10).cast("int")
    )
    return (
        evaluation_df.withColumn("tenths", F.explode(threshold_steps))
        .groupBy((F.col("tenths") / 10).alias("min_confidence"))
        .agg(F.count("*").alias("n_values"), F.count_if("is_hit").alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("n_values"))
    )


def _hash_ngrams(text_column: str) -> Column:
    """Return the distinct hashes of the text's n-grams of one to five words, plus the fallback phrase hash."""
    # Mark words that precede a number, so 'pipa air' without a size gets a separate rule from 'pipa air 2 inci'.
    tokens = F.split(F.regexp_replace(text_form(text_column), " (?=[0-9])", "# "), " ")

    def build_ngram_hashes(token_hashes: Column) -> Column:
        def hash_ngrams_at(token_hash: Column, offset: Column) -> Column:
            ngram = [
                token_hash,
                *(
                    F.get(token_hashes, offset + step)
                    for step in range(1, MAX_LABEL_WORDS)
                ),
            ]
            return F.array(
                [F.xxhash64(*ngram[: end + 1]) for end in range(MAX_LABEL_WORDS)]
            )

        return F.array_union(
            F.flatten(F.transform(token_hashes, hash_ngrams_at)),
            F.array(F.lit(_FALLBACK_PHRASE_HASH)),
        )

    return evaluate_once(
        F.transform(tokens, lambda token: F.xxhash64(token)), build_ngram_hashes
    )
