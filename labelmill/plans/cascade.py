"""Label a column using the cheapest reliable source first, so only unresolved values are sent to the model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.categorizers.protocol import Categorizer
from labelmill.functions.text import pieces
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.categorize import TABLE_POLICY, OnFailure, categorize_values
from labelmill.operators.columns import TargetColumn
from labelmill.operators.frames import union_all
from labelmill.operators.learning import PhraseModel, filter_labelled_examples
from labelmill.operators.similarity import label_by_nearest_match
from labelmill.operators.values import count_column_values
from labelmill.workspace import materialize


def label_with_cascade(
    df: DataFrame,
    target: TargetColumn,
    mappings_df: DataFrame,
    categorizer: Categorizer,
    min_confidence: float = 0.8,
    policy: BatchPolicy = TABLE_POLICY,
) -> DataFrame:
    """Return one row per distinct target value with its ``labels``, label source (``labelled_by``) and ``score``.

    Sources are tried in order: an existing mapping with a usable label ('stored'), the most similar such mapping
    ('nearest'), a model trained on those mappings if it reaches ``min_confidence`` ('learned'), and the categorizer
    ('model'). The trained model predicts a single label, so multi-part values skip that stage. ``labels`` is null
    where the categorizer failed.
    """

    def tag_label_source(
        labelled_df: DataFrame, labelled_by: str, score: Column
    ) -> DataFrame:
        source_col = F.lit(labelled_by).alias("labelled_by")
        return labelled_df.select(
            "raw_value", "labels", source_col, score.cast("double").alias("score")
        )

    examples_df = materialize(
        filter_labelled_examples(mappings_df.select("raw_value", "labels"))
    )
    values_df = materialize(count_column_values(df, target.name).select("raw_value"))
    stored_df = tag_label_source(
        values_df.join(examples_df, "raw_value"), "stored", F.lit(None)
    )
    matched_df = materialize(
        stored_df.union(
            tag_label_source(
                label_by_nearest_match(values_df, examples_df),
                "nearest",
                F.col("similarity"),
            )
        )
    )

    unmatched_df = materialize(values_df.join(matched_df, "raw_value", "anti"))
    predictions_df = PhraseModel.train(examples_df).predict(
        unmatched_df.filter(F.array_size(pieces("raw_value")) == 1)
    )
    confident_df = predictions_df.filter(
        F.col("confidence_score") >= min_confidence
    ).withColumn("labels", F.array("predicted_label"))
    learned_df = materialize(
        tag_label_source(confident_df, "learned", F.col("confidence_score"))
    )

    remaining_df = unmatched_df.join(learned_df, "raw_value", "anti").withColumn(
        "column_name", F.lit(target.name)
    )
    categorized_df = categorize_values(
        remaining_df, [target], categorizer, policy, OnFailure.SPLIT
    ).values()
    return union_all(
        [matched_df, learned_df, tag_label_source(categorized_df, "model", F.lit(None))]
    )
