"""Jobs that learn or discover labels from the data to reduce remote model calls."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.categorizers.rules import RuleCategorizer
from labelmill.operators.columns import TargetColumn
from labelmill.operators.discovery import discover_categories
from labelmill.operators.learning import (
    PhraseModel,
    evaluate_predictions,
    compute_hit_rates_by_threshold,
    filter_labelled_examples,
)
from labelmill.operators.mappings import get_current_labels, get_current_mappings
from labelmill.operators.synonyms import discover_synonyms
from labelmill.operators.values import count_column_values
from labelmill.plans.cascade import label_with_cascade
from labelmill.queries.tables import (
    EVENTS,
    MAPPINGS,
    serialize_list_columns,
    read_table,
)
from labelmill.workspace import materialize, materialize_with_metrics

HOLDOUT_START = "2025-10-01"

_log = logging.getLogger(__name__)


def learned_label_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on values labelled before October 2025, predict labels for the later ones and log the hit rate."""
    evaluation, metrics = materialize_with_metrics(
        _evaluate_holdout(spark, data_dir),
        values=F.count("*"),
        hit_rate=F.avg(F.col("is_hit").cast("int")),
    )
    _log.info("hit rate on %(values)d held-out values: %(hit_rate)s", metrics)
    return evaluation.drop("confidence_score")


def learned_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the learned model's coverage and hit rate on the holdout set at each confidence threshold."""
    return compute_hit_rates_by_threshold(_evaluate_holdout(spark, data_dir))


def learned_categorize_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored labels, then predict a label and confidence for each unlabelled event value."""
    examples = materialize(_read_examples(spark, data_dir))
    values = materialize(
        count_column_values(read_table(spark, data_dir, EVENTS), "raw_value")
    )
    return PhraseModel.train(examples).predict(
        values.join(examples, "raw_value", "anti")
    )


def categorize_cheapest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event value using stored, nearest-match or learned labels, falling back to the model."""
    events = read_table(spark, data_dir, EVENTS)
    history = read_table(spark, data_dir, MAPPINGS)
    mappings = get_current_labels(history, "raw_value")
    return serialize_list_columns(
        label_with_cascade(
            events, TargetColumn("raw_value"), mappings, RuleCategorizer()
        ),
        "labels",
    )


def category_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group event values into categories derived from the data, with names of up to five words."""
    values = count_column_values(read_table(spark, data_dir, EVENTS), "raw_value")
    return serialize_list_columns(discover_categories(values), "categories")


def synonym_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map synonymous stored labels to their most frequent variant, without merging distinct specifications."""
    return discover_synonyms(read_table(spark, data_dir, MAPPINGS))


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, MAPPINGS).filter(
        F.col("column_name") == "raw_value"
    )
    return filter_labelled_examples(get_current_mappings(history))


def _evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = materialize(_read_examples(spark, data_dir))
    is_held_out = F.col("categorized_at") >= HOLDOUT_START
    return evaluate_predictions(
        PhraseModel.train(examples.filter(~is_held_out)), examples.filter(is_held_out)
    )
