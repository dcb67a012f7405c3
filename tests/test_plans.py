"""Tests for the physical plans of queries that read the largest table."""

from labelmill.queries.sources import source_query_latest_events
from labelmill.queries.taxonomy import taxonomy_labels
from tests.helpers import physical_plan


def test_taxonomy_labels_uses_one_shuffle_and_no_window(spark, generated_dir):
    plan = physical_plan(taxonomy_labels(spark, generated_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan


def test_latest_events_uses_one_scan_and_does_not_explode_packages(
    spark, set_conf, as_if_large, generated_dir
):
    set_conf("spark.sql.adaptive.enabled", "false")
    plan = physical_plan(source_query_latest_events(spark, generated_dir))
    assert (
        plan.count("FileScan parquet [source_event_id") == 1 and "Generate" not in plan
    )
