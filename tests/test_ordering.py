"""Tests for row numbering and sorting across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from labelmill.errors import SettingsError
from labelmill.operators import ordering
from labelmill.operators.batching import BATCHES_PER_TASK, BatchPolicy
from labelmill.operators.ordering import ROW_NO
from tests.helpers import max_partition_fraction, physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_numbers_are_consecutive_in_sort_order(spark):
    df = spark.range(1000, numPartitions=7).select((F.col("id") * 37 % 1000).alias("n"))
    numbered_df = ordering.add_row_numbers(ordering.sort_rows(df, "n"))
    assert sorted(collect_tuples(numbered_df)) == [(n, n + 1) for n in range(1000)]
    assert ordering.get_numbered_row_count(numbered_df) == 1000


def test_snapshot_head_numbers_rows_consecutively_across_empty_partitions(spark):
    ids = [n for n in range(100) if n // 10 in (2, 3, 7)]
    snapshot = ordering.Snapshot(
        spark.range(100, numPartitions=10).filter(F.col("id").isin(ids))
    )
    expected = [(n, row_number) for row_number, n in enumerate(ids, start=1)]
    for limit in (1, 10, 11, 25, 99):
        assert sorted(collect_tuples(snapshot.head(limit))) == expected[:limit]


def test_row_numbers_restart_for_each_group(spark):
    df = (
        spark.range(300)
        .select((F.col("id") % 3).cast("string").alias("part"), "id")
        .orderBy("part", "id")
    )
    assert all(
        row[ROW_NO] == row.id // 3 + 1
        for row in ordering.add_row_numbers(df, restart_at="part").collect()
    )


def test_sort_avoids_partition_skew_on_duplicate_keys(spark):
    skewed_df = spark.range(8000, numPartitions=16).select(
        F.when(F.col("id") < 0, "rare").otherwise("same").alias("text")
    )
    assert max_partition_fraction(ordering.sort_rows(skewed_df, "text")) < 0.4


def test_nulls_sort_last(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "n int")
    assert collect_tuples(ordering.sort_rows(df, "n")) == [(1,), (2,), (None,)]


def test_large_limit_preserves_order_and_uses_multiple_partitions(spark):
    limit = ordering.MAX_NATIVE_LIMIT + 1
    limited_df = ordering.limit_rows(
        spark.range(2 * limit).orderBy(F.desc("id")), limit
    )
    assert [row.id for row in limited_df.collect()] == list(
        range(2 * limit - 1, limit - 1, -1)
    )
    assert max_partition_fraction(limited_df) < 0.5


def test_large_limit_does_not_materialize_entire_source(spark):
    limited_df = ordering.limit_rows(spark.range(3_000_000, numPartitions=2), 100_001)
    assert (
        limited_df.count() == 100_001
        and spark.read.parquet(*limited_df.inputFiles()).count() == 200_002
    )


def test_with_previous_row_matches_window_lag_across_blocks(spark):
    df = spark.range(13_000).select(
        F.when(F.col("id") % 5 > 0, 0).otherwise(F.col("id") % 7).alias("key"), "id"
    )
    expected_df = df.withColumn(
        "previous", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    actual_df = ordering.with_previous_row(df, ["key"], ["id"], ["id"]).withColumn(
        "previous", F.col("previous.id")
    )
    assert sorted(collect_tuples(actual_df)) == sorted(collect_tuples(expected_df))


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = ordering.get_top_n_per_key(
        spark.range(100).withColumn("key", F.col("id") % 2),
        ["key"],
        [F.desc("id")],
        2,
        "no",
    )
    assert sorted(collect_tuples(top_df)) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "Partial" in physical_plan(top_df)


def test_task_count_depends_on_batches_cores_and_max_tasks(spark):
    assert BatchPolicy().task_count(spark, 0) == 1
    assert BatchPolicy().task_count(spark, 11) == 2
    assert BatchPolicy().task_count(spark, 10 * BATCHES_PER_TASK * 100) == 100
    assert BatchPolicy(max_tasks=3).task_count(spark, 10**9) == 3


@pytest.mark.parametrize(
    "setting",
    [{"batch_size": 0}, {"max_attempts": 0}, {"pause_seconds": -1}, {"max_tasks": 0}],
)
def test_batch_policy_rejects_out_of_range_settings(setting):
    with pytest.raises(SettingsError):
        BatchPolicy(**setting)
