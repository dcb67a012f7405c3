"""Tests that lookup joins match plain joins regardless of table size or key skew."""

import pytest
from pyspark.sql import functions as F

from labelmill.operators.frames import (
    aggregate_by_row_key,
    repartition_if_small,
    explode_with_row_key,
)
from labelmill.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    materialize_with_size,
)
from tests.helpers import (
    assert_same_rows,
    max_partition_fraction,
    physical_plan,
    collect_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 60% of rows share one hot key and 20% have a null key."""
    key = F.when(F.col("id") % 5 < 3, 7).when(F.col("id") % 5 == 3, F.col("id"))
    return spark.range(20_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(0, 20_000, 7).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("found")
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(as_if_large, skewed, table, how):
    assert_same_rows(
        lookup_join(skewed, table, ["key"], how).collect(),
        skewed.join(table, "key", how).collect(),
    )


def test_supports_struct_join_key_with_non_nullable_field(as_if_large, skewed, table):
    left_df, lookup_df = (
        df.withColumn("key", F.struct(F.hash(F.col("key").cast("long"))))
        for df in (skewed, table)
    )
    assert_same_rows(
        lookup_join(left_df, lookup_df, ["key"]).collect(),
        left_df.join(lookup_df, "key", "left").collect(),
    )


def test_distributes_hot_keys_across_partitions(as_if_large, set_conf, skewed, table):
    set_conf("spark.sql.shuffle.partitions", "32")
    assert max_partition_fraction(skewed.join(table, "key", "left")) > 0.59
    assert max_partition_fraction(lookup_join(skewed, table, ["key"])) < 0.15


def test_broadcasts_lookup_table_only_within_threshold(set_conf, skewed, table):
    assert "BroadcastHashJoin" in physical_plan(lookup_join(skewed, table, ["key"]))
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1000")
    assert "Broadcast" not in physical_plan(lookup_join(skewed, table, ["key"]))


def test_broadcasts_filtered_large_table_based_on_measured_size(
    spark, set_conf, skewed
):
    set_conf("spark.sql.adaptive.enabled", "false")
    filtered_df = (
        spark.range(5_000_000).filter(F.col("id") % 1_000_000 == 7).toDF("key")
    )
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(skewed, filtered_df, ["key"])
    )


@pytest.mark.parametrize(
    "bulk",
    ["text", "array(text)", "struct(array(text))", "map(1, text)", "binary(text)"],
)
def test_does_not_broadcast_small_file_with_large_rows(
    spark, set_conf, skewed, tmp_path, bulk
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "50000")
    texts_df = (
        spark.range(100)
        .coalesce(1)
        .select(F.col("id").alias("key"), F.repeat(F.lit("x"), 10_000).alias("text"))
    )
    texts_df.select("key", F.expr(bulk).alias("bulk")).write.parquet(
        str(tmp_path / "bulky")
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 50_000
    large_rows_df = spark.read.parquet(str(tmp_path / "bulky"))
    assert "Broadcast" not in physical_plan(
        lookup_join(skewed.limit(9), large_rows_df, ["key"])
    )


def test_does_not_broadcast_table_exceeding_threshold_after_explode(
    spark, set_conf, skewed
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "50000")
    exploded_df = spark.range(1).select(
        F.explode(F.sequence("id", F.lit(100_000))).alias("key")
    )
    assert "Broadcast" not in physical_plan(lookup_join(skewed, exploded_df, ["key"]))


def test_prefilter_by_keys_does_not_shuffle_large_table(spark, set_conf, written_plans):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1000")
    filtered = prefilter_by_keys(
        materialize_with_size(spark.range(500_000)),
        spark.range(3).union(spark.range(2)),
    )
    assert (
        sorted(collect_tuples(filtered.rows)) == [(0,), (1,), (2,)]
        and filtered.fits_broadcast
    )
    assert (
        "BroadcastHashJoin" in written_plans[-1]
        and "Exchange hashpartitioning" not in written_plans[-1]
    )


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (4, False)])
def test_repartitions_small_input_only_if_cores_would_be_idle(
    spark, tmp_path, files, is_shuffled
):
    spark.range(100_000, numPartitions=files).select(
        F.xxhash64("id").alias("n")
    ).write.parquet(str(tmp_path / "rows"))
    assert (
        "Exchange"
        in physical_plan(
            repartition_if_small(spark.read.parquet(str(tmp_path / "rows")))
        )
    ) == is_shuffled


def test_explode_then_aggregate_preserves_original_rows(spark):
    df = spark.createDataFrame(
        [("a", [1, 2, 3]), ("b", []), (None, None)], "name string, numbers array<int>"
    )
    aggregated_df = aggregate_by_row_key(
        explode_with_row_key(df, F.col("numbers")).repartition(3), F.sum("item")
    )
    assert_same_rows(
        collect_tuples(aggregated_df),
        [("a", [1, 2, 3], 6), ("b", [], None), (None, None, None)],
    )
