"""Tests that sketch-based estimates stay within their error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from labelmill.operators.estimates import estimate_distinct, find_frequent_values
from labelmill.queries.replies import approx_reply_latency
from labelmill.queries.sources import approx_distinct_values, approx_frequent_values
from tests.helpers import run_sql


@pytest.fixture(params=["generated_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def count_texts(folder, table, column):
    _, rows = run_sql(
        folder, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
    )
    return Counter(value.strip() for (value,) in rows if value.strip())


def assert_frequent(estimates, exact_counts):
    total = exact_counts.total()
    assert {value for value, n in exact_counts.items() if n >= 0.001 * total} <= {
        row.raw_value for row in estimates
    }
    for row in estimates:
        assert row.total_rows == total and exact_counts[row.raw_value] >= 0.0005 * total
        assert abs(row.estimated_rows - exact_counts[row.raw_value]) <= 0.0005 * total


def test_approx_distinct_values_within_error_bounds(spark, folder):
    rows = approx_distinct_values(spark, folder).collect()
    assert len(rows) == 6
    for row in rows:
        table = (
            "event_raw_staging"
            if row.column_name in ("raw_value", "channel")
            else "original_data"
        )
        exact_counts = count_texts(folder, table, row.column_name)
        assert row.text_rows == exact_counts.total()
        assert abs(row.estimated_values - len(exact_counts)) <= max(
            2, 0.05 * len(exact_counts)
        )
        assert row.estimated_calls == -(-row.estimated_values // 100)


def test_estimate_distinct_when_cardinality_exceeds_sketch_size(spark):
    values_df = spark.range(400_000).select(
        F.lit("x").alias("column_name"), F.col("id").cast("string").alias("raw_value")
    )
    assert estimate_distinct(
        values_df, ["x"], 100
    ).first().estimated_values == pytest.approx(400_000, rel=0.05)


def test_approx_frequent_values_within_error_bounds(spark, folder):
    exact_counts = count_texts(folder, "event_raw_staging", "raw_value")
    assert_frequent(approx_frequent_values(spark, folder).collect(), exact_counts)


def test_find_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    permuted_id = F.col("id") * 7919 % 400_000
    value_id = F.when(permuted_id < 90_000, F.floor(F.sqrt(permuted_id))).otherwise(
        permuted_id
    )
    values_df = spark.range(400_000, numPartitions=5).select(
        F.concat(F.lit("é"), value_id).alias("raw_value")
    )
    exact_counts = Counter(
        f"é{int(n**0.5) if n < 90_000 else n}" for n in range(400_000)
    )
    assert_frequent(find_frequent_values(values_df).collect(), exact_counts)


def test_latency_quantiles_within_rank_error(spark, folder):
    sql = "SELECT DISTINCT call_id, model_name, column_name, latency_ms FROM model_replies WHERE latency_ms IS NOT NULL"
    groups = defaultdict(list)
    for _, *key, latency in run_sql(folder, sql)[1]:
        groups[tuple(key)].append(latency)

    rows = approx_reply_latency(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for row in rows:
        group = groups[row[:2]]
        for quantile, estimate in zip(
            (0.5, 0.95, 0.99), (row.p50_ms, row.p95_ms, row.p99_ms)
        ):
            assert estimate in group
            assert sum(latency < estimate for latency in group) <= (
                quantile + 0.005
            ) * len(group)
            assert sum(latency <= estimate for latency in group) >= (
                quantile - 0.005
            ) * len(group)
