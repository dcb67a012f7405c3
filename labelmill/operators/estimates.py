"""Approximate statistics for planning a run. Each task aggregates its rows into a fixed-size, mergeable sketch."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.errors import SettingsError
from labelmill.operators.batching import compute_num_batches
from labelmill.operators.values import group_by_column_name

# 2**14 registers give a standard error of about 0.8 percent.
_HLL_BITS = 14
# Pre-merge sketches in this many groups so that no single task has to merge one from every input partition.
_MERGE_GROUPS = 256
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def estimate_distinct(
    values: DataFrame, columns: Sequence[str], batch_size: int
) -> DataFrame:
    """Count rows and estimate distinct values and model calls per column, from ``unpivot_text_values`` output."""
    sketches = values.groupBy("column_name").agg(
        F.count("*").alias("text_rows"),
        F.hll_sketch_agg("raw_value", _HLL_BITS).alias("sketch"),
    )
    estimates = group_by_column_name(sketches, columns).agg(
        F.zeroifnull(F.max("text_rows")).alias("text_rows"),
        F.zeroifnull(F.max(F.hll_sketch_estimate("sketch"))).alias("estimated_values"),
    )
    return estimates.withColumn(
        "estimated_calls", compute_num_batches("estimated_values", batch_size)
    )


def find_frequent_values(values: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters in one pass: every ``raw_value`` with at least ``min_share`` of rows, none under half that.

    A frequent-items sketch tracking ``n`` values has an error of at most ``3.5 / n`` of the rows. Here that is under a
    quarter of ``min_share``, so a threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    if not 0.0001 <= min_share <= 1:
        raise SettingsError(f"min_share must lie from 0.0001 to 1, not {min_share}")
    n_tracked = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {k})"
    )
    return (
        values.select(
            "raw_value", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(raw_value, {n_tracked})").alias("sketch"),
        )
        .groupBy(F.lit(0).alias("all_groups"))
        .agg(F.sum("n_rows").alias("total_rows"), top_k.alias("top"))
        .select(F.inline("top").alias("raw_value", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def estimate_latency_quantiles(
    calls: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return the timed call count and approximate ``p<percentile>_ms`` latencies per model and column."""
    keys = ("model_name", "column_name")
    timed_calls = (
        calls.filter(F.col("latency_ms").isNotNull())
        .select("call_id", *keys, "latency_ms")
        .distinct()
    )
    quantiles = F.percentile_approx(
        "latency_ms", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return timed_calls.groupBy(*keys).agg(
        F.count("*").alias("calls"),
        *(quantiles[index].alias(f"p{p}_ms") for index, p in enumerate(percentiles)),
    )
