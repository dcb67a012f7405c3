"""Measure the coverage of stored mappings and the cost of labelling the remaining values.

Inputs come from ``unpivot_text_values`` and are aggregated per distinct value before any join to avoid hot-key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.operators.batching import compute_num_batches
from labelmill.operators.ordering import get_top_n_per_key
from labelmill.operators.values import VALUE_KEY, count_values, group_by_column_name


def measure_coverage(
    values: DataFrame, history: DataFrame, columns: Sequence[str], batch_size: int
) -> DataFrame:
    """Return each column's total and mapped counts of rows and distinct values, and the calls still needed."""
    mapped_values = (
        history.select(*VALUE_KEY).distinct().withColumn("is_mapped", F.lit(True))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("n_rows"))))

    totals = group_by_column_name(
        count_values(values).join(mapped_values, list(VALUE_KEY), "left"), columns
    ).agg(
        count_rows_where(F.lit(True)).alias("text_rows"),
        count_rows_where(F.col("is_mapped")).alias("mapped_rows"),
        F.count("raw_value").alias("distinct_values"),
        F.count("is_mapped").alias("mapped_values"),
    )
    return totals.withColumns(
        {
            "row_coverage": F.try_divide("mapped_rows", "text_rows"),
            "calls_needed": compute_num_batches(
                F.col("distinct_values") - F.col("mapped_values"), batch_size
            ),
        }
    )


def find_top_unmapped_values(
    values: DataFrame, history: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` most frequent unmapped values per column."""
    unmapped = count_values(values).join(
        history.select(*VALUE_KEY).distinct(), list(VALUE_KEY), "anti"
    )
    ranked = get_top_n_per_key(
        unmapped,
        ["column_name"],
        [F.desc("n_rows"), F.col("raw_value")],
        limit,
        "value_no",
    )
    return ranked.select("column_name", "value_no", "raw_value", "n_rows")
