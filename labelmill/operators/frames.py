"""Small helpers for building, combining and reshaping DataFrames."""

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Hash columns (96 bits in total) that identify the source row of each item from ``explode_with_row_key``.
ROW_KEY = ("_key", "_check")
#: The source row as a struct, populated only for the row's first item.
ROW_STRUCT_COLUMN = "_row"

# Spark reads up to 4 MiB of a file in one task, which suits a scan. CPU-bound work benefits from much smaller tasks.
_SCAN_TASK_BYTES = 4 << 20
_CPU_BOUND_TASK_BYTES = 96 << 10


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return functools.reduce(lambda left, right: left.unionByName(right), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as run summaries. Uses Arrow to avoid Python worker tasks."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input file size without running a job. The estimate is very large if any size is unknown."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize CPU-bound work. An input that already uses all cores is unchanged."""
    input_bytes = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, input_bytes // _CPU_BOUND_TASK_BYTES)
    is_underpartitioned = (
        input_bytes < num_cores * _SCAN_TASK_BYTES
        and max(1, len(df.inputFiles())) < num_partitions
    )
    return df.repartition(num_partitions) if is_underpartitioned else df


def explode_with_row_key(
    df: DataFrame, items: Column, *passthrough_columns: str
) -> DataFrame:
    """Explode each distinct row's array into ``item`` and ``offset``, with ``ROW_KEY`` and ``ROW_STRUCT_COLUMN``.

    Only ``passthrough_columns`` are repeated for every item. A plain explode would copy an entire text for each of
    its words, making the output size quadratic in the text length.
    """
    row_struct = F.struct(df.columns)
    key_hash = F.xxhash64(F.to_json(row_struct))
    check_hash = F.hash(F.to_json(row_struct))
    keyed_df = df.select(key_hash, check_hash, row_struct, items).toDF(
        *ROW_KEY, ROW_STRUCT_COLUMN, "items"
    )
    return keyed_df.select(
        "*", F.posexplode_outer("items").alias("offset", "item")
    ).select(
        *ROW_KEY,
        F.when(F.zeroifnull("offset") == 0, F.col(ROW_STRUCT_COLUMN)).alias(
            ROW_STRUCT_COLUMN
        ),
        "offset",
        "item",
        *(F.col(ROW_STRUCT_COLUMN)[name].alias(name) for name in passthrough_columns),
    )


def aggregate_by_row_key(exploded_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Reverse ``explode_with_row_key``, returning each original row with the given aggregates over its items."""
    aggregated_df = exploded_df.groupBy(*ROW_KEY).agg(
        F.any_value(ROW_STRUCT_COLUMN, ignoreNulls=True).alias(ROW_STRUCT_COLUMN),
        *aggregates,
    )
    return aggregated_df.select(f"{ROW_STRUCT_COLUMN}.*", "*").drop(
        *ROW_KEY, ROW_STRUCT_COLUMN
    )
