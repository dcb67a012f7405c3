"""Order-dependent operations that avoid a single-partition sort: row numbers, limits, lag and top-N per key."""

import bisect
import itertools
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.errors import require_at_least
from labelmill.functions.names import named
from labelmill.workspace import materialize

#: The 1-based row number in source order. It is preserved through joins; sinks order by it but never write it.
ROW_NO = "_labelmill_row_no"

#: Spark's native limit stops scanning early and avoids a full sort, but ends in one task. Larger limits use row numbers.
MAX_NATIVE_LIMIT = 10_000

# ``monotonically_increasing_id`` stores the offset within a partition in these low bits, and the partition ID above.
_ROW_OFFSET_BITS = 33
_BLOCK_ROWS = 4096
_SOURCE_PARTITION_COL = "_labelmill_origin"


def sort_rows(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows globally. Columns given by name sort ascending with nulls last.

    Ties are broken by source partition ID, which lets range partitioning split a hot key across partitions.
    """
    sort_keys = [
        named(key).asc_nulls_last() if isinstance(key, str) else key for key in order
    ]
    return (
        rows.withColumn(_SOURCE_PARTITION_COL, F.spark_partition_id())
        .orderBy(*sort_keys, _SOURCE_PARTITION_COL)
        .drop(_SOURCE_PARTITION_COL)
    )


class Snapshot:
    """A materialized DataFrame with consecutive row numbers in its existing order (that of its final sort, if any).

    Each row is stored with its offset within its partition, so executor loss cannot change the numbering. Only the
    partition sizes are collected to the driver. To restart numbering from 1 for each group, set ``restart_at`` to the
    leading sort column, which must have low cardinality. ``save`` materializes the rows, by default to scratch space.
    """

    def __init__(
        self,
        rows: DataFrame,
        restart_at: str | None = None,
        save: Callable[[DataFrame], DataFrame] = materialize,
    ):
        self._saved = save(rows.withColumn(ROW_NO, F.monotonically_increasing_id()))
        partition_id = F.shiftright(ROW_NO, _ROW_OFFSET_BITS).cast("int")
        group_key = F.col(restart_at) if restart_at else F.lit("")
        segments_df = self._saved.groupBy(
            partition_id.alias("partition"), group_key.alias("group")
        ).agg(F.min(ROW_NO).alias("start"), F.count("*").alias("size"))

        partition_sizes = Counter()
        group_offsets = {}
        self.total = 0
        for segment in sorted(segments_df.collect(), key=lambda segment: segment.start):
            partition_sizes[segment.partition] += segment.size
            group_offsets.setdefault(segment.group, self.total)
            self.total += segment.size
        self._offsets = list(
            itertools.accumulate(
                (partition_sizes[n] for n in range(max(partition_sizes, default=0))),
                initial=0,
            )
        )

        # Parse the offsets from JSON so they form a single literal in the plan, regardless of the partition count.
        self._row_no = F.from_json(F.lit(str(self._offsets)), "array<bigint>")[
            partition_id
        ]
        self._row_no += F.col(ROW_NO).bitwiseAND(2**_ROW_OFFSET_BITS - 1) + 1
        if len(group_offsets) > 1:
            self._row_no -= F.create_map(
                *map(F.lit, itertools.chain(*group_offsets.items()))
            )[group_key]

    def rows(self) -> DataFrame:
        """Return all rows with their ``ROW_NO``."""
        return self._numbered(self._saved)

    def head(self, limit: int) -> DataFrame:
        """Return the rows numbered up to ``limit``. Parquet statistics let the scan skip later partitions."""
        num_partitions = bisect.bisect_left(self._offsets, limit)
        pruned_df = self._saved.filter(
            F.col(ROW_NO) < num_partitions << _ROW_OFFSET_BITS
        )
        return self._numbered(pruned_df).filter(F.col(ROW_NO) <= limit)

    def _numbered(self, materialized_df: DataFrame) -> DataFrame:
        return materialized_df.withColumn(ROW_NO, self._row_no).withMetadata(
            ROW_NO, {"total": self.total}
        )


def add_row_numbers(rows: DataFrame, restart_at: str | None = None) -> DataFrame:
    """Materialize the rows in a new ``Snapshot`` and return them with ``ROW_NO``."""
    return Snapshot(rows, restart_at).rows()


def get_numbered_row_count(rows: DataFrame) -> int:
    """Return the row count recorded in the ``ROW_NO`` column metadata at numbering time, without running a job."""
    return rows.schema[ROW_NO].metadata["total"]


def limit_rows(rows: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows, preserving their order, or all rows if ``limit`` is None."""
    require_at_least(1, row_limit=limit)
    if limit is None:
        return rows
    if limit <= MAX_NATIVE_LIMIT:
        return rows.limit(limit)
    is_within_local_limit = (
        F.monotonically_increasing_id().bitwiseAND(2**_ROW_OFFSET_BITS - 1) < limit
    )
    return (
        Snapshot(rows.filter(is_within_local_limit))
        .head(limit)
        .orderBy(ROW_NO)
        .drop(ROW_NO)
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the ``carried`` columns of the preceding row per key; null for the first row.

    A window partitioned by key would send a hot key to a single task. Instead, the rows are sorted globally and split
    into fixed-size blocks, each of which also gets a copy of the preceding block's last row.
    """
    numbered_df = add_row_numbers(sort_rows(rows, *keys, *order))
    block_id = F.expr(f"({ROW_NO} - 1) div {_BLOCK_ROWS}")
    next_row_block_id = F.expr(f"{ROW_NO} div {_BLOCK_ROWS}")
    key = F.struct(*keys)
    previous_row = F.lag(
        F.struct(key.alias("key"), F.struct(*carried).alias("carried"))
    )
    return (
        numbered_df.withColumn(
            "_block", F.explode(F.sequence(block_id, next_row_block_id))
        )
        .withColumn(
            "_before", previous_row.over(Window.partitionBy("_block").orderBy(ROW_NO))
        )
        .filter(F.col("_block") == block_id)
        .select(
            *rows.columns,
            F.when(F.col("_before.key") == key, F.col("_before.carried")).alias(
                "previous"
            ),
        )
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, plus any ``aggregates`` over the key's rows.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    aggregated_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("_latest"), *aggregates
    )
    return aggregated_df.select("*", "_latest.*").drop("_latest")


def get_top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with their 1-based rank in ``rank_column``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit before the shuffle.
    """
    require_at_least(1, limit=limit)
    ranked_df = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_column) <= limit)
