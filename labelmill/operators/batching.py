"""Fixed-size batching for remote calls, with retry and concurrency settings."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.endpoint import RateLimited
from labelmill.errors import require_at_least
from labelmill.operators.ordering import ROW_NO

#: Upper bound on the average number of batches per task. A lost task resends only its own batches.
BATCHES_PER_TASK = 5000
#: Initial and maximum exponential backoff, used when a rate-limited response gives no retry delay.
BACKOFF_SECONDS = (0.5, 60.0)

Answer = TypeVar("Answer")


@dataclass(frozen=True)
class BatchPolicy:
    """Batch size, retry and concurrency settings for categorizer and API calls."""

    batch_size: int = 10
    max_attempts: int = 4
    pause_seconds: float = 0.0
    #: Maximum concurrent calls, for rate-limited services. None uses the whole cluster.
    max_tasks: int | None = None
    #: Maximum total time an attempt may wait on rate limits before it fails.
    max_wait_seconds: float = 300.0

    def __post_init__(self):
        require_at_least(
            1,
            batch_size=self.batch_size,
            max_attempts=self.max_attempts,
            max_tasks=self.max_tasks,
        )
        require_at_least(
            0, pause_seconds=self.pause_seconds, max_wait_seconds=self.max_wait_seconds
        )

    def attempts(self) -> Iterator[int]:
        """Yield attempt numbers starting at 1, sleeping before each retry."""
        for attempt in range(1, self.max_attempts + 1):
            if attempt > 1 and self.pause_seconds:
                time.sleep(self.pause_seconds)
            yield attempt

    def patiently(self, call: Callable[[], Answer]) -> Answer:
        """Invoke ``call``, retrying with backoff on ``RateLimited`` within the ``max_wait_seconds`` budget."""
        total_wait, (backoff, max_backoff) = 0.0, BACKOFF_SECONDS
        while True:
            try:
                return call()
            except RateLimited as error:
                delay = error.response.retry_after or backoff
                total_wait, backoff = total_wait + delay, min(2 * backoff, max_backoff)
                if total_wait > self.max_wait_seconds:
                    raise
                time.sleep(delay)

    def wave_size(self, spark: SparkSession) -> int:
        """Return the batch capacity of one wave of concurrent tasks. Larger rate-limited runs use multiple waves."""
        return (
            self.max_tasks or spark.sparkContext.defaultParallelism
        ) * BATCHES_PER_TASK

    def task_count(self, spark: SparkSession, items: int) -> int:
        """Return the task count for this many items. Calls are slow, so tasks are sized by call count, not bytes."""
        n_batches = math.ceil(items / self.batch_size)
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_batches / BATCHES_PER_TASK),
        )
        return max(1, min(n_tasks, n_batches, self.max_tasks or n_tasks))


def compute_num_batches(items: Column | str, batch_size: int) -> Column:
    """Return ``ceil(items / batch_size)``: the batch count for an item count, or the batch index for a row number."""
    require_at_least(1, batch_size=batch_size)
    items = F.col(items) if isinstance(items, str) else items
    return F.call_function("div", items + (batch_size - 1), F.lit(batch_size))


def with_batch_index(numbered_rows: DataFrame, batch_size: int) -> DataFrame:
    """Add a 1-based ``batch_index`` derived from ``ROW_NO``. Only the last batch may be partial."""
    return numbered_rows.withColumn(
        "batch_index", compute_num_batches(ROW_NO, batch_size)
    )


def collect_batches(
    rows: DataFrame, keys: Sequence[str], order: str, n_tasks: int | None = None
) -> DataFrame:
    """Group by ``keys`` into one row per batch, collecting each other column into an array sorted by ``order``.

    If ``n_tasks`` is set, a single shuffle both groups the batches and distributes them over that many partitions.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, order)]
    partitioned = rows.repartition(n_tasks, *keys) if n_tasks else rows
    batches = partitioned.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(order, *value_columns))).alias("_items")
    )
    return batches.select(
        *keys, *(F.col("_items")[name].alias(name) for name in (order, *value_columns))
    )


def collect_batches_round_robin(
    rows: DataFrame, keys: Sequence[str], order: str, n_tasks: int
) -> DataFrame:
    """Like ``collect_batches``, but assign the lowest ``batch_index`` values round-robin to the earliest tasks.

    The job then runs in roughly ascending batch order, so an early failure surfaces before many batches are sent.
    """
    parallelism = min(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    first_task = (
        compute_num_batches("batch_index", parallelism * BATCHES_PER_TASK) - 1
    ) * parallelism
    with_task_id = rows.withColumn(
        "_task", (first_task + (F.col("batch_index") - 1) % parallelism).cast("int")
    )
    partitioned = with_task_id.repartitionById(
        math.ceil(n_tasks / parallelism) * parallelism, "_task"
    )
    return collect_batches(partitioned, ["_task", *keys], order).drop("_task")
