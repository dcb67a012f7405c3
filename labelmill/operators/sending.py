"""Dispatch planned batches across Spark tasks, with support for failing fast and resuming an earlier run."""

import contextlib
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.folders import make_folder, to_pyarrow_uri
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.ordering import get_latest_per_key
from labelmill.stores.run_state import RunState
from labelmill.stores.table import VERSION_COLUMN
from labelmill.workspace import materialize, materialize_with_metrics, scratch_path

#: Minimum interval between polls for other tasks' failures. A task always polls before its first batch.
STOP_CHECK_SECONDS = 0.1


class StopSignal:
    """Signals the lowest failed batch to all tasks of a job through empty marker files in a shared directory.

    Tasks process batches in ascending order and skip only those after a failure, so earlier batches are still sent and
    the lowest failure is always found. If PyArrow cannot access the directory, each task stops at its own first failure.
    """

    def __init__(self, uri: str):
        self._uri = uri
        self._failures = set()
        self._next_check = 0.0
        self._opened = None

    def report(self, batch_index: int, group: str = "") -> None:
        """Record a failed batch and write its marker file. Batches are ordered by group, then by index."""
        self._failures.add((group, batch_index))
        with contextlib.suppress(OSError, pa.ArrowException):
            file_system, marker_dir = self._open()
            file_system.open_output_stream(
                f"{marker_dir}/{group.encode().hex()}-{batch_index}"
            ).close()

    def stops(self, batch_index: int, group: str = "") -> bool:
        """Return whether a batch ordered before this one has failed."""
        if time.monotonic() >= self._next_check:
            with contextlib.suppress(OSError, pa.ArrowException):
                file_system, marker_dir = self._open()
                markers = (
                    entry.base_name.split("-")
                    for entry in file_system.get_file_info(FileSelector(marker_dir))
                )
                self._failures.update(
                    (bytes.fromhex(group_hex).decode(), int(index))
                    for group_hex, index in markers
                )
            self._next_check = time.monotonic() + STOP_CHECK_SECONDS
        return any(failure < (group, batch_index) for failure in self._failures)

    def _open(self) -> tuple[FileSystem, str]:
        self._opened = self._opened or FileSystem.from_uri(self._uri)
        return self._opened


def create_stop_signal(spark: SparkSession) -> StopSignal:
    """Create a stop signal with no recorded failures."""
    marker_dir = scratch_path(spark, "failures")
    make_folder(spark, marker_dir)
    return StopSignal(to_pyarrow_uri(spark, marker_dir))


@dataclass(frozen=True)
class BatchDispatcher:
    """Dispatches one kind of batch. ``send`` makes the calls and returns outcomes with the same ``keys``."""

    keys: Sequence[str]
    send: Callable[[DataFrame], DataFrame]
    #: Predicate that is true for outcomes whose batch must never be resent.
    succeeded: Column
    policy: BatchPolicy
    #: Aggregate metrics to compute over all outcomes.
    totals: dict[str, Column]

    def run(self, batches: DataFrame, n_items: int) -> tuple[DataFrame, dict]:
        """Send batches already partitioned by ``policy.task_count``; return the materialized outcomes and totals."""
        spark = batches.sparkSession
        if (
            self.policy.max_tasks
            and n_items > self.policy.wave_size(spark) * self.policy.batch_size
        ):
            return self.resume(
                RunState(spark, scratch_path(spark, "waves")), lambda: batches
            )
        return materialize_with_metrics(self.send(batches), **self.totals)

    def resume(
        self, state: RunState, plan_batches: Callable[[], DataFrame]
    ) -> tuple[DataFrame, dict]:
        """Like ``run``, but send only the batches in ``state`` that have not succeeded, planning them first if needed."""
        planned = state.keep("batches", plan_batches)
        log = state.log("outcomes", self.send(planned).schema)
        if not state.is_closed:
            pending = planned.join(
                log.read().filter(self.succeeded).select(*self.keys),
                list(self.keys),
                "anti",
            )
            for wave, _ in waves(
                pending, self.keys, self.policy, self.policy.wave_size(state.spark)
            ):
                log.add(self.send(wave))
        return materialize_with_metrics(
            get_latest_per_key(log.read(), self.keys, [VERSION_COLUMN]), **self.totals
        )


def waves(
    batches: DataFrame, keys: Sequence[str], policy: BatchPolicy, size: int
) -> Iterator[tuple[DataFrame, int]]:
    """Split batches into ascending ranges of ``size`` indexes; yield each wave, repartitioned, and its batch count."""
    # Materialize in sorted order so that each wave can use Parquet statistics to skip the other waves' rows.
    ordered = materialize(batches.orderBy("batch_index"))
    ranges = ordered.groupBy(F.expr(f"(batch_index - 1) div {size}")).agg(
        F.min("batch_index").alias("first"),
        F.max("batch_index").alias("last"),
        F.count("*").alias("batches"),
    )
    for wave in sorted(ranges.collect()):
        n_tasks = policy.task_count(
            batches.sparkSession, wave.batches * policy.batch_size
        )
        yield ordered.filter(
            F.col("batch_index").between(wave.first, wave.last)
        ).repartition(n_tasks, *keys), wave.batches
