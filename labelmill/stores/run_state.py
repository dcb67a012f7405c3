"""Checkpoints of what a run has read, planned and sent, so that an interrupted run can be resumed."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labelmill.folders import has_success_marker, list_folder, write_parquet_with_marker
from labelmill.stores.table import IncrementalTable


@dataclass(frozen=True)
class RunState:
    """Run state, stored as Parquet so an interrupted run can be inspected. Use a new folder unless resuming."""

    spark: SparkSession
    folder: str
    #: Whether downstream steps have already used these results. If so, even failed batches are not retried.
    is_closed: bool = False

    def step(self, name: str, is_closed: bool = False) -> "RunState":
        """Return the state scoped to one step of the run."""
        return replace(self, folder=f"{self.folder}/{name}", is_closed=is_closed)

    def has(self, name: str) -> bool:
        """Return whether a committed checkpoint with this name exists."""
        return self._kept_path(name) is not None

    def keep(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the named checkpoint, first computing and saving it if it doesn't exist."""
        path = self._kept_path(name)
        if path is None:
            path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
            write_parquet_with_marker(build_df().write, path)
        return self.spark.read.parquet(path)

    def log(self, name: str, schema: str | StructType) -> IncrementalTable:
        """Return a log table that each run appends to."""
        return IncrementalTable(self.spark, f"{self.folder}/{name}", schema)

    def _kept_path(self, name: str) -> str | None:
        attempt_paths = (
            f"{self.folder}/{name}/{attempt}"
            for attempt in list_folder(self.spark, f"{self.folder}/{name}")
        )
        return next(
            (path for path in attempt_paths if has_success_marker(self.spark, path)),
            None,
        )
