"""A Parquet table with atomic overwrite of one or more partitions."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from labelmill.errors import SettingsError
from labelmill.folders import has_success_marker, list_folder, write_parquet_with_marker
from labelmill.operators.frames import union_all


@dataclass(frozen=True)
class PartitionedTable:
    """Stores each write in a new subfolder and reads each partition from the latest committed write that contains it.

    An interrupted write leaves every partition readable, and existing files are never modified. ``column`` must be a
    low-cardinality partition column, such as month. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    column: str

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``."""
        folder = f"{self.path}/{len(list_folder(self.spark, self.path)):012d}.{uuid.uuid4().hex}"
        # Rebalancing writes one file per small partition while still splitting large partitions across tasks.
        write_parquet_with_marker(
            rows.hint("rebalance", self.column).write.partitionBy(self.column), folder
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Filters on ``column`` benefit from partition pruning."""
        write_folders = [
            f"{self.path}/{name}" for name in list_folder(self.spark, self.path)
        ]
        write_folders = [
            folder for folder in write_folders if has_success_marker(self.spark, folder)
        ]
        if not write_folders:
            raise SettingsError(f"{self.path} holds no table")
        latest_by_partition = {
            name: folder
            for folder in write_folders
            for name in list_folder(self.spark, folder)
            if "=" in name
        }
        dfs = [
            self._reader(folder).parquet(
                *(
                    f"{folder}/{name}"
                    for name in latest_by_partition
                    if latest_by_partition[name] == folder
                )
            )
            for folder in sorted(set(latest_by_partition.values()))
        ]
        return union_all(
            [self._reader(write_folders[-1]).parquet(write_folders[-1]).limit(0), *dfs]
        )

    def _reader(self, base_path: str):
        return self.spark.read.schema(self.schema).option("basePath", base_path)
