"""Folder utilities for any file system that Spark supports: local, HDFS or an object store."""

from pyspark import SparkContext
from pyspark.sql import DataFrameWriter, SparkSession


def resolve_hadoop_path(sc: SparkContext, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = resolve_hadoop_path(spark.sparkContext, location)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, path = resolve_hadoop_path(spark.sparkContext, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, path = resolve_hadoop_path(spark.sparkContext, folder)
    file_system.mkdirs(path)


def write_parquet_with_marker(writer: DataFrameWriter, folder: str) -> None:
    """Write Parquet to a new folder, adding a ``_SUCCESS`` marker only if the whole write succeeds."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        folder
    )


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains the ``_SUCCESS`` marker of a completed write."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def to_pyarrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to a URI that PyArrow file systems accept inside a task."""
    file_system, path = resolve_hadoop_path(spark.sparkContext, location)
    return (
        file_system.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
