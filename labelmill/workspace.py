"""Shared scratch space for intermediate results that must survive executor loss.

Each application gets its own subfolder under ``spark.checkpoint.dir``. Only that subfolder is deleted when the
application exits.
"""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labelmill.errors import SettingsError
from labelmill.folders import resolve_hadoop_path
from labelmill.functions.names import rename_by_position

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise SettingsError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="labelmill-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch space."""
    parent = _scoped_scratch_folder.get() or _scratch_root(
        spark.sparkContext, shared_folder(spark)
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder for the block and delete it on exit, so long-running jobs don't fill the disk."""
    folder = scratch_path(spark, "block")
    file_system, path = resolve_hadoop_path(spark.sparkContext, folder)
    file_system.mkdirs(path)
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the scratch space and return a DataFrame that reads it back.

    This avoids recomputation, including remote calls, after executor loss and gives Spark size statistics.
    """
    path = scratch_path(rows.sparkSession, "stage")
    renamed_df, _ = rename_by_position(rows)
    renamed_df.write.parquet(path)
    return (
        rows.sparkSession.read.schema(renamed_df.schema)
        .parquet(path)
        .toDF(*rows.columns)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


@functools.cache
def _scratch_root(context: SparkContext, parent: str) -> str:
    root = f"{parent.rstrip('/')}/labelmill-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(context, root)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return root
