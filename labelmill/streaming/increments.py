"""Helpers for exactly-once micro-batch processing.

After a restart, Spark replays the uncommitted micro-batch with the same rows. Each micro-batch therefore gets a tag
that is stable across replays, which handlers use to write idempotently or to skip work already done.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from labelmill.errors import require_at_least
from labelmill.folders import make_folder
from labelmill.stores.table import IncrementalTable
from labelmill.workspace import scratch_path, short_lived_scratch


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query."""

    checkpoint_path: str
    #: Trigger interval, such as '1 minute'. If unset, the query processes all available data and then stops.
    interval: str | None = None


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    files_per_increment: int = 1000,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. Any backlog is processed in micro-batches of bounded size."""
    require_at_least(1, files_per_increment=files_per_increment)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_increment
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def for_each_micro_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    handler: Callable[[DataFrame, str], object],
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and its tag."""

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new query isn't mistaken for a replay of an older one.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch(batch_df.sparkSession):
            handler(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", config.checkpoint_path)
    return writer.trigger(**trigger).foreachBatch(process_micro_batch).start()


def stream_into_table(
    stream_df: DataFrame,
    config: StreamConfig,
    table: IncrementalTable,
    transform: Callable[[DataFrame, str], DataFrame] = lambda df, _tag: df,
) -> StreamingQuery:
    """Start a streaming query that appends ``transform(batch_df, tag)`` to the table exactly once per micro-batch."""

    def append_if_new(batch_df: DataFrame, tag: str) -> None:
        query_id, _, batch_id = tag.rpartition("-")
        if not table.has_tag(tag, since=f"{query_id}-{int(batch_id) - 1}"):
            table.add(transform(batch_df, tag), tag)

    return for_each_micro_batch(stream_df, config, append_if_new)


def backfill(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    increments: int = 3,
) -> None:
    """Run a static DataFrame through a streaming job, splitting its rows round-robin into increments.

    ``start_query`` must start the job on the given stream without a trigger interval. The job is restarted for each
    increment, as it would be by a scheduler, and resumes from its checkpoint.
    """
    require_at_least(1, increments=increments)
    spark = df.sparkSession
    folder = scratch_path(df.sparkSession, "backfill")
    df.withColumn(
        "_turn", F.monotonically_increasing_id() % increments
    ).write.partitionBy("_turn").parquet(folder)
    for partition in range(increments):
        make_folder(spark, f"{folder}/_turn={partition}")
        # The glob matches one more partition on each iteration, which the stream sees as newly arrived files.
        visible_partitions = ",".join(map(str, range(partition + 1)))
        start_query(
            read_parquet_stream(
                spark, f"{folder}/_turn={{{visible_partitions}}}", df.schema
            )
        ).awaitTermination()
