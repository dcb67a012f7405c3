"""Streaming queries that write incoming rows to file and API sinks."""

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelmill.folders import make_folder
from labelmill.functions.json_text import KEEP_NULLS
from labelmill.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    materialize_with_size,
)
from labelmill.operators.mappings import label_records
from labelmill.operators.ordering import get_latest_per_key, sort_rows
from labelmill.operators.values import extract_raw_records
from labelmill.sinks.api import POST_LOG_SCHEMA, ApiSink
from labelmill.sinks.files import JsonLinesSink
from labelmill.stores.table import VERSION_COLUMN, IncrementalTable
from labelmill.streaming.increments import (
    StreamConfig,
    for_each_micro_batch,
    stream_into_table,
)


def stream_records(
    events: DataFrame,
    progress: StreamConfig,
    mappings: DataFrame,
    output_path: str,
    unmapped_path: str,
    categorized_at: datetime | None = None,
) -> StreamingQuery:
    """Label incoming events using static ``mappings`` and append them as JSON Lines.

    Unmapped events go to ``unmapped_path``. Each micro-batch writes its own subfolder under both paths, which is
    overwritten on replay.
    """
    lookup = materialize_with_size(mappings.select("raw_value", "labels", "model_name"))
    for folder in (output_path, unmapped_path):
        make_folder(events.sparkSession, folder)

    def write_micro_batch(batch_df: DataFrame, tag: str) -> None:
        records_df = extract_raw_records(batch_df, "source_event_id", "raw_value").drop(
            "source_id"
        )
        filtered_lookup = prefilter_by_keys(lookup, records_df.select("raw_value"))
        unmapped_df = lookup_join(
            records_df, filtered_lookup, ["raw_value"], "anti"
        ).select(records_df.columns)
        JsonLinesSink(f"{output_path}/{tag}").load(
            label_records(records_df, filtered_lookup, categorized_at)
        )
        JsonLinesSink(f"{unmapped_path}/{tag}").load(unmapped_df)

    return for_each_micro_batch(events, progress, write_micro_batch)


def post_log_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the table of results for the batches posted by ``stream_to_api``, with one row per batch key."""
    return IncrementalTable(
        spark,
        path,
        POST_LOG_SCHEMA,
        lambda df: get_latest_per_key(df, ["batch_key"], [VERSION_COLUMN]),
    )


def stream_to_api(
    rows: DataFrame, progress: StreamConfig, sink: ApiSink, post_log: IncrementalTable
) -> StreamingQuery:
    """Post incoming rows in API batches, keyed by the micro-batch tag and the batch index within it.

    Each micro-batch is sorted by row content so that batching is deterministic. If the job fails after posting but
    before checkpointing, the replay sends the same rows under the same keys and the receiver can deduplicate them.
    """

    def post_micro_batch(batch_df: DataFrame, tag: str) -> DataFrame:
        dead_letter_path = sink.dead_letter_path and f"{sink.dead_letter_path}/{tag}"
        encoded_df = sink.encode(batch_df)
        sorted_df = sort_rows(
            encoded_df, F.to_json(F.struct(encoded_df.columns), KEEP_NULLS)
        )
        return (
            dataclasses.replace(sink, load_key=tag, dead_letter_path=dead_letter_path)
            .load(sorted_df)
            .post_log
        )

    return stream_into_table(rows, progress, post_log, post_micro_batch)
