"""Jobs that write, post and read back categorized records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.categorizers.rules import RuleCategorizer
from labelmill.operators.batching import BatchPolicy
from labelmill.plans.delivery import Extract
from labelmill.plans.records import replay_dead_letters, run_record_etl
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import (
    EVENTS,
    PACKAGES,
    RECORD_LINES,
    serialize_list_columns,
    read_table,
)
from labelmill.rehearsal import (
    EchoSender,
    LengthLimitedCategorizer,
    exceeds_max_length,
    get_posted_rows,
    get_accepted_rows,
)
from labelmill.sinks.api import LOADED, ApiSink
from labelmill.sinks.files import CsvSink, JsonLinesSink
from labelmill.sources.record_files import quarantine_bad_lines, read_lines
from labelmill.sources.tables import ParquetSource
from labelmill.workspace import scratch_path

RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)

_RECORD_SCHEMA_TEMPLATE = """source_event_id string, raw_value string, labels {labels}, confidence_score double,
    model_name string, categorized_at string"""
_JSON_RECORD_SCHEMA = _RECORD_SCHEMA_TEMPLATE.format(labels="array<string>")
_CSV_RECORD_SCHEMA = _RECORD_SCHEMA_TEMPLATE.format(labels="string")


def record_etl_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write categorized events as JSON Lines, excluding records from failed categorization batches."""
    sink = JsonLinesSink(scratch_path(spark, "records"))
    extract = Extract.from_table(
        ParquetSource(spark, data_dir), EVENTS, repeatable=True
    )
    run_record_etl(extract, sink, LengthLimitedCategorizer(), categorized_at=RUN_TIME)
    return serialize_list_columns(sink.read(spark, _JSON_RECORD_SCHEMA), "labels")


RECORD_ETL_JSONL_SQL = f"""
WITH records AS {sql.EVENT_RECORDS}
SELECT source_event_id, raw_value, {sql.rule_labels("raw_value")} AS labels, 0.0::DOUBLE AS confidence_score,
       'rules-v1' AS model_name, '2026-01-01T00:00:00Z' AS categorized_at
FROM records
JOIN {sql.value_batches("(SELECT DISTINCT 'raw_value' AS column_name, raw_value FROM records)", 100)} USING (raw_value)
WHERE NOT overlong
"""


def record_etl_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write categorized package notes as CSV; commas, quotes and line breaks round-trip unchanged."""
    sink = CsvSink(scratch_path(spark, "records"))
    source = ParquetSource(spark, data_dir)
    extract = Extract.from_table(
        source, PACKAGES, id_column="id", value_column="note", repeatable=True
    )
    run_record_etl(extract, sink, RuleCategorizer(), categorized_at=RUN_TIME)
    return sink.read(spark, _CSV_RECORD_SCHEMA)


RECORD_ETL_CSV_SQL = f"""
SELECT id::VARCHAR AS source_event_id, {sql.strip("note")} AS raw_value, {sql.rule_labels("note")} AS labels,
       0.0::DOUBLE AS confidence_score, 'rules-v1' AS model_name, '2026-01-01T00:00:00+00:00' AS categorized_at
FROM original_data WHERE raw_value <> ''
"""


def record_etl_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post categorized events to an API that rejects oversized values, and dead-letter the rejected batches."""
    sender = EchoSender(refuse=exceeds_max_length("raw_value", 255))
    sink = ApiSink(
        sender,
        BatchPolicy(pause_seconds=0),
        dead_letter_path=scratch_path(spark, "dead-letters"),
    )
    extract = Extract.from_table(
        ParquetSource(spark, data_dir), EVENTS, repeatable=True
    )
    summary = run_record_etl(extract, sink, RuleCategorizer(), categorized_at=RUN_TIME)
    posted_df = get_posted_rows(
        summary.load_result.post_log, _JSON_RECORD_SCHEMA, "batch_index", "outcome"
    )
    outcome = (
        F.when(F.col("outcome") == LOADED, "loaded")
        .otherwise("dead_letter")
        .alias("outcome")
    )
    return serialize_list_columns(
        posted_df.select(
            "source_event_id", "raw_value", "labels", "batch_index", outcome
        ),
        "labels",
    )


RECORD_ETL_API_SQL = f"""
SELECT source_event_id, raw_value, {sql.rule_labels("raw_value")} AS labels, batch_index,
       if(max(length(raw_value)) OVER (PARTITION BY batch_index) > 255, 'dead_letter', 'loaded') AS outcome
FROM (SELECT *, {sql.batch_index("ORDER BY id, raw_value", 10)} AS batch_index FROM {sql.EVENT_RECORDS})
"""

_VALIDATED_LINES_SQL = rf"""(
    WITH parsed AS (
        SELECT line_id, line_text, {sql.strict_json("line_text")} AS doc
        FROM record_lines WHERE {sql.strip("line_text")} <> ''
    ), fields AS (
        SELECT line_id, line_text, json_keys(doc) AS keys, {sql.json_member("doc", "confidence_score")} AS score,
               {sql.stripped_string(sql.json_member("doc", "source_event_id"))} AS source_event_id,
               {sql.stripped_string(sql.json_member("doc", "raw_value"))} AS raw_value,
               {sql.stripped_string(sql.json_member("doc", "model_name"))} AS model_name,
               [{sql.stripped_string("label")} FOR label IN {sql.items(sql.json_member("doc", "labels"))}] AS labels,
               regexp_extract({sql.json_member("doc", "categorized_at")} ->> '$',
                   '^(\d{{4}}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{{1,6}})?)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)$',
                   ['clock', 'shift']) AS stamp
        FROM parsed
    )
    SELECT *, try_cast(score AS DOUBLE) AS confidence_score,
           try_cast(stamp.clock AS TIMESTAMP)
               - try_cast(replace(ltrim(stamp.shift, '+'), 'Z', '00:00') AS INTERVAL) AS categorized_at,
           coalesce(
               source_event_id <> '' AND raw_value <> '' AND model_name <> '' AND categorized_at IS NOT NULL
               AND len(labels) > 0 AND list_count(labels) = len(labels)
               AND (coalesce(json_type(score), 'NULL') = 'NULL'
                    OR json_type(score) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND confidence_score BETWEEN 0 AND 1)
               AND list_has_all(
                   ['source_event_id', 'raw_value', 'labels', 'confidence_score', 'model_name', 'categorized_at'],
                   keys),
               false) AS is_valid
    FROM fields
)"""


def read_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archived dead-letter lines to files and parse them as records, quarantining invalid lines."""
    sink = JsonLinesSink(scratch_path(spark, "record-files"))
    sink.load_lines(read_table(spark, data_dir, RECORD_LINES).select("line_text"))
    validated_df = quarantine_bad_lines(
        read_lines(spark, sink.path), scratch_path(spark, "quarantine")
    )
    return serialize_list_columns(validated_df, "labels")


READ_RECORD_FILES_SQL = f"""
WITH checked AS {_VALIDATED_LINES_SQL}
SELECT is_valid, source_event_id, raw_value, {sql.json_list("labels")} AS labels, confidence_score, model_name,
       categorized_at, NULL AS bad_line
FROM checked WHERE is_valid
UNION ALL BY NAME
SELECT is_valid, line_text AS bad_line FROM checked WHERE NOT is_valid
"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived dead letters, deduplicated to the latest valid record per event."""
    lines_df = read_table(spark, data_dir, RECORD_LINES).select("line_id", "line_text")
    result = replay_dead_letters(
        lines_df, ApiSink(EchoSender()), scratch_path(spark, "quarantine")
    )
    accepted_df = serialize_list_columns(
        get_accepted_rows(result.post_log, _JSON_RECORD_SCHEMA, "batch_index"), "labels"
    )
    return accepted_df.select(
        "source_event_id", "raw_value", "labels", "model_name", "batch_index"
    )


DEAD_LETTER_REPLAY_SQL = f"""
SELECT source_event_id, raw_value, {sql.json_list("labels")} AS labels, model_name,
       {sql.batch_index("ORDER BY source_event_id", 10)} AS batch_index
FROM (
    SELECT * FROM {_VALIDATED_LINES_SQL} WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY source_event_id ORDER BY categorized_at DESC, line_id DESC) = 1
)
"""
