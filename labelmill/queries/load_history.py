"""Reports on previous API loads, and jobs that resume them or handle their failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators import load_log
from labelmill.operators.load_log import LOAD_BATCH_KEY
from labelmill.plans.resume import resume_loads
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import ATTEMPTS, EVENTS, MANIFEST, read_table
from labelmill.rehearsal import EchoSender, get_accepted_rows
from labelmill.sinks.api import build_body_columns
from labelmill.sinks.files import JsonLinesSink
from labelmill.workspace import scratch_path

_BATCH_OUTCOMES_SQL = """(
    SELECT load_id, batch_index, planned.n_rows, count(post_id) AS posts,
           count(*) FILTER (status_code BETWEEN 200 AND 299) AS accepted_posts,
           CASE WHEN accepted_posts > 0 THEN 'loaded' WHEN max(attempt) >= 4 THEN 'failed'
                ELSE 'pending' END AS outcome,
           last(status_code ORDER BY sent_at, post_id) AS last_status_code,
           last(reason ORDER BY sent_at, post_id) AS last_reason
    FROM (SELECT load_id, batch_index, count(*) AS n_rows FROM load_manifest GROUP BY ALL) planned
    LEFT JOIN (SELECT DISTINCT * FROM load_attempts) USING (load_id, batch_index)
    GROUP BY load_id, batch_index, planned.n_rows
)"""


def api_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact request body of each planned batch, with its size in bytes."""
    batches = load_log.build_planned_batches(read_table(spark, data_dir, MANIFEST))
    bodies = batches.select(
        *LOAD_BATCH_KEY, *build_body_columns(F.col("load_id"))
    ).drop("batch_key")
    return bodies.withColumn("body_bytes", F.octet_length("body").cast("bigint"))


API_REQUEST_BODIES_SQL = f"""
SELECT load_id, batch_index, count(*) AS n_rows,
       '{{"rows": [' || string_agg(record, ', ' ORDER BY entry_id) || ']}}' AS body, strlen(body) AS body_bytes
FROM (
    SELECT *, '{{"source_event_id": "' || source_event_id || '", "raw_value": '
              || {sql.json_string("raw_value")} || '}}' AS record
    FROM load_manifest
)
GROUP BY load_id, batch_index
"""


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned batch's outcome (loaded, permanently failed or pending) and last API response."""
    return load_log.get_batch_outcomes(*_read_manifest_and_attempts(spark, data_dir))


LOAD_OUTCOMES_SQL = f"SELECT * FROM {_BATCH_OUTCOMES_SQL}"


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's counts of loaded, failed and pending records, and its first five failed batches."""
    return load_log.summarize_loads(*_read_manifest_and_attempts(spark, data_dir))


LOAD_SUMMARY_SQL = f"""
SELECT load_id, sum(n_rows)::BIGINT AS total_records, sum(if(outcome = 'loaded', n_rows, 0))::BIGINT AS loaded_records,
       sum(if(outcome = 'failed', n_rows, 0))::BIGINT AS failed_records,
       sum(if(outcome = 'pending', n_rows, 0))::BIGINT AS pending_records,
       count(*) FILTER (outcome = 'failed') AS failed_batches,
       coalesce(array_to_string(min(batch_index, 5) FILTER (outcome = 'failed'), ','), '') AS failure_preview
FROM {_BATCH_OUTCOMES_SQL} GROUP BY load_id
"""


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records from permanently failed batches to a dead-letter directory, with the last error."""
    failed_records = load_log.get_dead_letter_records(
        *_read_manifest_and_attempts(spark, data_dir)
    )
    sink = JsonLinesSink(scratch_path(spark, "dead-letters"))
    sink.load(failed_records)
    return sink.read(spark, failed_records.schema)


DEAD_LETTERS_SQL = f"""
SELECT entry_id, load_id, batch_index, source_event_id::VARCHAR AS source_event_id, raw_value,
       last_status_code AS status_code, last_reason AS reason
FROM load_manifest JOIN {_BATCH_OUTCOMES_SQL} USING (load_id, batch_index) WHERE outcome = 'failed'
"""


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume all previous loads, posting only the batches that were never accepted."""
    result = resume_loads(
        *_read_manifest_and_attempts(spark, data_dir),
        EchoSender(),
        scratch_path(spark, "journal"),
    )
    accepted = get_accepted_rows(
        result.post_log,
        "source_event_id string, raw_value string",
        *LOAD_BATCH_KEY,
        "entry_ids",
    )
    entry_id = F.element_at("entry_ids", F.col("row_index")).alias("entry_id")
    return accepted.select(
        entry_id, *LOAD_BATCH_KEY, "row_index", "source_event_id", "raw_value"
    )


LOAD_RESTART_SQL = f"""
SELECT entry_id, load_id, batch_index,
       (row_number() OVER (PARTITION BY load_id, batch_index ORDER BY entry_id))::INT AS row_index,
       source_event_id::VARCHAR AS source_event_id, raw_value
FROM load_manifest JOIN {_BATCH_OUTCOMES_SQL} USING (load_id, batch_index) WHERE outcome <> 'loaded'
"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile events with the records the API accepted to find missing, changed, repeated and orphaned deliveries."""
    return load_log.reconcile_deliveries(
        read_table(spark, data_dir, EVENTS),
        *_read_manifest_and_attempts(spark, data_dir),
    )


LOAD_RECONCILIATION_SQL = f"""
WITH source AS (
    SELECT id AS source_event_id, list(raw_value) AS source_values FROM {sql.EVENT_RECORDS} GROUP BY id
), delivered AS (
    SELECT source_event_id, list({sql.strip("raw_value")}) AS delivered_values
    FROM load_manifest
    JOIN (SELECT DISTINCT * FROM load_attempts WHERE status_code BETWEEN 200 AND 299) USING (load_id, batch_index)
    GROUP BY source_event_id
)
SELECT source_event_id, coalesce(len(source_values), 0) AS source_rows,
       coalesce(len(delivered_values), 0) AS deliveries,
       CASE WHEN source_rows = 0 THEN 'orphan' WHEN deliveries = 0 THEN 'missing'
            WHEN NOT list_has_all(source_values, delivered_values) THEN 'changed'
            WHEN deliveries > 1 THEN 'repeated' ELSE 'ok' END AS finding
FROM source FULL JOIN delivered USING (source_event_id)
"""


def _read_manifest_and_attempts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, MANIFEST), read_table(spark, data_dir, ATTEMPTS)
