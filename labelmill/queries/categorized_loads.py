"""Load jobs that label columns before delivering rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.categorizers.rules import RuleCategorizer
from labelmill.errors import CategorizationAborted
from labelmill.folders import path_exists
from labelmill.operators.frames import create_small_dataframe
from labelmill.plans.delivery import Extract, deliver_categorized
from labelmill.plans.dispatch import run_job
from labelmill.plans.settings import Settings
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import PACKAGES
from labelmill.rehearsal import EchoSender, LengthLimitedCategorizer, get_accepted_rows
from labelmill.sinks.api import ApiSink
from labelmill.sinks.files import DryRunSink, JsonLinesSink, read_json_lines
from labelmill.sources.record_files import read_lines
from labelmill.sources.tables import ParquetSource
from labelmill.workspace import scratch_path


def categorize_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct purchase value once, then write every event with its labels as JSON Lines."""
    extract = Extract.from_query(
        ParquetSource(spark, data_dir),
        "SELECT * FROM event_raw_staging",
        columns=["source_event_id", "channel"],
        repeatable=True,
    )
    sink = JsonLinesSink(scratch_path(spark, "events"))
    deliver_categorized(extract, sink, RuleCategorizer(), ["raw_value"])
    return sink.read(
        spark,
        "source_event_id bigint, channel string, raw_value string, raw_value_categorized string",
    )


CATEGORIZE_TO_JSON_SQL = f"""
SELECT source_event_id, channel, raw_value, {sql.rule_labels("raw_value")} AS raw_value_categorized
FROM event_raw_staging
"""


def categorize_to_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label three package columns and post the rows in id order. The non-string ``quantity`` gets no labels."""
    query = "SELECT * FROM original_data ORDER BY id"
    extract = Extract.from_query(ParquetSource(spark, data_dir), query, columns=["id"])
    summary = deliver_categorized(
        extract,
        ApiSink(EchoSender()),
        RuleCategorizer(),
        ["title", "status", "quantity"],
    )
    schema = """id bigint, title string, status string, quantity int,
        title_categorized string, status_categorized string, quantity_categorized string"""
    return get_accepted_rows(summary.load_result.post_log, schema, "batch_index").drop(
        "row_index"
    )


CATEGORIZE_TO_API_SQL = f"""
SELECT id, title, status, quantity, {sql.rule_labels("title")} AS title_categorized,
       {sql.rule_labels("status")} AS status_categorized, '[]' AS quantity_categorized,
       {sql.batch_index("ORDER BY id", 10)} AS batch_index
FROM original_data
"""


def categorize_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a labelled load with an inferred target column, flagging the rows in the summary's preview."""
    query = "SELECT id, title, note FROM original_data ORDER BY id"
    extract = Extract.from_query(ParquetSource(spark, data_dir), query, repeatable=True)
    summary = deliver_categorized(
        extract, DryRunSink(scratch_path(spark, "dry-run")), RuleCategorizer()
    )
    schema = "id bigint, title string, note string, note_categorized string"
    output_rows = read_json_lines(spark, summary.dry_run_output_path, schema)
    return output_rows.withColumn(
        "in_preview", F.col("id").isin([row["id"] for row in summary.sample_rows])
    )


CATEGORIZE_DRY_RUN_SQL = f"""
SELECT id, title, note, {sql.rule_labels("note")} AS note_categorized,
       row_number() OVER (ORDER BY id) <= 10 AS in_preview
FROM original_data
"""


def categorize_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one all-or-nothing package load per target column with a model that fails on oversized values."""
    extract = Extract.from_table(
        ParquetSource(spark, data_dir), PACKAGES, repeatable=True
    )

    def run_load(column: str) -> tuple:
        sink = JsonLinesSink(scratch_path(spark, "packages"))
        try:
            summary = deliver_categorized(
                extract, sink, LengthLimitedCategorizer(), [column]
            )
            outcome = summary.model_batches, "loaded", None, None
        except CategorizationAborted as error:
            outcome = error.total_batches, "aborted", error.batch_index, error.attempts
        return (
            column,
            *outcome,
            (
                read_lines(spark, sink.path).count()
                if path_exists(spark, sink.path)
                else 0
            ),
        )

    schema = """column_name string, total_batches bigint, outcome string, failed_batch bigint, attempts int,
        rows_written bigint"""
    return create_small_dataframe(spark, [run_load("status"), run_load("note")], schema)


CATEGORIZE_FAIL_FAST_SQL = f"""
WITH runs AS (
    SELECT column_name, count(DISTINCT batch_index) AS total_batches, min(batch_index) FILTER (overlong) AS failed_batch
    FROM (VALUES ('status'), ('note')) targets (column_name)
    LEFT JOIN {sql.value_batches(sql.value_counts({PACKAGES: ["status", "note"]}), 10)} USING (column_name)
    GROUP BY column_name
)
SELECT column_name, total_batches, if(failed_batch IS NULL, 'loaded', 'aborted') AS outcome, failed_batch,
       if(failed_batch IS NULL, NULL, 4) AS attempts,
       if(failed_batch IS NULL, (SELECT count(*) FROM original_data), 0) AS rows_written
FROM runs
"""


def run_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``run_job`` on the packages with five mode and flag combinations; return one summary row per run."""
    run_configs = [
        ("raw_to_api", True, False),
        ("raw_to_api", False, True),
        ("categorize_to_api", True, False),
        ("etl", True, True),
        ("to_api", False, False),
    ]
    rows = []
    for run_no, (mode, do_categorize, dry_run) in enumerate(run_configs, start=1):
        settings = Settings(
            mode=mode,
            do_categorize=do_categorize,
            dry_run=dry_run,
            source_path=data_dir,
            source_query="SELECT * FROM original_data",
            source_repeatable=True,
            categorize_columns=("title", "status"),
            categorizer="rules",
            target_output_path=scratch_path(spark, "packages"),
            dry_run_output_path=scratch_path(spark, "dry-run"),
        )
        summary = run_job(spark, settings)
        load_result = summary["load_result"] or {}
        rows.append(
            (
                run_no,
                *(
                    summary[name]
                    for name in ("flow", "dry_run", "applied_categorization")
                ),
                ",".join(summary["categorized_columns"]),
                *(summary[name] for name in ("total_input_rows", "total_output_rows")),
                *(
                    load_result.get(name)
                    for name in ("sink_type", "loaded_records", "failed_records")
                ),
            )
        )
    schema = """run_no int, flow string, dry_run boolean, applied_categorization boolean, categorized_columns string,
        total_input_rows bigint, total_output_rows bigint,
        sink_type string, loaded_records bigint, failed_records bigint"""
    return create_small_dataframe(spark, rows, schema)


RUN_BY_MODE_SQL = """
SELECT run_no, flow, dry_run, applied_categorization,
       if(applied_categorization, 'title,status', '') AS categorized_columns,
       n AS total_input_rows, n AS total_output_rows, if(dry_run, NULL, 'file') AS sink_type,
       if(dry_run, NULL, n) AS loaded_records, if(dry_run, NULL, 0)::BIGINT AS failed_records
FROM (
    SELECT *, (SELECT count(*) FROM original_data) AS n
    FROM (VALUES (1, 'raw_to_api', false, false), (2, 'raw_to_api', true, false),
                 (3, 'categorize_to_api', false, true), (4, 'categorize_to_api', true, true),
                 (5, 'categorize_to_api', false, false)) runs (run_no, flow, dry_run, applied_categorization)
)
"""
