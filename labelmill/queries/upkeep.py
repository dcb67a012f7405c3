"""Maintenance jobs that resume aborted runs, sync changes and backfill labels."""

import contextlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.categorizers.protocol import OK
from labelmill.errors import CategorizationAborted, LoadAborted
from labelmill.functions.text import strip
from labelmill.operators.batching import compute_num_batches
from labelmill.operators.categorize import OUTCOME_SCHEMA, explode_requested_values
from labelmill.operators.joins import lookup_join
from labelmill.operators.mappings import get_current_mappings
from labelmill.operators.ordering import ROW_NO, add_row_numbers, get_numbered_row_count
from labelmill.operators.values import count_column_values
from labelmill.plans.backfill import (
    PARTITION_COLUMN,
    backfill_labels,
    get_labelled_events_table,
    store_labelled_events,
)
from labelmill.plans.delivery import CATEGORIZE_STEP, LOAD_STEP
from labelmill.plans.dispatch import run_job
from labelmill.plans.settings import Settings
from labelmill.plans.sync import sync_changes
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import (
    ATTEMPTS,
    EVENTS,
    MANIFEST,
    MAPPINGS,
    PACKAGES,
    read_table,
)
from labelmill.rehearsal import EchoSender, FirstWordCategorizer, get_accepted_rows
from labelmill.sinks.api import POST_LOG_SCHEMA, ApiSink
from labelmill.stores.run_state import RunState
from labelmill.stores.table import VERSION_COLUMN
from labelmill.workspace import scratch_path

BACKFILL_START = "2025-07-01"


def resume_aborted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and post all packages over three runs of one job, injecting a model failure and then an API failure.

    Returns each accepted package with the number of times its title was labelled and the run that delivered it.
    """
    state = RunState(spark, scratch_path(spark, "run"))
    packages = read_table(spark, data_dir, PACKAGES)
    settings = Settings(
        mode="categorize_to_api",
        source_path=data_dir,
        source_query="SELECT id, title FROM original_data ORDER BY id",
        categorize_columns=("title",),
        target_type="api",
        state_path=state.folder,
        categorize_retry_delay_seconds=0,
        load_retry_delay_seconds=0,
    )

    def get_middle_batch_index(n_items: int) -> int:
        return math.ceil(math.ceil(n_items / settings.batch_process) / 2)

    titles = add_row_numbers(
        count_column_values(packages, "title").orderBy("raw_value")
    )
    failing_row = titles.filter(
        compute_num_batches(ROW_NO, settings.batch_process)
        == get_middle_batch_index(get_numbered_row_count(titles))
    ).first()
    rejected_batch_index = get_middle_batch_index(packages.count())
    runs = [
        (
            FirstWordCategorizer(fails_on=failing_row and failing_row.raw_value),
            EchoSender(),
        ),
        (
            FirstWordCategorizer(),
            EchoSender(refuse=lambda post: post.batch_index == rejected_batch_index),
        ),
        (FirstWordCategorizer(), EchoSender()),
    ]
    post_log = state.step(LOAD_STEP).log("outcomes", POST_LOG_SCHEMA)
    run_no = F.lit(1)
    for categorizer, sender in runs:
        with contextlib.suppress(CategorizationAborted, LoadAborted):
            run_job(spark, settings, categorizer, sender)
        run_no += (F.col(VERSION_COLUMN) > post_log.version()).cast("int")

    model_calls = state.step(CATEGORIZE_STEP).log("outcomes", OUTCOME_SCHEMA).read()
    labelling_counts = (
        explode_requested_values(model_calls.filter(F.col("status") == OK))
        .groupBy("raw_value")
        .count()
    )
    accepted = get_accepted_rows(
        post_log.read(),
        "id bigint, title string, title_categorized string",
        "batch_index",
        VERSION_COLUMN,
    )
    return lookup_join(
        accepted.withColumn("raw_value", strip("title")),
        labelling_counts,
        ["raw_value"],
    ).select(
        "id",
        "title",
        "title_categorized",
        "batch_index",
        F.zeroifnull("count").cast("int").alias("times_labelled"),
        run_no.alias("run_no"),
    )


def sync_changes_to_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post only events that were never delivered or whose value has changed since their last delivery."""
    tables = (
        read_table(spark, data_dir, name) for name in (EVENTS, MANIFEST, ATTEMPTS)
    )
    result = sync_changes(*tables, ApiSink(EchoSender()), scratch_path(spark, "ledger"))
    schema = "source_event_id string, raw_value string, change_type string"
    return get_accepted_rows(result.load_result.post_log, schema, "batch_index").drop(
        "row_index"
    )


SYNC_CHANGES_TO_API_SQL = f"""
WITH records AS (
    SELECT * FROM (SELECT source_event_id AS id, {sql.strip("raw_value")} AS value, ingested_at FROM event_raw_staging)
    WHERE id IS NOT NULL AND value <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, value DESC) = 1
), held AS (
    SELECT source_event_id AS id, {sql.strip("raw_value")} AS held_value
    FROM load_manifest JOIN load_attempts USING (load_id, batch_index) WHERE status_code BETWEEN 200 AND 299
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, entry_id DESC) = 1
)
SELECT id::VARCHAR AS source_event_id, value AS raw_value, if(held_value IS NULL, 'new', 'changed') AS change_type,
       {sql.batch_index("ORDER BY id", 10)} AS batch_index
FROM records LEFT JOIN held USING (id) WHERE held_value IS DISTINCT FROM value
"""


def relabel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by month with labels as of mid-2025, then backfill the table with later mappings."""
    history = read_table(spark, data_dir, MAPPINGS)
    table = get_labelled_events_table(spark, scratch_path(spark, "labelled"))
    initial_mappings = get_current_mappings(
        history.filter(F.col("categorized_at") < BACKFILL_START)
    )
    store_labelled_events(read_table(spark, data_dir, EVENTS), initial_mappings, table)
    backfill_labels(table, get_current_mappings(history))
    return table.read().select(
        "source_event_id", "raw_value", PARTITION_COLUMN, "labels", "previous_labels"
    )


RELABEL_BACKFILL_SQL = f"""
WITH texts AS (
    SELECT raw_value AS value, arg_max(text, (categorized_at, mapping_id)) AS fresh,
           arg_max(text, (categorized_at, mapping_id)) FILTER (categorized_at < '{BACKFILL_START}') AS early
    FROM (SELECT *, {sql.json_list("labels")} AS text FROM value_mappings)
    WHERE column_name = 'raw_value' AND raw_value <> '' GROUP BY raw_value
)
SELECT source_event_id, raw_value, strftime(ingested_at, '%Y-%m') AS ingest_month, coalesce(fresh, '[]') AS labels,
       nullif(coalesce(early, '[]'), coalesce(fresh, '[]')) AS previous_labels
FROM event_raw_staging LEFT JOIN texts ON value = {sql.strip("raw_value")}
"""
