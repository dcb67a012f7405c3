"""Queries that reuse label mappings stored by earlier runs, without calling a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.times import to_utc_ntz
from labelmill.operators.categorize import TABLE_POLICY
from labelmill.operators.coverage import find_top_unmapped_values, measure_coverage
from labelmill.operators.label_counts import aggregate_spend_by_label
from labelmill.operators.mappings import (
    RECORD_COLUMNS,
    get_current_labels,
    get_current_mappings,
    label_records,
    label_rows,
    merge_run_mappings,
)
from labelmill.operators.values import VALUE_KEY, extract_raw_records
from labelmill.queries import sql_terms as sql
from labelmill.queries.records import RUN_TIME
from labelmill.queries.tables import (
    AGENCIES,
    EVENTS,
    LABELLED_COLUMNS,
    MAPPINGS,
    PACKAGES,
    serialize_list_columns,
    read_table,
    read_text_values,
)
from labelmill.stores.mappings import MappingStore
from labelmill.workspace import scratch_path


def merge_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run's batch results into one mapping per value, keeping the one from the latest batch."""
    merged = merge_run_mappings(read_table(spark, data_dir, MAPPINGS))
    return serialize_list_columns(
        merged.select("run_id", *VALUE_KEY, "batch_index", "labels", "overridden"),
        "labels",
    )


MERGE_MAPPINGS_SQL = f"""
SELECT run_id, column_name, raw_value, batch_index, {sql.json_list("labels")} AS labels,
       count(*) OVER (PARTITION BY run_id, column_name, raw_value) - 1 AS overridden
FROM value_mappings
QUALIFY row_number() OVER (PARTITION BY run_id, column_name, raw_value ORDER BY batch_index DESC, mapping_id DESC) = 1
"""


def mapping_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a store with mappings from before July 2025, upsert the rest, and return each key's merge action."""
    history = read_table(spark, data_dir, MAPPINGS)
    is_before_cutoff = F.col("categorized_at") < "2025-07-01"
    store = MappingStore(spark, scratch_path(spark, "mappings"))
    store.upsert(history.filter(is_before_cutoff))
    merged = store.upsert_with_report(history.filter(~is_before_cutoff))
    return serialize_list_columns(
        merged.select(*VALUE_KEY, "mapping_id", "model_name", "labels", "merge_action"),
        "labels",
    )


MAPPING_STORE_UPSERT_SQL = f"""
SELECT column_name, raw_value, mapping_id, model_name, {sql.json_list("winner.labels")} AS labels,
       CASE WHEN early_labels IS NULL THEN 'inserted' WHEN categorized_at < '2025-07-01' THEN 'kept'
            WHEN winner.labels IS NOT DISTINCT FROM early_labels THEN 'confirmed' ELSE 'updated' END AS merge_action
FROM {sql.CURRENT_MAPPINGS} winner LEFT JOIN (
    SELECT column_name, raw_value, last(labels ORDER BY categorized_at, mapping_id) AS early_labels
    FROM value_mappings WHERE categorized_at < '2025-07-01' GROUP BY column_name, raw_value
) USING (column_name, raw_value)
"""


def apply_labels_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every package with the stored labels for its title, supplier and status."""
    columns = LABELLED_COLUMNS[PACKAGES]
    packages = read_table(spark, data_dir, PACKAGES).select("id", *columns)
    return label_rows(
        packages, get_current_mappings(read_table(spark, data_dir, MAPPINGS)), columns
    )


APPLY_LABELS_ROWS_SQL = f"""
WITH texts AS (
    SELECT column_name, raw_value, {sql.json_list("labels")} AS labels FROM {sql.CURRENT_MAPPINGS} WHERE raw_value <> ''
)
SELECT id, title, supplier_name, status, coalesce(t.labels, '[]') AS title_categorized,
       coalesce(n.labels, '[]') AS supplier_name_categorized, coalesce(s.labels, '[]') AS status_categorized
FROM original_data
LEFT JOIN texts t ON t.column_name = 'title' AND t.raw_value = {sql.strip("title")}
LEFT JOIN texts n ON n.column_name = 'supplier_name' AND n.raw_value = {sql.strip("supplier_name")}
LEFT JOIN texts s ON s.column_name = 'status' AND s.raw_value = {sql.strip("status")}
"""


def apply_labels_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert events to categorized records using stored mappings, dropping unmapped events."""
    records = extract_raw_records(
        read_table(spark, data_dir, EVENTS), "source_event_id", "raw_value"
    )
    mappings = get_current_labels(
        read_table(spark, data_dir, MAPPINGS), "raw_value", "model_name"
    )
    categorized = label_records(
        records, serialize_list_columns(mappings, "labels"), RUN_TIME
    ).select(*RECORD_COLUMNS)
    return categorized.withColumn("categorized_at", to_utc_ntz(F.col("categorized_at")))


APPLY_LABELS_RECORDS_SQL = f"""
SELECT source_event_id, raw_value, {sql.json_list("labels")} AS labels, 0.0::DOUBLE AS confidence_score, model_name,
       TIMESTAMP '2026-01-01 00:00:00' AS categorized_at
FROM {sql.EVENT_RECORDS} JOIN {sql.EVENT_MAPPINGS} USING (raw_value)
"""


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mapping coverage per labelled column and the number of model calls needed for the unmapped values."""
    values = read_text_values(spark, data_dir, LABELLED_COLUMNS)
    history = read_table(spark, data_dir, MAPPINGS)
    column_names = [name for columns in LABELLED_COLUMNS.values() for name in columns]
    return measure_coverage(values, history, column_names, TABLE_POLICY.batch_size)


MAPPING_COVERAGE_SQL = f"""
SELECT column_name, coalesce(sum(n_rows), 0)::BIGINT AS text_rows,
       coalesce(sum(n_rows) FILTER (mapping_id IS NOT NULL), 0)::BIGINT AS mapped_rows,
       count(raw_value) AS distinct_values, count(mapping_id) AS mapped_values,
       mapped_rows / nullif(text_rows, 0) AS row_coverage, (distinct_values - mapped_values + 99) // 100 AS calls_needed
FROM (VALUES ('raw_value'), ('title'), ('supplier_name'), ('status')) labelled (column_name)
LEFT JOIN {sql.value_counts(LABELLED_COLUMNS)} USING (column_name)
LEFT JOIN {sql.CURRENT_MAPPINGS} USING (column_name, raw_value)
GROUP BY column_name
"""


def top_unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unmapped values, limited to one model batch per column."""
    values = read_text_values(spark, data_dir, LABELLED_COLUMNS)
    history = read_table(spark, data_dir, MAPPINGS)
    return find_top_unmapped_values(values, history, limit=TABLE_POLICY.batch_size)


TOP_UNMAPPED_VALUES_SQL = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, raw_value))::INT AS value_no,
       raw_value, n_rows
FROM {sql.value_counts(LABELLED_COLUMNS)} ANTI JOIN value_mappings USING (column_name, raw_value)
QUALIFY value_no <= 100
"""


def label_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate package count and total amount by label, province and quarter."""
    title_labels = get_current_labels(read_table(spark, data_dir, MAPPINGS), "title")
    return aggregate_spend_by_label(
        read_table(spark, data_dir, PACKAGES),
        read_table(spark, data_dir, AGENCIES),
        title_labels,
    )


LABEL_SPEND_SQL = f"""
SELECT label, province, signed_quarter, count(*) AS packages, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
FROM (
    SELECT unnest({sql.labels_or_placeholder("labels")}) AS label, coalesce(province, '(none)') AS province,
           coalesce(strftime(signed_on, '%Y-Q') || quarter(signed_on), '(none)') AS signed_quarter, amount
    FROM original_data LEFT JOIN agencies USING (agency_no)
    LEFT JOIN {sql.CURRENT_MAPPINGS} ON column_name = 'title' AND raw_value = nullif({sql.strip("title")}, '')
)
GROUP BY ALL
"""
