"""Data quality checks on model-assigned labels."""

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators import audits
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import MAPPINGS, serialize_list_columns, read_table


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mappings where a later batch or run changed a value's labels."""
    return serialize_list_columns(
        audits.find_label_changes(read_table(spark, data_dir, MAPPINGS)),
        "added",
        "removed",
    )


LABEL_CHANGES_SQL = f"""
WITH steps AS (
    SELECT *, {sql.label_set("labels")} AS new, lag({sql.label_set("labels")}) OVER history AS old,
           lag(mapping_id) OVER history AS previous_mapping_id
    FROM value_mappings WINDOW history AS (PARTITION BY column_name, raw_value ORDER BY categorized_at, mapping_id)
)
SELECT mapping_id, column_name, raw_value, previous_mapping_id,
       {sql.json_list("[label FOR label IN new IF NOT list_contains(old, label)]")} AS added,
       {sql.json_list("[label FOR label IN old IF NOT list_contains(new, label)]")} AS removed
FROM steps WHERE new <> old
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise model agreement on values labelled by both, as a check before switching models."""
    return audits.compare_models(read_table(spark, data_dir, MAPPINGS))


MODEL_AGREEMENT_SQL = f"""
WITH answers AS (
    SELECT column_name, raw_value, model_name,
           {sql.label_set("last(labels ORDER BY categorized_at, mapping_id)")} AS labels
    FROM value_mappings GROUP BY column_name, raw_value, model_name
)
SELECT column_name, a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_values,
       count(*) FILTER (a.labels = b.labels) AS equal_values,
       avg(if(a.labels = b.labels, 1, len(list_intersect(a.labels, b.labels)) / list_unique(a.labels || b.labels)))
           AS mean_overlap
FROM answers a JOIN answers b USING (column_name, raw_value) WHERE a.model_name < b.model_name GROUP BY ALL
"""


def spec_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that differ only in their numbers but share labels; distinct specifications must not be merged."""
    return serialize_list_columns(
        audits.find_merged_numeric_variants(read_table(spark, data_dir, MAPPINGS)),
        "labels",
    )


SPEC_MERGE_AUDIT_SQL = f"""
SELECT column_name, regexp_replace(raw_value, '[0-9]+', '0', 'g') AS text_pattern,
       {sql.json_list(sql.label_set("labels"))} AS labels,
       count(*) AS n_values, min(raw_value) AS lowest_value, max(raw_value) AS highest_value
FROM {sql.CURRENT_MAPPINGS} GROUP BY ALL HAVING n_values > 1
"""


def unsplit_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-item purchases and titles with fewer labels than items; each item needs its own label."""
    return audits.find_unsplit_values(
        read_table(spark, data_dir, MAPPINGS), ["raw_value", "title"]
    )


UNSPLIT_VALUE_AUDIT_SQL = f"""
SELECT column_name, raw_value, mapping_id, len({sql.pieces("raw_value")})::INT AS n_pieces,
       len({sql.usable_labels("labels")})::INT AS n_labels
FROM {sql.CURRENT_MAPPINGS} WHERE column_name IN ('raw_value', 'title') AND n_pieces > greatest(1, n_labels)
"""


def label_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to five values per label for manual review."""
    return audits.sample_per_label(read_table(spark, data_dir, MAPPINGS), size=5)


LABEL_REVIEW_SAMPLE_SQL = f"""
SELECT column_name, label,
       (row_number() OVER (PARTITION BY column_name, label ORDER BY sha256(raw_value)))::INT AS sample_no,
       raw_value, count(*) OVER (PARTITION BY column_name, label) AS label_values
FROM (SELECT column_name, raw_value, unnest({sql.usable_labels("labels")}) AS label FROM {sql.CURRENT_MAPPINGS})
QUALIFY sample_no <= 5
"""
