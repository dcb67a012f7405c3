"""Queries that detect spelling variants and near-duplicate values to reduce model calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators.mappings import get_current_labels
from labelmill.operators.similarity import label_by_nearest_match
from labelmill.operators.spelling import (
    group_case_variants,
    cluster_forms,
    count_normalized_forms,
    find_single_edit_pairs,
)
from labelmill.operators.values import count_column_values
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import (
    EVENTS,
    MAPPINGS,
    serialize_list_columns,
    read_table,
)

# A single edit leaves one half of the shorter form unchanged, so the halves serve as blocking keys for candidate pairs.
_NEIGHBOURS_CTE = f"""
forms AS (
    SELECT {sql.normalize_text("raw_value")} AS form, sum(n_rows)::BIGINT AS n_rows FROM {sql.EVENT_VALUES} GROUP BY form
), halves AS (
    SELECT form, size, regexp_extract_all(form, '[0-9]+') AS numbers,
           unnest(['<' || left(form, size // 2), right(form, size - size // 2) || '>']) AS half
    FROM (SELECT form, unnest([length(form), length(form) - 1]) AS size FROM forms)
), candidates AS (
    SELECT DISTINCT a.form AS form_a, b.form AS form_b FROM halves a JOIN halves b USING (size, numbers, half)
    WHERE a.form < b.form
), neighbours AS (
    SELECT form_a, form_b FROM (
        SELECT *, list_position(
            [pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(split(form_a, ''), split(form_b, ''))], true) AS edit
        FROM candidates
    )
    WHERE form_a[edit + 1:] IN (form_b[edit + 1:], form_b[edit:]) OR form_a[edit:] = form_b[edit + 1:]
)"""


def case_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event value to the most frequent spelling among its case and whitespace variants."""
    return group_case_variants(_event_values(spark, data_dir))


CASE_VARIANT_GROUPS_SQL = f"""
SELECT raw_value, n_rows, first(raw_value) OVER (variants ORDER BY n_rows DESC, raw_value) AS canonical_value,
       count(*) OVER variants AS n_variants, (sum(n_rows) OVER variants)::BIGINT AS group_rows
FROM {sql.EVENT_VALUES} WINDOW variants AS (PARTITION BY {sql.normalize_text("raw_value")})
"""


def spelling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of normalized event values that have edit distance 1 and contain the same numbers."""
    pairs = find_single_edit_pairs(
        count_normalized_forms(_event_values(spark, data_dir))
    )
    return pairs.select(
        F.least("form_a", "form_b").alias("form_a"),
        F.greatest("form_a", "form_b").alias("form_b"),
    )


SPELLING_PAIRS_SQL = f"WITH {_NEIGHBOURS_CTE} SELECT * FROM neighbours"


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each normalized event value to the most frequent form in its connected component of single-edit pairs."""
    forms = count_normalized_forms(_event_values(spark, data_dir))
    return cluster_forms(forms, find_single_edit_pairs(forms))


SPELLING_CLUSTERS_SQL = f"""
WITH RECURSIVE {_NEIGHBOURS_CTE}, links AS (
    SELECT form_a, form_b FROM neighbours UNION ALL SELECT form_b, form_a FROM neighbours
), reached (form, n_rows, member) AS (
    SELECT form, n_rows, form FROM forms UNION SELECT form, n_rows, form_b FROM reached JOIN links ON form_a = member
)
SELECT r.form, r.n_rows, first(member ORDER BY m.n_rows DESC, member) AS canonical_form, count(*) AS cluster_forms
FROM reached r JOIN forms m ON m.form = r.member GROUP BY r.form, r.n_rows
"""


def nearest_mapped_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unmapped event value the labels of the most similar mapped value by word overlap."""
    mappings = get_current_labels(read_table(spark, data_dir, MAPPINGS), "raw_value")
    return serialize_list_columns(
        label_by_nearest_match(_event_values(spark, data_dir), mappings), "labels"
    )


def _event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_column_values(read_table(spark, data_dir, EVENTS), "raw_value")
