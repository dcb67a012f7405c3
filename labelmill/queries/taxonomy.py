"""Queries that use the manually curated taxonomy to label values, clean up labels and roll up counts."""

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators.mappings import get_current_labels
from labelmill.operators.taxonomy import (
    drop_ancestor_labels,
    match_terms,
    resolve_labels,
    roll_up_counts,
)
from labelmill.operators.values import count_column_values
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import (
    EVENTS,
    MAPPINGS,
    TAXONOMY,
    serialize_list_columns,
    read_table,
)

_ANCESTORS_CTE = """
WITH RECURSIVE ancestors (label, category_no, ancestor_label, ancestor_no, next_no) AS (
    SELECT label, category_no, label, category_no, parent_no FROM taxonomy
    UNION
    SELECT a.label, a.category_no, t.label, t.category_no, t.parent_no
    FROM ancestors a JOIN taxonomy t ON t.category_no = a.next_no
)"""


def taxonomy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label event values by matching taxonomy terms, without a model. Matches contained in a longer one are dropped."""
    value_counts = count_column_values(read_table(spark, data_dir, EVENTS), "raw_value")
    return match_terms(value_counts, read_table(spark, data_dir, TAXONOMY))


TAXONOMY_LABELS_SQL = f"""
WITH terms AS (
    SELECT label, {sql.words("lower(unnest(terms))")} AS term FROM taxonomy WHERE replaced_by IS NULL
), places AS (
    SELECT raw_value, words, unnest(words) AS word, generate_subscripts(words, 1) AS first_word
    FROM (SELECT raw_value, {sql.words("lower(raw_value)")} AS words FROM {sql.EVENT_VALUES})
), matches AS (
    SELECT raw_value, label, first_word, first_word + len(term) - 1 AS last_word
    FROM places JOIN terms ON word = term[1] WHERE words[first_word:first_word + len(term) - 1] = term
)
SELECT raw_value, label, min(first_word)::INT AS first_word
FROM matches m WHERE NOT EXISTS (
    SELECT 1 FROM matches o
    WHERE o.raw_value = m.raw_value AND o.first_word <= m.first_word AND o.last_word >= m.last_word
      AND o.last_word - o.first_word > m.last_word - m.first_word
)
GROUP BY raw_value, label
"""


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored label to its current category and flag labels missing from the taxonomy."""
    return resolve_labels(
        read_table(spark, data_dir, MAPPINGS), read_table(spark, data_dir, TAXONOMY)
    )


CANONICAL_LABELS_SQL = f"""
WITH RECURSIVE successors (category_no, canonical_label, hops) AS (
    SELECT category_no, label, 0 FROM taxonomy WHERE replaced_by IS NULL
    UNION ALL
    SELECT t.category_no, s.canonical_label, s.hops + 1
    FROM successors s JOIN taxonomy t ON t.replaced_by = s.category_no
), names AS (
    SELECT lower({sql.strip("label")}) AS name, min(category_no) AS category_no FROM taxonomy GROUP BY name
)
SELECT mapping_id, label_no::INT AS label_no, label, canonical_label, hops,
       CASE WHEN name IS NULL THEN 'unknown' WHEN hops IS NULL THEN 'broken' WHEN hops = 0 THEN 'current'
            ELSE 'replaced' END AS resolution
FROM (SELECT mapping_id, generate_subscripts(labels, 1) AS label_no, unnest(labels) AS label FROM value_mappings)
LEFT JOIN names ON name = lower({sql.strip("label")}) LEFT JOIN successors USING (category_no)
WHERE {sql.strip("label")} <> ''
"""


def most_specific_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop labels that are ancestors of another label in the same stored mapping."""
    pruned = drop_ancestor_labels(
        read_table(spark, data_dir, MAPPINGS), read_table(spark, data_dir, TAXONOMY)
    )
    return serialize_list_columns(pruned, "labels")


MOST_SPECIFIC_LABELS_SQL = f"""{_ANCESTORS_CTE}, strictly_above AS (
    SELECT label, ancestor_label FROM ancestors EXCEPT SELECT ancestor_label, label FROM ancestors
), implied AS (
    SELECT mapping_id, list(ancestor_label) AS broad
    FROM (SELECT mapping_id, unnest(labels) AS label FROM value_mappings) JOIN strictly_above USING (label)
    GROUP BY mapping_id
)
SELECT mapping_id, {sql.json_list("kept")} AS labels, (n_labels - len(kept))::INT AS n_removed
FROM (
    SELECT mapping_id, len(labels) AS n_labels,
           [label FOR label IN labels IF NOT list_contains(coalesce(broad, []), label)] AS kept
    FROM value_mappings LEFT JOIN implied USING (mapping_id)
)
"""


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct and rolled-up event counts for every category, counting each event once per category."""
    value_counts = count_column_values(read_table(spark, data_dir, EVENTS), "raw_value")
    labelled = value_counts.join(
        get_current_labels(read_table(spark, data_dir, MAPPINGS), "raw_value"),
        "raw_value",
    )
    return roll_up_counts(labelled, read_table(spark, data_dir, TAXONOMY))


CATEGORY_ROLLUP_SQL = f"""{_ANCESTORS_CTE}, placed AS (
    SELECT raw_value, n_rows, ancestor_no, bool_or(ancestor_no = category_no) AS is_direct
    FROM (
        SELECT raw_value, n_rows, unnest(labels) AS label
        FROM {sql.EVENT_VALUES} JOIN {sql.EVENT_MAPPINGS} USING (raw_value)
    ) JOIN ancestors USING (label)
    GROUP BY ALL
)
SELECT category_no, label, coalesce(sum(n_rows) FILTER (is_direct), 0)::BIGINT AS direct_rows,
       coalesce(sum(n_rows), 0)::BIGINT AS total_rows
FROM taxonomy LEFT JOIN placed ON ancestor_no = category_no GROUP BY category_no, label
"""
