"""Validation checks to run before a load."""

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators.preflight import (
    ColumnRule,
    find_violations,
    find_key_collisions,
)
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import EVENTS, PACKAGES, read_table

PACKAGE_COLUMN_RULES = (
    ColumnRule("title", required=True, max_length=255),
    ColumnRule("note", max_length=255),
    ColumnRule("amount", required=True, magnitude_below=1_000_000_000),
    ColumnRule("signed_on", required=True),
)


def target_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find package values that violate the target schema's column constraints."""
    return find_violations(
        read_table(spark, data_dir, PACKAGES), "id", PACKAGE_COLUMN_RULES
    )


TARGET_SCHEMA_CHECK_SQL = """
SELECT id, 'title' AS column_name, 'missing' AS violation FROM original_data WHERE title IS NULL
UNION ALL SELECT id, 'title', 'too_long' FROM original_data WHERE length(title) > 255
UNION ALL SELECT id, 'note', 'too_long' FROM original_data WHERE length(note) > 255
UNION ALL SELECT id, 'amount', 'missing' FROM original_data WHERE amount IS NULL
UNION ALL SELECT id, 'amount', 'out_of_range' FROM original_data WHERE abs(amount) >= 1000000000
UNION ALL SELECT id, 'signed_on', 'missing' FROM original_data WHERE signed_on IS NULL
"""


def normalize_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the API normalizes each payload key and how often a key collision overwrites its value."""
    return find_key_collisions(read_table(spark, data_dir, EVENTS), "payload")


NORMALIZE_PAYLOAD_KEYS_SQL = rf"""
WITH payloads AS (
    SELECT row_number() OVER () AS payload_no, json_keys({sql.strict_json("payload")}) AS keys FROM event_raw_staging
), placed AS (
    SELECT payload_no, raw_key, min(place) AS place,
           trim(regexp_replace(lower(raw_key), '[^a-z0-9]+', '_', 'g'), '_') AS bare,
           if(bare = '', 'column', regexp_replace(bare, '^([0-9])', 'col_\1')) AS normalized_key
    FROM (SELECT payload_no, unnest(keys) AS raw_key, generate_subscripts(keys, 1) AS place FROM payloads)
    GROUP BY payload_no, raw_key
)
SELECT raw_key, normalized_key, count(*) AS n_rows, count(*) FILTER (is_lost) AS lost_rows
FROM (SELECT *, place < max(place) OVER (PARTITION BY payload_no, normalized_key) AS is_lost FROM placed)
GROUP BY raw_key, normalized_key
"""
