"""Reports on the model call log."""

from pyspark.sql import DataFrame, SparkSession

from labelmill.operators import replies
from labelmill.operators.estimates import estimate_latency_quantiles
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import REPLIES, serialize_list_columns, read_table

_VALIDATED_REPLIES_CTE = f"""
WITH parsed AS (
    SELECT *, {sql.strict_json("reply")} AS doc,
           [{sql.strip("value")} FOR value IN raw_values IF value IS NOT NULL] AS asked
    FROM (SELECT DISTINCT * FROM model_replies)
), calls AS (
    SELECT *, {sql.stripped_string(sql.json_member("doc", "column_description"))} AS description,
           {sql.items(sql.json_member("doc", "mappings"))} AS entries
    FROM parsed
), mappings AS (
    SELECT call_id, mapping_no, len(list_distinct(json_keys(entry))) AS n_keys,
           {sql.stripped_string(sql.json_member("entry", "raw_value"))} AS raw_value,
           [{sql.stripped_string("label")} FOR label IN {sql.items(sql.json_member("entry", "labels"))}] AS labels
    FROM (SELECT call_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS mapping_no FROM calls)
), faults AS (
    SELECT *, CASE
        WHEN NOT coalesce(n_keys = 2 AND raw_value <> '' AND len(labels) > 0
                          AND list_count(labels) = len(labels), false) THEN 'bad_mapping'
        WHEN list_max([len({sql.words("label")}) FOR label IN labels]) > 5 THEN 'long_label'
        WHEN mapping_no > min(mapping_no) OVER (PARTITION BY call_id, raw_value) THEN 'repeated_value'
    END AS fault
    FROM mappings
), judged AS (
    SELECT calls.*, CASE
        WHEN coalesce({sql.strip("reply")}, '') = '' THEN 'empty'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce(description, '') = '' THEN 'no_description'
        WHEN coalesce(len(entries), 0) = 0 THEN 'no_mappings'
        ELSE coalesce(fault, if(list_has_all(given, asked), 'ok', 'missing_value'))
    END AS verdict, verdict = 'ok' AS is_valid
    FROM calls LEFT JOIN (
        SELECT call_id, arg_min(fault, mapping_no) AS fault, list(raw_value) AS given FROM faults GROUP BY call_id
    ) USING (call_id)
)"""


def reply_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each call's reply, returning 'ok' or the first failed validation rule."""
    return replies.validate_replies(read_table(spark, data_dir, REPLIES))


REPLY_VALIDATION_SQL = f"{_VALIDATED_REPLIES_CTE} SELECT call_id, verdict FROM judged"


def reply_long_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returned labels longer than five words, which trigger correction calls."""
    return replies.find_long_labels(read_table(spark, data_dir, REPLIES))


REPLY_LONG_LABELS_SQL = f"""{_VALIDATED_REPLIES_CTE}
SELECT call_id, mapping_no::INT AS mapping_no, label_no::INT AS label_no, label,
       len({sql.words("label")})::INT AS n_words
FROM (SELECT call_id, mapping_no, generate_subscripts(labels, 1) AS label_no, unnest(labels) AS label FROM mappings)
WHERE n_words > 5
"""


def reply_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and unexpected values in model replies."""
    return replies.find_value_mismatches(read_table(spark, data_dir, REPLIES))


REPLY_VALUE_MISMATCHES_SQL = f"""{_VALIDATED_REPLIES_CTE}
SELECT call_id, raw_value, (count(*) FILTER (NOT is_asked))::INT AS times_returned,
       CASE WHEN NOT bool_or(is_asked) THEN 'extra' WHEN times_returned = 0 THEN 'missing'
            WHEN times_returned > 1 THEN 'repeated' END AS mismatch
FROM (
    SELECT call_id, unnest(asked) AS raw_value, true AS is_asked FROM calls WHERE entries IS NOT NULL
    UNION ALL SELECT call_id, raw_value, false FROM mappings
)
WHERE raw_value <> '' GROUP BY call_id, raw_value HAVING mismatch IS NOT NULL
"""


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each categorization batch's final status from its calls to identify permanent failures."""
    return replies.summarize_batches(read_table(spark, data_dir, REPLIES))


BATCH_SUMMARY_SQL = f"""{_VALIDATED_REPLIES_CTE}
SELECT run_id, column_name, batch_index, max(len(raw_values))::INT AS n_values, count(*) AS calls,
       count(*) FILTER (correction) AS corrections, max(attempt) AS attempts,
       if(bool_or(is_valid), 'ok', 'error') AS status
FROM judged GROUP BY run_id, column_name, batch_index
"""


def column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the generated description, requested and mapped value counts, and batch outcomes per run and column."""
    return replies.summarize_columns(read_table(spark, data_dir, REPLIES))


COLUMN_REPORT_SQL = f"""{_VALIDATED_REPLIES_CTE}
SELECT run_id, column_name, len(list_distinct(flatten(list(asked)))) AS total_values,
       count(DISTINCT raw_value) FILTER (is_valid) AS mapped_values,
       count(DISTINCT batch_index) FILTER (is_valid) AS ok_batches,
       count(DISTINCT batch_index) - ok_batches AS error_batches,
       first(description ORDER BY batch_index, call_id) FILTER (is_valid) AS column_description
FROM judged LEFT JOIN mappings USING (call_id) GROUP BY run_id, column_name
"""


def mappings_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each logged run's mapping table from its valid replies without calling the model again."""
    mappings_df = replies.recover_mappings(read_table(spark, data_dir, REPLIES))
    return serialize_list_columns(mappings_df.drop("batch_index"), "labels")


MAPPINGS_FROM_REPLIES_SQL = f"""{_VALIDATED_REPLIES_CTE}
SELECT run_id, column_name, raw_value, call_id, {sql.json_list("labels")} AS labels
FROM judged JOIN mappings USING (call_id) WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY run_id, column_name, raw_value ORDER BY batch_index DESC, call_id DESC) = 1
"""


def reply_quality_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid reply rate and the correction and retry counts for each model."""
    return replies.summarize_model_quality(read_table(spark, data_dir, REPLIES))


REPLY_QUALITY_BY_MODEL_SQL = f"""{_VALIDATED_REPLIES_CTE}
SELECT model_name, count(*) AS calls, count(*) FILTER (is_valid) AS valid_calls,
       count(*) FILTER (attempt > 1) AS retry_calls, count(*) FILTER (correction) AS correction_calls,
       count(*) FILTER (correction AND is_valid) AS valid_corrections, valid_calls / count(*) AS valid_share
FROM judged GROUP BY model_name
"""


def approx_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles per model and column to help set timeouts and predict run duration."""
    return estimate_latency_quantiles(read_table(spark, data_dir, REPLIES))
