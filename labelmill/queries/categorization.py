"""Jobs that build value-to-label mappings without delivering rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.categorizers.chat import ChatCategorizer
from labelmill.categorizers.protocol import Categorizer, get_model_name
from labelmill.categorizers.rules import RuleCategorizer
from labelmill.functions.labels import labels_by_rule
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.categorize import (
    TABLE_POLICY,
    CategorizationResult,
    OnFailure,
    categorize_columns,
    plan_requests,
)
from labelmill.operators.columns import TargetColumn, parse_target_columns
from labelmill.operators.values import count_column_values, unpivot_text_values
from labelmill.plans.delivery import Extract, categorize_only
from labelmill.plans.resume import ResumableCategorization, categorize_new_values
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import (
    EVENTS,
    MAPPINGS,
    PACKAGES,
    serialize_list_columns,
    read_table,
)
from labelmill.rehearsal import (
    LengthLimitedCategorizer,
    OfflineChatEndpoint,
    LongLabelCategorizer,
)
from labelmill.sources.tables import ParquetSource
from labelmill.stores.mappings import MappingStore
from labelmill.stores.table import VERSION_COLUMN
from labelmill.workspace import scratch_path

_PACKAGE_TARGETS = """[{"name": "title", "description": "Uraian belanja"}, {"name": "note"}, {"name": "quantity"}]"""
_PACKAGE_BATCHES = sql.value_batches(
    sql.value_counts({PACKAGES: ["title", "note"]}), 10
)
_EVENT_BATCHES = sql.value_batches(sql.EVENT_VALUES, 100)


def model_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the model requests for three package columns: sorted distinct values in batches of ten."""
    targets = [
        TargetColumn("title", "Uraian belanja"),
        TargetColumn("supplier_name", "Nama rekanan"),
        TargetColumn("status"),
    ]
    values = unpivot_text_values(
        read_table(spark, data_dir, PACKAGES), [target.name for target in targets]
    ).distinct()
    requests = plan_requests(values, targets, BatchPolicy()).withColumn(
        "n_values", F.array_size("raw_values")
    )
    return serialize_list_columns(requests, "raw_values").select(
        "column_name", "batch_index", "column_hint", "n_values", "raw_values"
    )


MODEL_REQUEST_BATCHES_SQL = f"""
SELECT column_name, batch_index,
       CASE column_name WHEN 'title' THEN 'Uraian belanja' WHEN 'supplier_name' THEN 'Nama rekanan' END AS column_hint,
       len(items)::INT AS n_values, {sql.json_list("items")} AS raw_values
FROM (
    SELECT column_name, batch_index, list(raw_value ORDER BY raw_value) AS items
    FROM {sql.value_batches(sql.value_counts({PACKAGES: ["title", "supplier_name", "status"]}), 10)} GROUP BY ALL
)
"""


def categorize_only_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label package titles and notes with a model that fails on oversized values, continuing past failed batches."""
    values = _categorize_packages(
        spark, data_dir, scratch_path(spark, "categorization")
    ).values()
    return serialize_list_columns(
        values.select("column_name", "raw_value", "batch_index", "status", "labels"),
        "labels",
    )


CATEGORIZE_ONLY_QUERY_SQL = f"""
SELECT column_name, raw_value, batch_index, if(overlong, 'error', 'ok') AS status,
       if(overlong, NULL, {sql.rule_labels("raw_value")}) AS labels
FROM {_PACKAGE_BATCHES}
"""


def categorization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target column's description and label coverage for the ``categorize_only_query`` run."""
    return _categorize_packages(spark, data_dir).report()


CATEGORIZATION_REPORT_SQL = f"""
SELECT column_name, column_hint,
       min(coalesce(column_hint, 'Values of ' || column_name)) FILTER (NOT overlong) AS column_description,
       count(raw_value) AS total_values, count(*) FILTER (NOT overlong) AS labelled_values,
       count(DISTINCT batch_index) FILTER (NOT overlong) AS ok_batches,
       count(DISTINCT batch_index) FILTER (overlong) AS error_batches
FROM (VALUES ('title', 'Uraian belanja'), ('note', NULL), ('quantity', NULL)) targets (column_name, column_hint)
LEFT JOIN {_PACKAGE_BATCHES} USING (column_name)
GROUP BY column_name, column_hint
"""


def batch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches that exhausted their retries in the ``categorize_only_query`` run, with their errors."""
    return _categorize_packages(spark, data_dir).errors()


BATCH_ERRORS_SQL = f"""
SELECT DISTINCT column_name, batch_index, 'OverflowError' AS error_type, 'the request is too long' AS error_message
FROM {_PACKAGE_BATCHES} WHERE overlong
"""


def categorize_only_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label five columns directly from the package table, casting numbers, booleans and dates to strings."""
    extract = Extract.from_table(ParquetSource(spark, data_dir), PACKAGES)
    targets = ["supplier_name", "status", "quantity", "urgent", "signed_on"]
    output_path = scratch_path(spark, "categorization")
    result = categorize_only(
        extract,
        targets,
        RuleCategorizer(),
        TABLE_POLICY,
        any_type=True,
        output_path=output_path,
    )
    return serialize_list_columns(result.mappings(), "labels")


CATEGORIZE_ONLY_TABLE_SQL = f"""
SELECT column_name, raw_value, {sql.batch_index("PARTITION BY column_name ORDER BY raw_value", 100)} AS batch_index,
       {sql.rule_labels("raw_value")} AS labels
FROM {sql.value_counts({PACKAGES: ["supplier_name", "status", "quantity", "urgent", "signed_on"]})}
"""


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule-based labels for event values in one native Spark expression, without batching or Python UDFs."""
    values = count_column_values(read_table(spark, data_dir, EVENTS), "raw_value")
    return serialize_list_columns(
        values.withColumn("labels", labels_by_rule("raw_value")), "labels"
    )


RULE_LABELS_SQL = f"SELECT raw_value, n_rows, {sql.rule_labels('raw_value')} AS labels FROM {sql.EVENT_VALUES}"


def chat_model_categorize(
    spark: SparkSession, data_dir: str, model: Categorizer | None = None
) -> DataFrame:
    """Label event values with a chat model such as ``ChatCategorizer.connect(...)``; defaults to an offline stub."""
    model = model or ChatCategorizer(OfflineChatEndpoint(), "offline-chat")
    target = TargetColumn("raw_value", "What a public buyer purchased")
    values = categorize_columns(
        read_table(spark, data_dir, EVENTS), [target], model, TABLE_POLICY
    ).values()
    columns = (
        "raw_value",
        "batch_index",
        "status",
        "labels",
        F.lit(get_model_name(model)).alias("model_name"),
    )
    return serialize_list_columns(values.select(*columns), "labels")


CHAT_MODEL_CATEGORIZE_SQL = f"""
SELECT raw_value, batch_index, 'ok' AS status, {sql.rule_labels("raw_value")} AS labels, 'offline-chat' AS model_name
FROM {_EVENT_BATCHES}
"""


def correction_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label three package columns with a model that returns overlong labels, and count the calls per batch."""
    packages = read_table(spark, data_dir, PACKAGES)
    batches = categorize_columns(
        packages, ["supplier_name", "status", "note"], LongLabelCategorizer()
    ).batches()
    return batches.drop("error_message")


CORRECTION_RETRY_SQL = f"""
SELECT column_name, batch_index, count(*)::INT AS n_values, if(overlong, 'error', 'ok') AS status,
       if(overlong, 4, 1) AS attempts, if(overlong, 8, if(bool_or(is_wordy), 2, 1)) AS calls
FROM (
    SELECT column_name, batch_index, len({sql.words("raw_value")}) > 5 AS is_wordy,
           bool_or(is_wordy AND length(raw_value) > 2000) OVER (PARTITION BY column_name, batch_index) AS overlong
    FROM {sql.value_batches(sql.value_counts({PACKAGES: ["supplier_name", "status", "note"]}), 10)}
)
GROUP BY column_name, batch_index, overlong
"""


def split_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label event values, recursively bisecting failed batches to isolate the values the model fails on."""
    policy = BatchPolicy(batch_size=100, max_attempts=1)
    events = read_table(spark, data_dir, EVENTS)
    values = categorize_columns(
        events, ["raw_value"], LengthLimitedCategorizer(), policy, OnFailure.SPLIT
    ).values()
    return values.select("raw_value", "batch_index", "splits", "call_values", "status")


SPLIT_FAILED_BATCHES_SQL = f"""
WITH RECURSIVE calls (batch_index, splits, items) AS (
    SELECT batch_index, 0, list(raw_value ORDER BY raw_value) FROM {_EVENT_BATCHES} GROUP BY batch_index
    UNION ALL
    SELECT batch_index, splits + 1, unnest([items[:(len(items) + 1) // 2], items[(len(items) + 1) // 2 + 1:]])
    FROM calls WHERE len(items) > 1 AND list_max([length(item) FOR item IN items]) > 2000
)
SELECT unnest(items) AS raw_value, batch_index, splits, len(items)::INT AS call_values,
       if(list_max([length(item) FOR item IN items]) > 2000, 'error', 'ok') AS status
FROM calls WHERE status = 'ok' OR len(items) = 1
"""


def categorize_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label event values in two runs: the first stops halfway and the second resumes from the checkpoint alone."""
    checkpoint_path = scratch_path(spark, "categorization")
    first_run = ResumableCategorization(spark, checkpoint_path)
    total_batches = first_run.plan(read_table(spark, data_dir, EVENTS), ["raw_value"])
    first_run.run(RuleCategorizer(), last_batch=total_batches // 2)
    run_no = (
        F.when(F.col("wave") <= first_run.waves_saved(), 1).otherwise(2).alias("run_no")
    )

    second_run = ResumableCategorization(spark, checkpoint_path)
    second_run.run(RuleCategorizer())
    return serialize_list_columns(
        second_run.mappings().select("raw_value", "batch_index", "labels", run_no),
        "labels",
    )


CATEGORIZE_RESTART_SQL = f"""
SELECT raw_value, batch_index, {sql.rule_labels("raw_value")} AS labels,
       if(batch_index <= max(batch_index) OVER () // 2, 1, 2) AS run_no
FROM {_EVENT_BATCHES}
"""


def incremental_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a mapping store from the mapping history, then label and add only the missing event values."""
    store = MappingStore(spark, scratch_path(spark, "mappings"))
    seed_version = store.upsert(
        read_table(spark, data_dir, MAPPINGS).filter(
            F.col("column_name") == "raw_value"
        )
    )
    categorize_new_values(
        read_table(spark, data_dir, EVENTS), ["raw_value"], store, RuleCategorizer()
    )
    stored = store.read().select(
        "raw_value",
        "labels",
        "model_name",
        (F.col(VERSION_COLUMN) > seed_version).alias("is_new"),
    )
    return serialize_list_columns(stored, "labels")


INCREMENTAL_CATEGORIZE_SQL = f"""
SELECT raw_value, {sql.json_list("labels")} AS labels, model_name, false AS is_new FROM {sql.EVENT_MAPPINGS}
UNION ALL
SELECT raw_value, {sql.rule_labels("raw_value")}, 'rules-v1', true
FROM {sql.EVENT_VALUES} ANTI JOIN {sql.EVENT_MAPPINGS} USING (raw_value)
"""


def _categorize_packages(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> CategorizationResult:
    extract = Extract.from_query(
        ParquetSource(spark, data_dir), "SELECT * FROM original_data"
    )
    targets = parse_target_columns(_PACKAGE_TARGETS)
    return categorize_only(
        extract, targets, LengthLimitedCategorizer(), output_path=output_path
    )
