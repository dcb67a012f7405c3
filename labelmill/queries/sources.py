"""Source queries and profiling jobs for inspecting a source before incurring the cost of a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.text import is_uuid
from labelmill.operators.categorize import TABLE_POLICY
from labelmill.operators.estimates import estimate_distinct, find_frequent_values
from labelmill.operators.frames import create_small_dataframe, union_all
from labelmill.operators.ordering import ROW_NO, add_row_numbers
from labelmill.operators.profiling import (
    count_matches,
    guess_id_column,
    guess_value_column,
    suggest_targets,
)
from labelmill.operators.values import (
    count_values,
    compute_record_run_totals,
    unpivot_text_values,
)
from labelmill.plans.delivery import Extract
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import (
    AGENCIES,
    ATTEMPTS,
    EVENTS,
    PACKAGES,
    REPLIES,
    TAXONOMY,
    read_table,
    read_text_values,
)
from labelmill.sinks.api import DEFAULT_LOAD_POLICY
from labelmill.sources.base import describe_tables
from labelmill.sources.tables import ParquetSource

_TARGET_COLUMNS = {
    EVENTS: ("raw_value", "channel", "package_id"),
    PACKAGES: ("title", "supplier_name", "status"),
}
_CANDIDATE_COLUMNS = {
    EVENTS: ("raw_value", "channel"),
    PACKAGES: ("title", "note", "supplier_name", "status"),
}


def source_query_agency_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an analytical source query that returns agencies with above-average total spend."""
    return ParquetSource(spark, data_dir).query("""
        WITH spend AS (
            SELECT agency_no, count(*) AS packages, sum(amount)::decimal(38, 2) AS total_amount
            FROM original_data WHERE amount IS NOT NULL GROUP BY agency_no
        ), known AS (
            SELECT agency_no, a.agency, packages, total_amount FROM spend JOIN agencies a USING (agency_no)
        ), overall AS (
            SELECT struct(count_if(packages > 0) AS agencies, sum(total_amount) AS amount) FROM known
        )
        -- Multiplying by the count, where a mean would divide by it, keeps the comparison exact.
        SELECT agency_no, agency, packages, total_amount FROM (SELECT *, (SELECT * FROM overall) AS overall FROM known)
        WHERE total_amount * overall.agencies > overall.amount""")


SOURCE_QUERY_AGENCY_SPEND_SQL = """
SELECT agency_no, agency, count(*) AS packages, sum(amount) AS total_amount
FROM original_data JOIN agencies USING (agency_no) WHERE amount IS NOT NULL GROUP BY agency_no, agency
QUALIFY total_amount * count(*) OVER () > sum(total_amount) OVER ()
"""


def source_query_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a source query that deduplicates events to their latest version and joins the package title."""
    return ParquetSource(spark, data_dir).query(
        """
        -- An aggregate, unlike a window, shrinks an id with very many versions before the shuffle.
        WITH latest AS (
            SELECT source_event_id, count(*) AS versions, max(struct(ingested_at, raw_value, package_id)) AS e
            FROM event_raw_staging WHERE source_event_id IS NOT NULL GROUP BY source_event_id
        ),
        busiest AS (SELECT e.package_id FROM latest GROUP BY ALL ORDER BY sum(versions) DESC, package_id LIMIT 1000),
        -- Those packages get their titles by broadcast. In the shuffle join their events take a key that only scatters
        -- them, so no key there has more than a thousandth of the events.
        busy_titles AS (
            SELECT /*+ BROADCAST(busiest) */ id, title FROM original_data JOIN busiest ON package_id = id
        ), busy AS (
            SELECT /*+ BROADCAST(busy_titles) */ package_id, title, true AS is_busy
            FROM busiest LEFT JOIN busy_titles ON package_id = id
        )
        SELECT /*+ BROADCAST(busy) */
               source_event_id, e.raw_value, e.package_id, e.ingested_at, versions,
               if(is_busy, busy.title, p.title) AS title
        FROM latest LEFT JOIN busy ON busy.package_id <=> e.package_id
        LEFT JOIN original_data p ON p.id = if(is_busy, xxhash64(source_event_id), e.package_id)"""
    )


SOURCE_QUERY_LATEST_EVENTS_SQL = """
SELECT source_event_id, raw_value, package_id, ingested_at, count(*) OVER (PARTITION BY source_event_id) AS versions,
       title
FROM event_raw_staging LEFT JOIN original_data ON id = package_id WHERE source_event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_event_id ORDER BY ingested_at DESC, raw_value DESC, package_id DESC) = 1
"""


def source_row_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit an extract to the top 1000 packages by amount and flag the rows included in its preview."""
    query = "SELECT id, title, amount FROM original_data ORDER BY amount DESC NULLS LAST, id"
    extract = Extract.from_query(
        ParquetSource(spark, data_dir), query, row_limit=1000, preview_limit=10
    )
    row_no = F.col(ROW_NO).cast("int")
    return add_row_numbers(extract.chosen()).select(
        "id",
        row_no.alias("row_no"),
        "title",
        "amount",
        (row_no <= extract.preview_limit).alias("in_preview"),
    )


SOURCE_ROW_LIMIT_SQL = """
SELECT id, (row_number() OVER (ORDER BY amount DESC NULLS LAST, id))::INT AS row_no, title, amount,
       row_no <= 10 AS in_preview
FROM original_data QUALIFY row_no <= 1000
"""


def list_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a source's tables and columns to help correct invalid names in queries."""
    return describe_tables(
        ParquetSource(spark, data_dir, only=(EVENTS, PACKAGES, AGENCIES, TAXONOMY))
    )


LIST_RELATIONS_SQL = """
SELECT table_name, (row_number() OVER (ORDER BY table_name))::INT AS table_no,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name IN ('event_raw_staging', 'original_data', 'agencies', 'taxonomy')
GROUP BY table_name
"""


def resolve_id_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred ID column and matching rule for five tables and one query with aliased columns."""
    source = ParquetSource(spark, data_dir)
    source_dfs = {
        name: source.table(name)
        for name in (EVENTS, PACKAGES, REPLIES, AGENCIES, TAXONOMY)
    }
    source_dfs["aliased"] = source.query(
        "SELECT id AS ID, external_uuid AS Event_Id FROM original_data"
    )
    matches = [(name, *guess_id_column(df)) for name, df in source_dfs.items()]
    return create_small_dataframe(
        spark, matches, "source_name string, id_column string, matched_by string"
    )


def resolve_value_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred value column, matching rule and non-blank text row count for six sources."""
    source = ParquetSource(spark, data_dir)
    source_dfs = {
        name: source.table(name) for name in (EVENTS, PACKAGES, AGENCIES, ATTEMPTS)
    }
    source_dfs["aliased"] = source_dfs[PACKAGES].select(
        "id", "title", F.col("amount").alias("Value")
    )
    source_dfs["numbers"] = source_dfs[PACKAGES].select("id", "quantity")

    def profile_value_column(name: str, df: DataFrame) -> DataFrame:
        match = guess_value_column(df, id_column=df.columns[0])
        text_values_df = (
            unpivot_text_values(df, [match.column]) if match.column else df.limit(0)
        )
        return text_values_df.agg(
            F.lit(name).alias("source_name"),
            F.lit(match.column).cast("string").alias("value_column"),
            F.lit(match.matched_by).alias("matched_by"),
            F.count("*").alias("text_rows"),
        )

    return union_all(profile_value_column(name, df) for name, df in source_dfs.items())


def uuid_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count UUID values per string column in three tables and flag each table's first column containing a UUID."""
    return union_all(
        count_matches(read_table(spark, data_dir, name), is_uuid).select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col("n_rows").alias("uuid_rows"),
            "is_first",
        )
        for name in (EVENTS, PACKAGES, AGENCIES)
    )


UUID_COLUMNS_SQL = f"""
SELECT table_name, column_name, uuid_rows,
       coalesce(column_no = min(column_no) FILTER (uuid_rows > 0) OVER (PARTITION BY table_name), false) AS is_first
FROM {sql.text_column_profile([EVENTS, PACKAGES, AGENCIES])}
"""


def suggest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three columns to categorize in each of four tables."""
    suggestions = []
    for name in (EVENTS, PACKAGES, AGENCIES, ATTEMPTS):
        df = read_table(spark, data_dir, name)
        ranked_matches = enumerate(
            suggest_targets(df, id_column=df.columns[0]), start=1
        )
        suggestions += [
            (name, rank, match.column, match.matched_by == "keyword")
            for rank, match in ranked_matches
        ]
    schema = (
        "table_name string, suggestion_no int, column_name string, by_keyword boolean"
    )
    return create_small_dataframe(spark, suggestions, schema)


SUGGEST_COLUMNS_SQL = f"""
SELECT table_name,
       (row_number() OVER (PARTITION BY table_name ORDER BY NOT by_keyword, column_no))::INT AS suggestion_no,
       column_name, by_keyword
FROM (
    SELECT *,
           regexp_matches(lower(column_name), 'value|name|note|description|title|paket|penyedia|status') AS by_keyword
    FROM {sql.text_column_profile([EVENTS, PACKAGES, AGENCIES, ATTEMPTS])}
)
WHERE text_rows > 0 AND (by_keyword OR column_no > 1) QUALIFY suggestion_no <= 3
"""


def distinct_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct text value in six target columns. Numeric columns yield no values."""
    return count_values(read_text_values(spark, data_dir, _TARGET_COLUMNS))


DISTINCT_TEXT_VALUES_SQL = f"""
SELECT * FROM {sql.value_counts({EVENTS: ["raw_value", "channel"], PACKAGES: ["title", "supplier_name", "status"]})}
"""


def record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input and dropped rows, distinct values, and model and load batches for a record ETL run over events."""
    batch_sizes = TABLE_POLICY.batch_size, DEFAULT_LOAD_POLICY.batch_size
    return compute_record_run_totals(
        read_table(spark, data_dir, EVENTS),
        "source_event_id",
        "raw_value",
        *batch_sizes,
    )


RECORD_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM event_raw_staging) AS source_rows,
       (SELECT count(*) FROM event_raw_staging WHERE source_event_id IS NULL) AS missing_id,
       (SELECT count(source_event_id) FROM event_raw_staging) - count(*) AS blank_value,
       count(*) AS total_input_rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT raw_value) AS total_distinct_values,
       (total_distinct_values + 99) // 100 AS model_batches, (total_input_rows + 9) // 10 AS load_batches
FROM {sql.EVENT_RECORDS}
"""


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinality and model call counts for six candidate columns without shuffling their values."""
    names = [name for columns in _CANDIDATE_COLUMNS.values() for name in columns]
    return estimate_distinct(
        read_text_values(spark, data_dir, _CANDIDATE_COLUMNS),
        names,
        TABLE_POLICY.batch_size,
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 0.1% of events, to prioritize their labels for review."""
    return find_frequent_values(
        read_text_values(spark, data_dir, {EVENTS: ["raw_value"]}), min_share=0.001
    )
