"""Load jobs that write raw source rows without categorization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.errors import LoadAborted
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.frames import create_small_dataframe
from labelmill.plans.delivery import Extract, deliver_raw
from labelmill.queries import sql_terms as sql
from labelmill.queries.tables import EVENTS, PACKAGES, serialize_list_columns
from labelmill.rehearsal import (
    EchoSender,
    OfflineDatabase,
    exceeds_max_length,
    get_accepted_rows,
)
from labelmill.sinks.api import LOADED, ApiSink
from labelmill.sinks.files import DryRunSink, JsonLinesSink, read_json_lines
from labelmill.sources.database import DatabaseSource
from labelmill.sources.tables import ParquetSource
from labelmill.workspace import scratch_path

NO_DELAY_POLICY = BatchPolicy(pause_seconds=0)


def raw_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write packages joined to agencies as JSON Lines. The duplicate agency_no column resolves to the agency's."""
    extract = Extract.from_query(
        ParquetSource(spark, data_dir),
        "SELECT p.*, a.* FROM original_data p LEFT JOIN agencies a ON a.agency_no = p.agency_no",
        columns=[
            "id",
            "title",
            "agency_no",
            "agency",
            "amount",
            "signed_on",
            "updated_at",
        ],
        repeatable=True,
    )
    sink = JsonLinesSink(scratch_path(spark, "packages"))
    deliver_raw(extract, sink)
    return sink.read(
        spark,
        "id bigint, title string, agency_no bigint, agency string, amount double, signed_on string, updated_at string",
    )


RAW_TO_JSON_SQL = f"""
SELECT id, title, a.agency_no, agency, {sql.decimal_to_double("amount")} AS amount, signed_on::VARCHAR AS signed_on,
       {sql.iso_time("updated_at")} AS updated_at
FROM original_data p LEFT JOIN agencies a ON a.agency_no = p.agency_no
"""


def raw_to_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all packages in ID order, ten per request, with column names normalized into JSON keys."""
    query = """
        SELECT id AS `Package No.`, title AS ` Title `, amount AS `1st Amount (Rp)`, note AS `Work State`,
               status AS `WORK-STATE!`, signed_on AS `Signed/On`
        FROM original_data ORDER BY id"""
    summary = deliver_raw(
        Extract.from_query(ParquetSource(spark, data_dir), query), ApiSink(EchoSender())
    )
    schema = "package_no bigint, title string, col_1st_amount_rp double, work_state string, signed_on string"
    return get_accepted_rows(summary.load_result.post_log, schema, "batch_index").drop(
        "row_index"
    )


RAW_TO_API_SQL = f"""
SELECT id AS package_no, title, {sql.decimal_to_double("amount")} AS col_1st_amount_rp, status AS work_state,
       signed_on::VARCHAR AS signed_on, {sql.batch_index("ORDER BY id", 10)} AS batch_index
FROM original_data
"""


def split_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a sorted query from a simulated database in eight partitions and post the rows in query order."""
    query = """
        SELECT p.id, p.quantity, p.amount, p.agency_no, a.agency_no, a.agency
        FROM original_data p LEFT JOIN agencies a ON a.agency_no = p.agency_no
        ORDER BY p.amount DESC NULLS LAST, p.id"""
    source = DatabaseSource(
        spark,
        OfflineDatabase(ParquetSource(spark, data_dir)),
        "quantity",
        connections=8,
    )
    summary = deliver_raw(
        Extract.from_query(source, query, order_by=["amount desc", "id"]),
        ApiSink(EchoSender()),
    )
    schema = "id bigint, quantity int, amount double, agency_no bigint, agency string"
    return get_accepted_rows(summary.load_result.post_log, schema, "batch_index")


SPLIT_DATABASE_LOAD_SQL = f"""
SELECT id, quantity, {sql.decimal_to_double("amount")} AS amount, a.agency_no, agency, place // 10 + 1 AS batch_index,
       (place % 10 + 1)::INT AS row_index
FROM (SELECT *, row_number() OVER (ORDER BY amount DESC NULLS LAST, id) - 1 AS place FROM original_data) p
LEFT JOIN agencies a ON a.agency_no = p.agency_no
"""


def raw_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a raw load of all packages and return the saved output, with amounts as exact decimal strings."""
    query = "SELECT id, title, amount, urgent, signed_on, updated_at FROM original_data ORDER BY id"
    extract = Extract.from_query(ParquetSource(spark, data_dir), query)
    summary = deliver_raw(extract, DryRunSink(scratch_path(spark, "dry-run")))
    schema = "id bigint, title string, amount string, urgent boolean, signed_on string, updated_at string"
    return read_json_lines(spark, summary.dry_run_output_path, schema)


RAW_DRY_RUN_SQL = f"""
SELECT id, title, amount::VARCHAR AS amount, urgent, signed_on::VARCHAR AS signed_on,
       {sql.iso_time("updated_at", " ")} AS updated_at
FROM original_data
"""


def table_to_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post packages in signing date order to an API that rejects every seventh batch until its third attempt."""
    columns = ["id", "supplier_name", "amount", "updated_at"]
    extract = Extract.from_table(
        ParquetSource(spark, data_dir), PACKAGES, columns, order_by=["signed_on", "id"]
    )
    flaky_sender = EchoSender(
        refuse=lambda request: request.batch_index % 7 == 0 and request.attempt < 3
    )
    summary = deliver_raw(extract, ApiSink(flaky_sender, NO_DELAY_POLICY))
    schema = "id bigint, supplier_name string, amount double, updated_at string"
    accepted_df = get_accepted_rows(
        summary.load_result.post_log, schema, "batch_index", "attempts"
    )
    return accepted_df.select(*columns, "batch_index", "row_index", "attempts")


TABLE_TO_API_SQL = f"""
SELECT id, supplier_name, {sql.decimal_to_double("amount")} AS amount, {sql.iso_time("updated_at")} AS updated_at,
       place // 10 + 1 AS batch_index, (place % 10 + 1)::INT AS row_index, if(batch_index % 7 = 0, 3, 1) AS attempts
FROM (SELECT *, row_number() OVER (ORDER BY signed_on NULLS LAST, id) - 1 AS place FROM original_data)
"""


def table_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of events ordered by event time and return the first three rows with the total row count."""
    columns = ["source_event_id", "raw_value", "channel"]
    extract = Extract.from_table(
        ParquetSource(spark, data_dir),
        EVENTS,
        columns,
        order_by=["event_time", *columns],
    )
    summary = deliver_raw(extract, DryRunSink())
    rows = [
        (i, *row.values(), summary.total_output_rows)
        for i, row in enumerate(summary.sample_rows, start=1)
    ]
    schema = "sample_no int, source_event_id bigint, raw_value string, channel string, total_rows bigint"
    return create_small_dataframe(spark, rows, schema)


TABLE_DRY_RUN_SQL = """
SELECT (row_number() OVER (ORDER BY event_time, source_event_id, raw_value, channel))::INT AS sample_no,
       source_event_id, raw_value, channel, count(*) OVER () AS total_rows
FROM event_raw_staging QUALIFY sample_no <= 3
"""


def load_abort_on_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post package notes to an API that rejects oversized notes, and report the load's outcome and progress."""
    extract = Extract.from_table(
        ParquetSource(spark, data_dir), PACKAGES, ["id", "note"], order_by=["id"]
    )
    sink = ApiSink(EchoSender(refuse=exceeds_max_length("note", 2000)), NO_DELAY_POLICY)
    try:
        result, failed_batch, attempts = (
            deliver_raw(extract, sink).load_result,
            None,
            None,
        )
    except LoadAborted as error:
        result, failed_batch, attempts = error.result, error.batch_index, error.attempts
    loaded_batches_df = result.post_log.filter(F.col("outcome") == LOADED)
    if failed_batch:
        loaded_batches_df = loaded_batches_df.filter(
            F.col("batch_index") < failed_batch
        )
    return loaded_batches_df.agg(
        F.lit(result.total_records).cast("bigint").alias("total_records"),
        F.lit("aborted" if failed_batch else "loaded").alias("outcome"),
        F.lit(failed_batch).cast("bigint").alias("failed_batch"),
        F.lit(attempts).cast("int").alias("attempts"),
        F.zeroifnull(F.sum("n_rows")).alias("safe_records"),
        F.lit(result.loaded_records).cast("bigint").alias("loaded_records"),
    )


def append_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events to one directory in three runs: the second overwrites the first, and the third appends."""
    source = ParquetSource(spark, data_dir)
    path = scratch_path(spark, "events")
    runs = [
        ("< '2025-04-01'", False),
        ("< '2025-07-01'", False),
        (">= '2025-07-01'", True),
    ]
    for run_no, (date_filter, append) in enumerate(runs, start=1):
        query = f"""
            SELECT source_event_id, raw_value, ingested_at, {run_no} AS run_no
            FROM event_raw_staging WHERE ingested_at {date_filter}"""
        deliver_raw(Extract.from_query(source, query), JsonLinesSink(path, append))
    return read_json_lines(
        spark,
        path,
        "source_event_id bigint, raw_value string, ingested_at string, run_no int",
    )


APPEND_TO_JSON_SQL = f"""
SELECT source_event_id, raw_value, {sql.iso_time("ingested_at")} AS ingested_at,
       if(e.ingested_at < '2025-07-01', 2, 3) AS run_no
FROM event_raw_staging e
"""


def json_safe_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write package tags and delivery details as nested JSON, then read back and flatten the output."""
    sink = JsonLinesSink(scratch_path(spark, "deliveries"))
    deliver_raw(
        Extract.from_table(
            ParquetSource(spark, data_dir), PACKAGES, ["id", "tag_list", "delivery"]
        ),
        sink,
    )
    schema = "id bigint, tag_list array<string>, delivery struct<site: string, fee: double, due_dates: array<string>>"
    has_delivery = F.col("delivery").isNotNull().alias("has_delivery")
    flattened_df = sink.read(spark, schema).select(
        "id", "tag_list", has_delivery, "delivery.*"
    )
    return serialize_list_columns(flattened_df, "tag_list", "due_dates")


JSON_SAFE_NESTED_SQL = f"""
SELECT id, {sql.json_list("tag_list")} AS tag_list, delivery IS NOT NULL AS has_delivery, delivery.site AS site,
       {sql.decimal_to_double("delivery.fee")} AS fee, {sql.json_list("delivery.due_dates::VARCHAR[]")} AS due_dates
FROM original_data
"""
