"""Entry point for all batch flows: build the source, categorizer and sink from the settings and run the job."""

import dataclasses
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from labelmill.categorizers.chat import ChatCategorizer
from labelmill.categorizers.protocol import Categorizer
from labelmill.categorizers.rules import RuleCategorizer
from labelmill.endpoint import HttpEndpoint
from labelmill.errors import SettingsError, require_non_blank
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.columns import (
    TargetColumn,
    parse_target_columns,
    validate_target_columns,
)
from labelmill.plans.delivery import (
    CATEGORIZE_FLOW,
    Extract,
    categorize_only,
    deliver_categorized,
    deliver_raw,
)
from labelmill.plans.records import run_record_etl
from labelmill.plans.settings import Settings
from labelmill.sinks.api import ApiSink
from labelmill.sinks.base import Sink
from labelmill.sinks.files import CsvSink, DryRunSink, JsonLinesSink
from labelmill.sinks.senders import HttpSender, Sender
from labelmill.sources.base import Source
from labelmill.sources.database import DatabaseSource
from labelmill.sources.tables import CatalogSource, ParquetSource
from labelmill.stores.mappings import MappingStore
from labelmill.stores.run_state import RunState
from labelmill.workspace import shared_folder


def run_job(
    spark: SparkSession,
    settings: Settings,
    categorizer: Categorizer | None = None,
    sender: Sender | None = None,
) -> dict:
    """Run the configured job and return its summary as a dict.

    If given, ``categorizer`` and ``sender`` override the ones configured in ``settings``.
    """
    state = RunState(spark, settings.state_path) if settings.state_path else None
    if settings.flow == "categorize_only":
        return _write_mappings(
            spark, settings, categorizer or build_categorizer(settings), state
        )

    sink = build_sink(spark, settings, sender)
    if settings.flow == "record_etl":
        categorizer = categorizer or build_categorizer(settings)
        record_summary = run_record_etl(
            build_extract(spark, settings),
            sink,
            categorizer,
            _build_model_policy(settings),
            state=state,
        )
        return {
            "flow": settings.flow,
            "dry_run": settings.dry_run,
        } | record_summary.to_dict()

    if settings.flow == CATEGORIZE_FLOW and settings.do_categorize:
        categorizer = categorizer or build_categorizer(settings)
        targets = _build_targets(settings)
        store = (
            MappingStore(spark, settings.mapping_store_path)
            if settings.mapping_store_path
            else None
        )
        summary = deliver_categorized(
            build_extract(spark, settings),
            sink,
            categorizer,
            targets,
            _build_model_policy(settings),
            store,
            state,
        )
    else:
        summary = deliver_raw(build_extract(spark, settings), sink, state)
    return dataclasses.replace(summary, flow=settings.flow).to_dict()


def build_source(spark: SparkSession, settings: Settings) -> Source:
    """Build the configured source. Precedence is Parquet folder, then database, then the session catalog."""
    if settings.source_path:
        return ParquetSource(spark, settings.source_path)
    if settings.db_url:
        return DatabaseSource.postgres(
            spark, settings.db_url, settings.db_split_column, settings.db_connections
        )
    return CatalogSource(spark)


def build_extract(spark: SparkSession, settings: Settings) -> Extract:
    """Build an extract from ``table_name`` if set, otherwise from ``source_query``."""
    source = build_source(spark, settings)
    options = {
        "columns": settings.raw_columns or None,
        "row_limit": settings.source_row_limit,
        "preview_limit": settings.preview_row_limit,
        "id_column": settings.raw_id_column,
        "value_column": settings.raw_value_column,
        "repeatable": settings.source_repeatable,
    }
    if settings.table_name:
        return Extract.from_table(
            source, settings.table_name, order_by=settings.order_by, **options
        )
    if not settings.source_query:
        raise SettingsError("missing setting: source_query or table_name")
    return Extract.from_query(
        source, settings.source_query, settings.order_by, **options
    )


def build_categorizer(settings: Settings) -> Categorizer:
    """Build the rule-based categorizer, or a chat categorizer from the connection settings."""
    if settings.categorizer == "rules":
        return RuleCategorizer()
    return ChatCategorizer.connect(
        settings.llm_base_url, settings.llm_api_key, settings.llm_model
    )


def build_sink(
    spark: SparkSession, settings: Settings, sender: Sender | None = None
) -> Sink:
    """Build the sink for the target type. A dry run still validates the target settings but uses a ``DryRunSink``."""
    if settings.target_type == "api":
        policy = BatchPolicy(
            batch_size=settings.load_batch_size or settings.batch_process,
            max_attempts=settings.load_max_retries + 1,
            pause_seconds=settings.load_retry_delay_seconds,
            max_tasks=settings.max_parallel_calls,
            max_wait_seconds=settings.rate_limit_wait_seconds,
        )
        sink = ApiSink(
            sender or _build_http_sender(settings),
            policy,
            settings.dead_letter_path,
            settings.load_key,
        )
    else:
        sink_cls = CsvSink if settings.target_type == "csv" else JsonLinesSink
        sink = sink_cls(settings.target_output_path, settings.target_append)
    return (
        DryRunSink(_resolve_dry_run_path(spark, settings)) if settings.dry_run else sink
    )


def _write_mappings(
    spark: SparkSession,
    settings: Settings,
    categorizer: Categorizer,
    state: RunState | None,
) -> dict:
    output_path = (
        _resolve_dry_run_path(spark, settings)
        if settings.dry_run
        else settings.target_output_path
    )
    require_non_blank(target_output_path=output_path)
    targets = validate_target_columns(_build_targets(settings) or ())
    extract = build_extract(spark, settings)
    any_type = settings.table_name is not None
    policy = _build_model_policy(settings)
    result = categorize_only(
        extract,
        targets,
        categorizer,
        policy,
        any_type,
        output_path=output_path,
        state=state,
    )
    report = [row.asDict() for row in result.report().orderBy("column_name").collect()]
    return {
        "flow": settings.flow,
        "dry_run": settings.dry_run,
        "output_path": output_path,
        "columns": report,
    }


def _build_targets(settings: Settings) -> list[TargetColumn] | None:
    if settings.target_columns_json:
        return parse_target_columns(settings.target_columns_json)
    return (
        validate_target_columns(settings.categorize_columns)
        if settings.categorize_columns
        else None
    )


def _build_model_policy(settings: Settings) -> BatchPolicy:
    return BatchPolicy(
        batch_size=settings.batch_process,
        max_attempts=settings.categorize_max_retries + 1,
        pause_seconds=settings.categorize_retry_delay_seconds,
        max_tasks=settings.max_parallel_calls,
        max_wait_seconds=settings.rate_limit_wait_seconds,
    )


def _build_http_sender(settings: Settings) -> Sender:
    require_non_blank(target_api_base_url=settings.target_api_base_url)
    url_parts = settings.target_api_base_url, settings.insert_path()
    return HttpSender(
        HttpEndpoint(
            *url_parts,
            settings.target_access_token,
            settings.target_api_timeout_seconds,
        )
    )


def _resolve_dry_run_path(spark: SparkSession, settings: Settings) -> str:
    folder_name = f"dry_run_{settings.flow}_{datetime.now(UTC):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
    return settings.dry_run_output_path or f"{shared_folder(spark)}/{folder_name}"
