"""Row jobs: read a query or table, optionally label some of its columns, and deliver every row to a sink."""

import dataclasses
import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.categorizers.protocol import Categorizer
from labelmill.errors import SettingsError, require_at_least
from labelmill.functions.json_text import KEEP_NULLS
from labelmill.functions.names import named
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.categorize import (
    CategorizationResult,
    OnFailure,
    categorize_columns,
)
from labelmill.operators.columns import (
    TargetColumn,
    require_columns,
    select_columns,
    validate_target_columns,
)
from labelmill.operators.joins import prefilter_by_keys
from labelmill.operators.mappings import label_rows, materialize_label_lookup
from labelmill.operators.ordering import (
    ROW_NO,
    Snapshot,
    limit_rows,
    get_numbered_row_count,
    sort_rows,
)
from labelmill.operators.profiling import (
    ID_COLUMN_NAMES,
    VALUE_COLUMN_NAMES,
    guess_id_column,
    guess_value_column,
)
from labelmill.operators.values import unpivot_text_values
from labelmill.plans.resume import categorize_new_values
from labelmill.sinks.api import ApiSink
from labelmill.sinks.base import LoadResult, Sink
from labelmill.sinks.files import DryRunSink, JsonLinesSink
from labelmill.sources.base import Source
from labelmill.stores.mappings import MappingStore
from labelmill.stores.run_state import RunState
from labelmill.workspace import materialize

RAW_FLOW = "raw_to_api"
CATEGORIZE_FLOW = "categorize_to_api"
TABLE_PREVIEW_ROWS = 3
#: Subfolder names within the run state folder.
CATEGORIZE_STEP = "categorize"
LOAD_STEP = "load"

_ORDER_SENSITIVE_PATTERN = re.compile(
    r"\b(order\s+by|limit|offset|fetch)\b", re.IGNORECASE
)


@dataclass(frozen=True)
class Extract:
    """A job's input rows and read options. Accepts any DataFrame, so data already loaded need not be read again."""

    rows: DataFrame
    #: Source name used in messages.
    name: str = "the source"
    sql: str | None = None
    #: Output columns, in order; None selects all columns.
    columns: Sequence[str] | None = None
    #: Maximum number of rows to keep, in source order.
    row_limit: int | None = None
    preview_limit: int = 10
    #: Record ID and value columns; also the preferred candidates when inferring a column to categorize.
    id_column: str = ID_COLUMN_NAMES[0]
    value_column: str = VALUE_COLUMN_NAMES[0]
    #: Whether reads are cheap and deterministic, so a job may read the rows twice instead of materializing them.
    repeatable: bool = False

    def __post_init__(self):
        require_at_least(1, row_limit=self.row_limit, preview_limit=self.preview_limit)
        if self.columns is not None and not self.columns:
            raise SettingsError("name at least one column to deliver")

    @classmethod
    def from_query(
        cls, source: Source, sql: str, order_by: Sequence[str] = (), **options
    ) -> Self:
        """Create an extract from a SQL query. If given, ``order_by`` is applied in Spark, as in ``from_table``.

        Partitioned reads do not preserve query order, so they require ``order_by`` for any ordered or limited query.
        """
        if not (source.keeps_order or order_by) and (
            options.get("row_limit") or _ORDER_SENSITIVE_PATTERN.search(sql)
        ):
            raise SettingsError(
                "an ordered or limited query that is read in parts needs its order in order_by too"
            )
        name = "the source query"
        return cls(
            _apply_order_by(source.query(sql), order_by, name), name, sql, **options
        )

    @classmethod
    def from_table(
        cls,
        source: Source,
        table: str,
        columns: Sequence[str] | None = None,
        order_by: Sequence[str] = (),
        **options,
    ) -> Self:
        """Create an extract from a table, sorted by ``order_by`` with nulls last.

        Sort columns need not be output columns. Use 'NAME desc' to sort descending.
        """
        df, name = source.table(table), f"table {table}"
        require_columns(
            df,
            [
                *(columns or ()),
                *(column for column, _ in _parse_sort_keys(df, order_by)),
            ],
            name,
        )
        options.setdefault("preview_limit", TABLE_PREVIEW_ROWS)
        return cls(
            _apply_order_by(df, order_by, name), name, columns=columns, **options
        )

    @property
    def can_read_twice(self) -> bool:
        """Whether a second read returns the same rows. A limit is nondeterministic on ties or an unordered source."""
        return self.repeatable and self.row_limit is None

    def limited(self) -> DataFrame:
        """Select all columns and apply the row limit."""
        return limit_rows(select_columns(self.rows), self.row_limit)

    def chosen(self, targets: Sequence[str] = ()) -> DataFrame:
        """Select the output columns, followed by any ``targets`` not already included, and apply the row limit."""
        columns = [*(self.columns or self.rows.columns), *targets]
        return limit_rows(select_columns(self.rows, columns, self.name), self.row_limit)

    def guess_target(self) -> TargetColumn:
        """Infer the best column to categorize."""
        df = self.limited()
        candidate = guess_value_column(
            df, guess_id_column(df, self.id_column).column, self.value_column
        )
        if candidate.column is None:
            raise SettingsError(
                f"{self.name} has no text column to categorize among {', '.join(df.columns)}"
            )
        return TargetColumn(candidate.column)


@dataclass(frozen=True, kw_only=True)
class RunSummary:
    """Summary of a row job run. ``sample_rows`` holds the first rows as delivered."""

    flow: str = RAW_FLOW
    dry_run: bool
    source_query: str | None
    applied_categorization: bool = False
    categorized_columns: tuple[str, ...] = ()
    model_batches: int = 0
    source_row_limit: int | None
    preview_row_limit: int
    total_input_rows: int
    total_output_rows: int
    sample_rows: list[dict]
    #: None in a dry run, which sets ``dry_run_output_path`` instead.
    load_result: LoadResult | None
    dry_run_output_path: str | None

    def to_dict(self) -> dict:
        """Return the summary as a JSON-serializable dict."""
        return vars(self) | {
            "load_result": self.load_result and self.load_result.to_dict()
        }


def deliver_raw(
    extract: Extract, sink: Sink, state: RunState | None = None
) -> RunSummary:
    """Deliver the rows unchanged. With ``state``, a rerun resumes an aborted load."""
    df = extract.chosen()
    sink.check(df)
    df, preview_df = _materialize_rows(extract, df, sink, state)
    return _deliver(extract, make_resumable(sink, state), df, preview_df)


def deliver_categorized(
    extract: Extract,
    sink: Sink,
    categorizer: Categorizer,
    targets: Iterable[TargetColumn | str] | None = None,
    policy: BatchPolicy = BatchPolicy(),
    store: MappingStore | None = None,
    state: RunState | None = None,
) -> RunSummary:
    """Deliver the rows with ``<column>_categorized`` added for each target. Infer a target if ``targets`` is None.

    Columns and types are validated before the first model call. If a batch exhausts its retries, the job raises
    ``CategorizationAborted`` before writing to the sink. With ``store``, only unmapped values are sent, and their
    labels are persisted even if the job aborts, so the next run resends only the failed batches. With ``state``, a
    rerun resumes from the original input snapshot without repeating successful calls or accepted posts.
    """
    targets = (
        [extract.guess_target()]
        if targets is None
        else validate_target_columns(targets)
    )
    target_names = [target.name for target in targets]
    df = extract.chosen(target_names)
    sink.check(df)
    df, preview_df = _materialize_rows(extract, df, sink, state)

    if store is None:
        categorize_state = state and state.step(CATEGORIZE_STEP)
        categorization = categorize_columns(
            df, targets, categorizer, policy, OnFailure.ABORT, state=categorize_state
        )
        mappings_df = categorization.mappings()
    else:
        categorization = categorize_new_values(df, targets, store, categorizer, policy)
        categorization.require_success()
        mappings_df = store.read()

    label_lookup = materialize_label_lookup(mappings_df, target_names)
    if not label_lookup.fits_broadcast:
        preview_df = materialize(preview_df)
    preview_df = label_rows(
        preview_df,
        prefilter_by_keys(label_lookup, unpivot_text_values(preview_df, target_names)),
        target_names,
    )
    return dataclasses.replace(
        _deliver(
            extract,
            make_resumable(sink, state),
            label_rows(df, label_lookup, target_names),
            preview_df,
        ),
        flow=CATEGORIZE_FLOW,
        applied_categorization=True,
        categorized_columns=tuple(target_names),
        model_batches=categorization.total_batches,
    )


def categorize_only(
    extract: Extract,
    targets: Iterable[TargetColumn | str],
    categorizer: Categorizer,
    policy: BatchPolicy = BatchPolicy(),
    any_type: bool = False,
    on_failure: OnFailure = OnFailure.RECORD,
    output_path: str | None = None,
    state: RunState | None = None,
) -> CategorizationResult:
    """Build mappings for the target columns without delivering rows. By default, failed batches are recorded, not fatal.

    With ``output_path``, the mappings, batches, errors and report are written as JSON Lines to subfolders of those
    names. With ``state``, a rerun sends only the failed batches.
    """
    targets = validate_target_columns(targets)
    require_columns(extract.rows, [target.name for target in targets], extract.name)
    tables = ("mappings", "batches", "errors", "report") if output_path else ()
    sinks = {table: JsonLinesSink(f"{output_path}/{table}") for table in tables}
    for sink in sinks.values():
        sink.check_folder(extract.rows.sparkSession)
    df = extract.limited()
    categorize_state = state and state.step(CATEGORIZE_STEP)
    result = categorize_columns(
        df,
        targets,
        categorizer,
        policy,
        on_failure,
        any_type,
        extract.name,
        categorize_state,
    )
    for table, sink in sinks.items():
        sink.load(getattr(result, table)())
    return result


def make_resumable(sink: Sink, state: RunState | None) -> Sink:
    """Attach the run state to an API sink to track its posts. File sinks write atomically and are returned unchanged."""
    return (
        dataclasses.replace(sink, state=state.step(LOAD_STEP))
        if state and isinstance(sink, ApiSink)
        else sink
    )


def _parse_sort_keys(df: DataFrame, order_by: Sequence[str]) -> list[tuple[str, bool]]:
    """Parse ``order_by`` into ``(column, descending)`` pairs."""
    sort_keys = []
    for item in order_by:
        column, _, direction = item.rpartition(" ")
        has_direction = item not in df.columns and direction.lower() in ("asc", "desc")
        sort_keys.append(
            (column.strip(), direction.lower() == "desc")
            if has_direction
            else (item, False)
        )
    return sort_keys


def _apply_order_by(
    df: DataFrame, order_by: Sequence[str], source_name: str
) -> DataFrame:
    sort_keys = _parse_sort_keys(df, order_by)
    require_columns(df, [column for column, _ in sort_keys], source_name)
    sort_cols = [
        named(column).desc_nulls_last() if descending else column
        for column, descending in sort_keys
    ]
    return sort_rows(select_columns(df), *sort_cols) if sort_cols else df


def _materialize_rows(
    extract: Extract, df: DataFrame, sink: Sink, state: RunState | None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows, snapshotted if needed for repeatable reads, and a preview of the first rows with ``ROW_NO``."""
    if extract.can_read_twice and not (sink.keeps_order or state):
        return df, df.limit(extract.preview_limit).withColumn(
            ROW_NO, F.monotonically_increasing_id()
        )
    snapshot = (
        Snapshot(df, save=lambda indexed_df: state.keep("rows", lambda: indexed_df))
        if state
        else Snapshot(df)
    )
    if snapshot.rows().columns != [*df.columns, ROW_NO]:
        raise SettingsError(
            f"{state.folder} holds the state of another job, whose rows have other columns"
        )
    return snapshot.rows(), snapshot.head(extract.preview_limit)


def _deliver(
    extract: Extract, sink: Sink, df: DataFrame, head: DataFrame
) -> RunSummary:
    """Load ``df`` into the sink and summarize the run. ``head`` holds the first rows of ``df`` for the preview."""
    preview_df = head.orderBy(ROW_NO).limit(extract.preview_limit)
    sample = (
        sink.encode(preview_df).select(F.to_json(F.struct("*"), KEEP_NULLS)).collect()
    )
    result = sink.load(df)
    dry_run = isinstance(sink, DryRunSink)
    return RunSummary(
        dry_run=dry_run,
        source_query=extract.sql,
        source_row_limit=extract.row_limit,
        preview_row_limit=extract.preview_limit,
        total_input_rows=(
            get_numbered_row_count(df) if ROW_NO in df.columns else result.total_records
        ),
        total_output_rows=result.total_records,
        sample_rows=[json.loads(line) for (line,) in sample],
        load_result=None if dry_run else result,
        dry_run_output_path=result.path if dry_run else None,
    )
