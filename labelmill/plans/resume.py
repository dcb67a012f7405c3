"""Resumable and incremental jobs that avoid resending completed batches to the model or the API."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.categorizers.protocol import OK, Categorizer, get_model_name
from labelmill.errors import SettingsError, require_at_least
from labelmill.functions.times import to_utc_ntz, timestamp_literal
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.categorize import (
    BATCH_KEY,
    OUTCOME_SCHEMA,
    TABLE_POLICY,
    CategorizationResult,
    OnFailure,
    call_categorizer,
    categorize_values,
    plan_requests,
    explode_requested_values,
)
from labelmill.operators.columns import TargetColumn, validate_target_columns
from labelmill.operators.load_log import (
    LOAD_BATCH_KEY,
    build_planned_batches,
    get_undelivered_records,
)
from labelmill.operators.sending import waves
from labelmill.operators.values import VALUE_KEY, unpivot_text_values
from labelmill.sinks.api import (
    DEFAULT_LOAD_POLICY,
    build_body_columns,
    load_result,
    build_post_dispatcher,
)
from labelmill.sinks.base import LoadResult
from labelmill.sinks.senders import Sender
from labelmill.stores.mappings import MappingStore
from labelmill.stores.table import VERSION_COLUMN, IncrementalTable
from labelmill.workspace import materialize_with_count

_REQUEST_SCHEMA = "column_name string, batch_index bigint, column_hint string, raw_values array<string>"
_JOURNAL_SCHEMA = (
    "load_id bigint, batch_index int, n_rows bigint, attempts int, status_code int"
)


@dataclass(frozen=True)
class ResumableCategorization:
    """A long-running categorization that checkpoints batches and outcomes to a folder so another process can resume it.

    Batches are persisted first, so changes to the source cannot renumber them. Outcomes are checkpointed in waves of
    ``wave_size`` batch indexes; an interruption loses at most one wave of calls.
    """

    spark: SparkSession
    folder: str
    policy: BatchPolicy = TABLE_POLICY
    wave_size: int = 100_000

    def __post_init__(self):
        require_at_least(1, wave_size=self.wave_size)

    def plan(self, df: DataFrame, targets: Iterable[TargetColumn | str]) -> int:
        """Persist the batches for the target columns unless a plan already exists. Return the highest batch index."""
        if not self._requests.version():
            targets = validate_target_columns(targets)
            values_df = unpivot_text_values(
                df, [target.name for target in targets]
            ).distinct()
            self._requests.add(
                plan_requests(values_df, targets, self.policy).sortWithinPartitions(
                    "batch_index"
                )
            )
        return self._requests.read().agg(F.max("batch_index")).first()[0] or 0

    def run(self, categorizer: Categorizer, last_batch: int | None = None) -> int:
        """Send batches with no recorded success, up to index ``last_batch`` if given. Return the number sent."""
        if not self._requests.version():
            raise SettingsError(f"{self.folder} holds no planned categorization")
        pending_df = (
            self._requests.read()
            .drop(VERSION_COLUMN)
            .join(self._finished().select(*BATCH_KEY), list(BATCH_KEY), "anti")
        )
        if last_batch is not None:
            pending_df = pending_df.filter(F.col("batch_index") <= last_batch)
        n_sent = 0
        for requests_df, n_batches in waves(
            pending_df, BATCH_KEY, self.policy, self.wave_size
        ):
            self._outcomes.add(call_categorizer(requests_df, categorizer, self.policy))
            n_sent += n_batches
        return n_sent

    def waves_saved(self) -> int:
        """Return the number of waves checkpointed so far."""
        return self._outcomes.version()

    def mappings(self) -> DataFrame:
        """Return the mappings checkpointed so far, each with its batch index and ``wave`` number."""
        values_df = explode_requested_values(self._finished(), VERSION_COLUMN)
        return values_df.select(
            *VALUE_KEY, "batch_index", "labels", F.col(VERSION_COLUMN).alias("wave")
        )

    @property
    def _requests(self) -> IncrementalTable:
        return IncrementalTable(self.spark, f"{self.folder}/requests", _REQUEST_SCHEMA)

    @property
    def _outcomes(self) -> IncrementalTable:
        return IncrementalTable(self.spark, f"{self.folder}/outcomes", OUTCOME_SCHEMA)

    def _finished(self) -> DataFrame:
        return self._outcomes.read().filter(F.col("status") == OK)


def categorize_new_values(
    df: DataFrame,
    targets: Iterable[TargetColumn | str],
    store: MappingStore,
    categorizer: Categorizer,
    policy: BatchPolicy = TABLE_POLICY,
    categorized_at: datetime | None = None,
    on_failure: OnFailure = OnFailure.RECORD,
) -> CategorizationResult:
    """Categorize unmapped values and upsert them into the store. Values in failed batches are retried on the next run."""
    targets = validate_target_columns(targets)
    unmapped_df = store.unmapped(
        unpivot_text_values(df, [target.name for target in targets]).distinct()
    )
    categorization = categorize_values(
        unmapped_df, targets, categorizer, policy, on_failure
    )
    if categorization.total_batches > categorization.failed_batches:
        metadata_cols = {
            "model_name": F.lit(get_model_name(categorizer)),
            "categorized_at": to_utc_ntz(timestamp_literal(categorized_at)),
            "mapping_id": F.lit(None).cast("bigint"),
        }
        store.upsert(
            categorization.values()
            .filter(F.col("status") == OK)
            .withColumns(metadata_cols)
        )
    return categorization


def resume_loads(
    manifest_df: DataFrame,
    attempts_df: DataFrame,
    sender: Sender,
    journal_path: str,
    policy: BatchPolicy = DEFAULT_LOAD_POLICY,
) -> LoadResult:
    """Post every planned batch that was never accepted, in full and with its original batch key.

    Outcomes are appended to the journal, which is read together with the post log on the next restart. A rejected
    batch does not stop the others.
    """
    journal = IncrementalTable(manifest_df.sparkSession, journal_path, _JOURNAL_SCHEMA)
    status_cols = [*LOAD_BATCH_KEY, "status_code"]
    all_attempts_df = attempts_df.select(status_cols).unionByName(
        journal.read().select(status_cols)
    )
    pending_df, n_pending = materialize_with_count(
        get_undelivered_records(manifest_df, all_attempts_df)
    )
    batches_df = build_planned_batches(
        pending_df, policy.task_count(manifest_df.sparkSession, n_pending)
    )
    payloads_df = batches_df.select(
        *LOAD_BATCH_KEY,
        F.col("entry_id").alias("entry_ids"),
        *build_body_columns(F.col("load_id")),
    )
    result = load_result(
        *build_post_dispatcher(sender, policy).run(payloads_df, n_pending)
    )
    if n_pending:
        journal.add(result.post_log)
    return result
