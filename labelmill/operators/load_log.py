"""Outcomes of API loads, derived from the manifest of planned records and the log of POST attempts.

The log may contain duplicate rows and attempts for batches that are not in the manifest. Both tables are aggregated
to one row per batch before they are joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.text import has_text, strip
from labelmill.operators.batching import collect_batches
from labelmill.operators.joins import lookup_join
from labelmill.operators.ordering import get_top_n_per_key
from labelmill.workspace import materialize

LOAD_BATCH_KEY = ("load_id", "batch_index")
#: The number of attempts after which a logged load stopped retrying a batch.
MAX_LOAD_ATTEMPTS = 4


def is_accepted() -> Column:
    """Return whether ``status_code`` is 2xx; false if it is null."""
    return F.coalesce(F.col("status_code").between(200, 299), F.lit(False))


def build_planned_batches(
    manifest_df: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Return one row per batch, with its ``entry_id`` values and its records as ``rows``, both in send order."""
    record = F.struct(
        F.col("source_event_id").cast("string").alias("source_event_id"), "raw_value"
    )
    entries_df = manifest_df.select(*LOAD_BATCH_KEY, "entry_id", record.alias("rows"))
    return collect_batches(entries_df, LOAD_BATCH_KEY, "entry_id", num_tasks)


def get_batch_outcomes(
    manifest_df: DataFrame,
    attempts_df: DataFrame,
    max_attempts: int = MAX_LOAD_ATTEMPTS,
) -> DataFrame:
    """Return each planned batch's size, POST counts, last response and outcome (loaded, failed or pending)."""
    post_stats_df = _aggregate_by_batch(
        _deduplicate_posts(attempts_df),
        F.count("*").alias("posts"),
        F.count_if(is_accepted()).alias("accepted_posts"),
        _final_outcome(max_attempts),
        _last_post(),
    )
    return _join_planned_sizes(manifest_df, post_stats_df).select(
        *LOAD_BATCH_KEY,
        "n_rows",
        F.zeroifnull("posts").alias("posts"),
        F.zeroifnull("accepted_posts").alias("accepted_posts"),
        "outcome",
        F.col("last_post.status_code").alias("last_status_code"),
        F.col("last_post.reason").alias("last_reason"),
    )


def summarize_loads(
    manifest_df: DataFrame,
    attempts_df: DataFrame,
    preview_limit: int = 5,
    max_attempts: int = MAX_LOAD_ATTEMPTS,
) -> DataFrame:
    """Return each load's record counts by outcome and a comma-separated list of its lowest failed batch indexes."""
    is_failed = F.col("outcome") == "failed"
    # Only failed batches need batch-level detail. The aggregate is small, and materializing it avoids a second scan.
    outcome_counts_df = materialize(
        _join_planned_sizes(
            manifest_df, _aggregate_by_batch(attempts_df, _final_outcome(max_attempts))
        )
        .groupBy(
            "load_id",
            "outcome",
            F.when(is_failed, F.col("batch_index")).alias("batch_index"),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    totals_df = outcome_counts_df.groupBy("load_id").agg(
        F.sum("n_rows").alias("total_records"),
        *(
            F.sum(
                F.when(F.col("outcome") == outcome, F.col("n_rows")).otherwise(0)
            ).alias(f"{outcome}_records")
            for outcome in ("loaded", "failed", "pending")
        ),
        F.count_if(is_failed).alias("failed_batches"),
    )
    first_failures_df = get_top_n_per_key(
        outcome_counts_df.filter(is_failed),
        ["load_id"],
        [F.col("batch_index")],
        preview_limit,
        "failure_no",
    )
    previews_df = first_failures_df.groupBy("load_id").agg(
        F.sort_array(F.collect_list("batch_index")).alias("failure_preview")
    )
    return totals_df.join(previews_df, "load_id", "left").withColumn(
        "failure_preview",
        F.concat_ws(",", F.col("failure_preview").cast("array<string>")),
    )


def get_dead_letter_records(
    manifest_df: DataFrame,
    attempts_df: DataFrame,
    max_attempts: int = MAX_LOAD_ATTEMPTS,
) -> DataFrame:
    """Return the manifest rows of permanently failed batches, with the last POST's status code and reason."""
    failed_df = _aggregate_by_batch(
        attempts_df, _final_outcome(max_attempts), _last_post()
    ).filter(F.col("outcome") == "failed")
    errors_df = failed_df.select(
        *LOAD_BATCH_KEY, "last_post.status_code", "last_post.reason"
    )
    return lookup_join(manifest_df, errors_df, LOAD_BATCH_KEY, "inner").select(
        "entry_id",
        *LOAD_BATCH_KEY,
        F.col("source_event_id").cast("string"),
        "raw_value",
        "status_code",
        "reason",
    )


def get_undelivered_records(
    manifest_df: DataFrame, attempts_df: DataFrame
) -> DataFrame:
    """Return the manifest rows of batches with no accepted POST, whether they failed or were never sent."""
    accepted_df = attempts_df.filter(is_accepted()).select(*LOAD_BATCH_KEY).distinct()
    return lookup_join(manifest_df, accepted_df, LOAD_BATCH_KEY, "anti")


def reconcile_deliveries(
    events_df: DataFrame, manifest_df: DataFrame, attempts_df: DataFrame
) -> DataFrame:
    """Count source records and accepted deliveries per event, and assign the first ``finding`` that applies.

    The findings are 'orphan' (no source record), 'missing' (no delivery), 'changed' (a delivered value matches none
    of the event's source values), 'repeated' (multiple deliveries) and otherwise 'ok'. Both sides are unioned and
    aggregated together, which avoids a many-to-many join for events with many rows on both sides.
    """
    accepted_df = _aggregate_by_batch(
        attempts_df.filter(is_accepted()),
        F.count_distinct("post_id").alias("deliveries"),
    )
    stripped_value = strip("raw_value").alias("raw_value")
    delivered_df = lookup_join(
        manifest_df, accepted_df, LOAD_BATCH_KEY, "inner"
    ).select("source_event_id", stripped_value, "deliveries")
    source_df = events_df.filter(
        F.col("source_event_id").isNotNull() & has_text("raw_value")
    )
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("source_rows", "deliveries")
    ]
    event_counts_df = (
        source_df.select(
            "source_event_id", stripped_value, F.lit(1).alias("source_rows")
        )
        .unionByName(delivered_df, allowMissingColumns=True)
        .groupBy("source_event_id", "raw_value")
        .agg(*sum_exprs)
        .withColumn("is_foreign", F.col("source_rows") == 0)
        .groupBy("source_event_id")
        .agg(*sum_exprs, F.bool_or("is_foreign").alias("has_foreign_value"))
    )
    finding = (
        F.when(F.col("source_rows") == 0, "orphan")
        .when(F.col("deliveries") == 0, "missing")
        .when(F.col("has_foreign_value"), "changed")
        .when(F.col("deliveries") > 1, "repeated")
        .otherwise("ok")
    )
    return event_counts_df.select(
        "source_event_id", "source_rows", "deliveries", finding.alias("finding")
    )


def _deduplicate_posts(attempts_df: DataFrame) -> DataFrame:
    return attempts_df.select(
        "post_id", *LOAD_BATCH_KEY, "attempt", "status_code", "reason", "sent_at"
    ).distinct()


def _aggregate_by_batch(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.groupBy(*LOAD_BATCH_KEY).agg(*aggregates)


def _join_planned_sizes(manifest_df: DataFrame, post_stats_df: DataFrame) -> DataFrame:
    batch_sizes_df = _aggregate_by_batch(manifest_df, F.count("*").alias("n_rows"))
    return batch_sizes_df.join(post_stats_df, list(LOAD_BATCH_KEY), "left").fillna(
        "pending", "outcome"
    )


def _final_outcome(max_attempts: int) -> Column:
    """Aggregate a batch's POST attempts to 'loaded', 'failed', or null while retries remain."""
    return (
        F.when(F.bool_or(is_accepted()), "loaded")
        .when(F.max("attempt") >= max_attempts, "failed")
        .alias("outcome")
    )


def _last_post() -> Column:
    return F.max(F.struct("sent_at", "post_id", "status_code", "reason")).alias(
        "last_post"
    )
