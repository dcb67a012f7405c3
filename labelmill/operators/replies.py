"""Audit the log of raw model replies and recover mappings from it without calling the model again.

The log may contain duplicate calls. Replies are parsed before deduplication so that the shuffle moves the small
parsed results rather than the full reply text.
"""

import functools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from labelmill.categorizers.protocol import OK, read_reply
from labelmill.functions.labels import MAX_LABEL_WORDS
from labelmill.functions.text import strip, words
from labelmill.operators.frames import repartition_if_small
from labelmill.operators.ordering import get_latest_per_key

RUN_COLUMN_KEY = ("run_id", "column_name")

_REPLY_FIELDS = {
    "verdict": pa.string(),
    "column_description": pa.string(),
    "mappings": pa.list_(
        pa.struct({"raw_value": pa.string(), "labels": pa.list_(pa.string())})
    ),
}


def parse_replies(
    calls: DataFrame, keep: Sequence[str], fields: Sequence[str] = ("verdict",)
) -> DataFrame:
    """Parse each call's reply with ``read_reply`` and return the ``keep`` columns plus the requested ``fields``.

    This is the only step that runs in Python. Spark's JSON functions accept trailing text, and either coerce numbers
    to strings or reject duplicate keys, so they cannot reproduce the verdicts of a live run.
    """
    parsed_schema = pa.schema({name: _REPLY_FIELDS[name] for name in fields})
    parse_fn = functools.partial(_parse_partition, keep=list(keep), added=parsed_schema)
    schema = StructType(
        [*(calls.schema[name] for name in keep), *from_arrow_schema(parsed_schema)]
    )
    return repartition_if_small(
        calls.select(*dict.fromkeys([*keep, "reply", "raw_values"]))
    ).mapInArrow(parse_fn, schema)


def validate_replies(calls: DataFrame, *columns: str) -> DataFrame:
    """Return one row per call with its ``verdict`` ('ok' or the first validation error) and any extra ``columns``."""
    return parse_replies(calls, ["call_id", *columns]).distinct()


def find_long_labels(calls: DataFrame) -> DataFrame:
    """Return every label longer than five words and its position in the reply, even if the reply has other errors."""
    return (
        parse_replies(calls, ["call_id"], ["mappings"])
        .select("call_id", F.posexplode("mappings.labels").alias("mapping", "labels"))
        .select(
            "call_id",
            (F.col("mapping") + 1).alias("mapping_no"),
            F.posexplode("labels").alias("place", "label"),
        )
        .select(
            "call_id", "mapping_no", (F.col("place") + 1).alias("label_no"), "label"
        )
        .withColumn("n_words", F.array_size(words("label")))
        .where(F.col("n_words") > MAX_LABEL_WORDS)
        .distinct()
    )


def find_value_mismatches(calls: DataFrame) -> DataFrame:
    """Return the values each reply omitted ('missing'), duplicated ('repeated') or added unrequested ('extra')."""
    value_lists = (
        parse_replies(calls, ["call_id", "raw_values"], ["mappings"])
        .where(F.col("mappings").isNotNull())
        .select(
            "call_id",
            F.transform("raw_values", strip).alias("asked"),
            F.col("mappings.raw_value").alias("given"),
        )
    )
    value = F.col("raw_value")
    count = F.array_size("given") - F.array_size(F.array_remove("given", value))
    mismatch = F.when(F.array_position("asked", value) == 0, "extra").when(
        count == 0, "missing"
    )
    # Most replies have no duplicates, in which case only the symmetric difference of the two lists needs checking.
    has_duplicates = F.array_size(F.array_distinct("given")) < F.array_size("given")
    candidates = F.when(has_duplicates, F.col("given")).otherwise(
        F.array_except("given", "asked")
    )
    return (
        value_lists.withColumn(
            "raw_value",
            F.explode(F.array_union(F.array_except("asked", "given"), candidates)),
        )
        .select(
            "call_id",
            value,
            count.alias("times_returned"),
            mismatch.when(count > 1, "repeated").alias("mismatch"),
        )
        .where((value != "") & F.col("mismatch").isNotNull())
        .distinct()
    )


def summarize_batches(calls: DataFrame) -> DataFrame:
    """Return each batch's size, its call, correction and attempt counts, and its status: 'ok' if any reply is valid."""
    keys = (*RUN_COLUMN_KEY, "batch_index")
    calls_with_size = calls.withColumn("n_values", F.array_size("raw_values"))
    return (
        validate_replies(calls_with_size, *keys, "n_values", "attempt", "correction")
        .groupBy(*keys)
        .agg(
            F.max("n_values").alias("n_values"),
            F.count("*").alias("calls"),
            F.count_if("correction").alias("corrections"),
            F.max("attempt").alias("attempts"),
            F.when(F.bool_or(_is_valid()), "ok").otherwise("error").alias("status"),
        )
    )


def summarize_model_quality(calls: DataFrame) -> DataFrame:
    """Return one row per model with its counts of valid, retry and correction calls."""
    counts = (
        validate_replies(calls, "model_name", "attempt", "correction")
        .groupBy("model_name")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(_is_valid()).alias("valid_calls"),
            F.count_if(F.col("attempt") > 1).alias("retry_calls"),
            F.count_if("correction").alias("correction_calls"),
            F.count_if(F.col("correction") & _is_valid()).alias("valid_corrections"),
        )
    )
    return counts.withColumn("valid_share", F.col("valid_calls") / F.col("calls"))


def recover_mappings(calls: DataFrame) -> DataFrame:
    """Rebuild each run's mappings from its valid replies, keeping the latest per value by batch, then by call."""
    order_by = ("batch_index", "call_id")
    valid_replies = parse_replies(
        calls, [*RUN_COLUMN_KEY, *order_by], ["verdict", "mappings"]
    ).where(_is_valid())
    mappings = valid_replies.select(*RUN_COLUMN_KEY, *order_by, F.inline("mappings"))
    return get_latest_per_key(mappings, [*RUN_COLUMN_KEY, "raw_value"], order_by)


def summarize_columns(calls: DataFrame) -> DataFrame:
    """Summarize each run and column: requested and mapped values, successful and failed batches, first description.

    Each call is exploded into one row for its batch and one for each of its values, so replies are parsed only once
    and both kinds of distinct count share a single shuffle.
    """

    def build_entry(
        batch_index: Column, raw_value: Column, is_requested: bool, is_answered: Column
    ) -> Column:
        fields = {
            "batch": batch_index,
            "raw_value": raw_value,
            "asked": F.lit(is_requested),
            "answered": is_answered,
        }
        return F.struct([column.alias(name) for name, column in fields.items()])

    null = F.lit(None)
    mapped_values = F.when(_is_valid(), F.col("mappings.raw_value")).otherwise(
        F.array()
    )
    entries = F.concat(
        F.array(build_entry(F.col("batch_index"), null, False, _is_valid())),
        F.transform(
            F.array_compact("raw_values"),
            lambda value: build_entry(null, strip(value), True, F.lit(False)),
        ),
        F.transform(
            mapped_values, lambda value: build_entry(null, value, False, F.lit(True))
        ),
    )
    is_batch = F.col("batch").isNotNull()
    description = F.when(
        is_batch & F.col("answered"), F.struct("batch", "call_id", "column_description")
    )
    return (
        parse_replies(
            calls,
            [*RUN_COLUMN_KEY, "batch_index", "call_id", "raw_values"],
            list(_REPLY_FIELDS),
        )
        .select(*RUN_COLUMN_KEY, "call_id", "column_description", F.inline(entries))
        .select(
            *RUN_COLUMN_KEY,
            "batch",
            "raw_value",
            "asked",
            "answered",
            description.alias("first")
        )
        .groupBy(*RUN_COLUMN_KEY, "batch", "raw_value")
        .agg(
            F.bool_or("asked").alias("asked"),
            F.bool_or("answered").alias("answered"),
            F.min("first").alias("first"),
        )
        .groupBy(*RUN_COLUMN_KEY)
        .agg(
            F.count_if("asked").alias("total_values"),
            F.count_if(~is_batch & F.col("answered")).alias("mapped_values"),
            F.count_if(is_batch & F.col("answered")).alias("ok_batches"),
            F.count_if(is_batch & ~F.col("answered")).alias("error_batches"),
            F.min("first").column_description.alias("column_description"),
        )
    )


def _is_valid() -> Column:
    return F.col("verdict") == OK


def _parse_partition(
    chunks: Iterator[pa.RecordBatch], keep: list[str], added: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        replies = map(
            read_reply, chunk["reply"].to_pylist(), chunk["raw_values"].to_pylist()
        )
        parsed = pa.RecordBatch.from_pylist(
            [{name: getattr(r, name) for name in added.names} for r in replies], added
        )
        yield pa.RecordBatch.from_arrays(
            chunk.select(keep).columns + parsed.columns, keep + added.names
        )
