"""Tests for sending distinct values to a categorizer and joining the labels back to the source rows."""

import sys

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labelmill.categorizers.protocol import format_reply
from labelmill.categorizers.rules import RuleCategorizer
from labelmill.errors import CategorizationAborted, MissingColumnsError
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.categorize import OnFailure, categorize_columns
from labelmill.operators.columns import TargetColumn
from labelmill.operators.mappings import label_rows
from labelmill.rehearsal import LengthLimitedCategorizer, LongLabelCategorizer
from tests.helpers import assert_same_rows, physical_plan, texts, collect_tuples

TWO_PER_BATCH_POLICY = BatchPolicy(batch_size=2)


def test_sends_each_distinct_value_once_across_multiple_actions(spark, calls):
    df = spark.createDataFrame(
        [("c", "a", 1), (" a", None, 2), ("b\xa0", " ", 3), ("a", "a", 4)],
        ["x", "y", "n"],
    )
    result = categorize_columns(
        df,
        [TargetColumn("x", "petunjuk"), "y", "n"],
        calls.categorizer(),
        TWO_PER_BATCH_POLICY,
    )

    assert (
        result.mappings().count() == result.values().count() == result.total_values == 4
    )
    assert sorted(collect_tuples(result.report())) == [
        ("n", None, None, 0, 0, 0, 0),
        ("x", "petunjuk", "petunjuk", 3, 3, 2, 0),
        ("y", None, "Values of y", 1, 1, 1, 0),
    ]
    assert sorted(tuple(call.values()) for call in calls.all()) == [
        ("x", "petunjuk", ["a", "b"], False),
        ("x", "petunjuk", ["c"], False),
        ("y", None, ["a"], False),
    ]


def test_task_does_not_buffer_all_values_and_labels_in_memory(spark):
    def report_allocated_blocks(request):
        # Arrow imports pandas lazily on its first conversion, so trigger that before the first measurement.
        pa.array([""])
        return format_reply(
            str(sys.getallocatedblocks()),
            ((value, [value]) for value in request.raw_values),
        )

    n_values = 100_000
    df = spark.range(n_values).select(
        F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    result = categorize_columns(
        df, ["text"], report_allocated_blocks, BatchPolicy(batch_size=100, max_tasks=1)
    )
    allocated_blocks = [
        int(count)
        for (count,) in collect_tuples(result.outcomes.select("column_description"))
    ]

    assert result.mappings().where("labels = array(raw_value)").count() == n_values
    assert max(allocated_blocks) - min(allocated_blocks) < n_values


def test_missing_target_column_raises_before_calling_categorizer(spark, calls):
    with pytest.raises(MissingColumnsError, match="table t has no column note"):
        categorize_columns(
            texts(spark, "a"),
            ["text", "note"],
            calls.categorizer(),
            source_name="table t",
        )
    assert not calls.all()


def test_retries_transient_failure(spark, calls):
    def fail_twice(request):
        if len(calls.all()) <= 2:
            raise TimeoutError("no answer")
        return RuleCategorizer()(request)

    result = categorize_columns(
        texts(spark, "a"), ["text"], calls.categorizer(fail_twice)
    )
    assert collect_tuples(result.batches()) == [("text", 1, 1, "ok", 3, 3, None)]


def test_only_long_label_error_triggers_correction_call(spark, calls):
    def fake_categorizer(request):
        return (
            "not json"
            if request.raw_values == ["broken"]
            else LongLabelCategorizer(max_length=15)(request)
        )

    df = texts(spark, "a b c d e f", "broken", "never short enough for a label")
    result = categorize_columns(
        df,
        ["text"],
        calls.categorizer(fake_categorizer),
        BatchPolicy(batch_size=1, max_attempts=2),
    )

    assert sorted(
        collect_tuples(
            result.batches().select("batch_index", "status", "attempts", "calls")
        )
    ) == [
        (1, "ok", 1, 2),
        (2, "error", 2, 2),
        (3, "error", 2, 4),
    ]
    assert (len(calls.all()), sum(call["correction"] for call in calls.all())) == (8, 3)
    errors = sorted(result.errors().collect())
    assert [error.error_type for error in errors] == ["not_json", "long_label"]
    assert "never short enough" in errors[1].error_message


def test_deduplicates_mappings_keeping_latest_batch(spark):
    def return_extra_mappings(request):
        first_value = request.raw_values[0]
        return format_reply(
            first_value,
            [
                (value, [first_value])
                for value in {*request.raw_values, "a", "e", "unasked"}
            ],
        )

    result = categorize_columns(
        texts(spark, *"abcde"), ["text"], return_extra_mappings, TWO_PER_BATCH_POLICY
    )
    labels = {row.raw_value: row.labels for row in result.mappings().collect()}
    assert labels == {
        "a": ["e"],
        "b": ["a"],
        "c": ["c"],
        "d": ["c"],
        "e": ["e"],
        "unasked": ["e"],
    }
    assert result.mappings().count() == len(labels)
    assert result.report().first().column_description == "a"


def test_abort_reports_lowest_failed_batch_and_stops_further_calls(spark, calls):
    df = texts(spark, "a", "b", "c", "dddd", "e", "ffff", "g")
    policy = BatchPolicy(batch_size=2, max_attempts=3, max_tasks=1)
    with pytest.raises(
        CategorizationAborted,
        match="batch 2 of column 'text' failed 3 attempts: the request",
    ) as exc_info:
        categorize_columns(
            df,
            ["text"],
            calls.categorizer(LengthLimitedCategorizer(max_length=1)),
            policy,
            OnFailure.ABORT,
        )
    assert exc_info.value.total_batches == 4
    assert set(calls.values()) == {"a", "b", "c", "dddd"}


def test_split_recovers_valid_values_without_resending_successful_batches(spark, calls):
    policy = BatchPolicy(batch_size=5, max_attempts=1)
    categorizer = calls.categorizer(LengthLimitedCategorizer(max_length=1))
    result = categorize_columns(
        texts(spark, "a", "b", "cc", "d", "e"),
        ["text"],
        categorizer,
        policy,
        OnFailure.SPLIT,
    )

    assert sorted(row.raw_value for row in result.mappings().collect()) == [
        "a",
        "b",
        "d",
        "e",
    ]
    assert ["".join(call["raw_values"]) for call in calls.all()] == [
        "abccde",
        "abcc",
        "ab",
        "cc",
        "de",
    ]


def test_materializes_large_mappings_once_and_joins_rows_once(
    spark, as_if_large, written_plans
):
    df = spark.range(100).select(
        "id", *(F.when(F.col("id") % n > 0, " hot").alias(f"by{n}") for n in (2, 3, 5))
    )
    target_columns = df.columns[1:]
    mappings_df = spark.createDataFrame(
        [(name, "hot", [name]) for name in target_columns],
        ["column_name", "raw_value", "labels"],
    )
    labelled_df = label_rows(df, mappings_df, target_columns)
    assert (
        sum("raw_value" in plan for plan in written_plans) == 1
        and physical_plan(labelled_df).count("Join") == 2
    )
    expected = [
        (*row, *(f'["{name}"]' if row[name] else "[]" for name in target_columns))
        for row in df.collect()
    ]
    assert_same_rows(labelled_df.collect(), expected)


def test_label_rows_preserves_rows_and_overwrites_existing_label_column_in_place(spark):
    df = spark.createDataFrame(
        [
            ("old", " a ", 1),
            ("old", " a ", 1),
            ("old", "b", 2),
            ("old", " ", 3),
            ("old", None, None),
        ],
        "`x.y_categorized` string, `x.y` string, n int",
    )
    mappings_df = spark.createDataFrame(
        [
            ("x.y", "a", ["Jasa Antar", "Kafé"]),
            ("x.y", "", ["Kosong"]),
            ("other", "b", ["B"]),
            ("n", "1", ["Satu"]),
        ],
        ["column_name", "raw_value", "labels"],
    )
    labelled_df = label_rows(df, mappings_df, ["x.y", "n"])
    assert labelled_df.columns == ["x.y_categorized", "x.y", "n", "n_categorized"]
    matched_row = ('["Jasa Antar", "Kafé"]', " a ", 1, "[]")
    assert_same_rows(
        labelled_df.collect(),
        [
            matched_row,
            matched_row,
            *(("[]", *row[1:], "[]") for row in df.collect()[2:]),
        ],
    )
