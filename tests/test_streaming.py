"""Tests that streams recover without data loss or duplicates after a crash between processing and checkpointing."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from labelmill.operators.batching import BatchPolicy
from labelmill.rehearsal import LengthLimitedCategorizer
from labelmill.sinks.api import ApiSink
from labelmill.sinks.files import JsonLinesSink
from labelmill.stores.table import VERSION_COLUMN, IncrementalTable
from labelmill.streaming import deliveries, tables
from labelmill.streaming.increments import StreamConfig, read_parquet_stream
from tests.helpers import read_json_objects, collect_tuples

EVENT_SCHEMA = "source_event_id int, raw_value string, event_time timestamp_ntz, ingested_at timestamp_ntz"
POST = "post_id int, load_id int, attempt int, n_rows int, status_code int, sent_at timestamp_ntz, duration_ms int"
MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows to the source directory and runs a streaming job on all available data."""

    def append_and_run(job, schema, rows, *args):
        source_dir = str(tmp_path / "arrivals")
        spark.createDataFrame(rows, schema).write.parquet(source_dir, mode="append")
        job(
            read_parquet_stream(spark, source_dir, schema),
            StreamConfig(str(tmp_path / "progress")),
            *args
        ).awaitTermination()

    return append_and_run


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that runs an action and injects a crash right after (or ``before``) a method's first call."""

    def run_with_crash(target, method_name, action, before=False):
        original_method = getattr(target, method_name)

        def crash(*args):
            if not before:
                original_method(*args)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(target, method_name, crash)
            action()

    return run_with_crash


@pytest.fixture
def mappings(spark):
    return spark.createDataFrame(
        [("a", ["A", "B"], "m")], ["raw_value", "labels", "model_name"]
    )


def test_records_are_written_exactly_once(feed, stopped, mappings, tmp_path):
    def ingest(*rows):
        feed(
            deliveries.stream_records,
            EVENT_SCHEMA,
            rows,
            mappings,
            str(tmp_path / "out"),
            str(tmp_path / "aside"),
        )

    stopped(
        JsonLinesSink,
        "load",
        lambda: ingest((1, " a", MAY, MAY), (1, "a", MAY, MAY), (2, "b", MAY, MAY)),
    )
    ingest((3, "a", MAY, MAY))

    assert sorted(
        row["source_event_id"] for row in read_json_objects(tmp_path / "out")
    ) == ["1", "1", "3"]
    assert read_json_objects(tmp_path / "aside") == [
        {"source_event_id": "2", "raw_value": "b"}
    ]


def test_replay_posts_same_rows_with_same_batch_keys(
    spark, feed, stopped, calls, tmp_path
):
    post_log = deliveries.post_log_table(spark, str(tmp_path / "log"))

    def ingest(numbers):
        sink = ApiSink(calls.sender(), BatchPolicy(batch_size=4))
        feed(
            deliveries.stream_to_api,
            "`Row No.` int",
            [(number,) for number in numbers],
            sink,
            post_log,
        )

    stopped(IncrementalTable, "add", lambda: ingest(range(10)), before=True)
    ingest(range(10, 13))

    distinct_posts = {(call["batch_key"], call["body"]) for call in calls.all()}
    assert len(calls.all()) == 7
    assert (
        len(dict(distinct_posts)) == len(distinct_posts) == post_log.read().count() == 4
    )
    assert sorted(
        row["row_no"] for _, body in distinct_posts for row in json.loads(body)["rows"]
    ) == list(range(13))


def test_values_are_categorized_and_counted_exactly_once(
    spark, feed, stopped, calls, tmp_path
):
    table = tables.seen_values_table(spark, str(tmp_path / "values"))

    def ingest(*rows):
        feed(tables.stream_values, EVENT_SCHEMA, rows, table, calls.categorizer())

    stopped(
        IncrementalTable,
        "add",
        lambda: ingest((1, "a", None, JUNE), (None, "a ", None, JUNE)),
    )
    ingest((2, "a", None, MAY), (3, "b", None, JUNE))

    assert calls.values() == ["a", "b"]
    assert sorted(collect_tuples(table.read().drop(VERSION_COLUMN))) == [
        ("a", ["a"], MAY, 3),
        ("b", ["b"], JUNE, 1),
    ]


def test_crash_before_saving_counts_does_not_repeat_categorizer_calls(
    spark, feed, calls, tmp_path, monkeypatch
):
    table = tables.seen_values_table(spark, str(tmp_path / "values"))
    original_add = IncrementalTable.add

    def crash_after_categorization(*args):
        if calls.all():
            raise RuntimeError("power cut")
        return original_add(*args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(IncrementalTable, "add", crash_after_categorization)
        feed(
            tables.stream_values,
            EVENT_SCHEMA,
            [(1, "a", None, MAY)],
            table,
            calls.categorizer(),
        )
    feed(tables.stream_values, EVENT_SCHEMA, [], table, calls.categorizer())
    assert calls.values() == ["a"] and collect_tuples(
        table.read().drop(VERSION_COLUMN)
    ) == [("a", ["a"], MAY, 1)]


def test_failed_categorization_is_retried_when_value_reappears(spark, feed, tmp_path):
    table = tables.seen_values_table(spark, str(tmp_path / "values"))
    rows = [(1, "a", None, MAY), (2, "long", None, MAY)]

    feed(
        tables.stream_values,
        EVENT_SCHEMA,
        rows,
        table,
        LengthLimitedCategorizer(max_length=1),
    )
    assert sorted(collect_tuples(table.read().select("raw_value", "labels"))) == [
        ("a", ["a"]),
        ("long", None),
    ]
    feed(tables.stream_values, EVENT_SCHEMA, rows, table, LengthLimitedCategorizer())
    assert sorted(collect_tuples(table.read().select("labels", "n_rows"))) == [
        (["a"], 2),
        (["long"], 2),
    ]


def test_late_event_updates_counts_for_its_event_date(
    spark, feed, stopped, mappings, tmp_path
):
    table = tables.label_counts_table(spark, str(tmp_path / "counts"))

    def ingest(*rows):
        feed(tables.stream_label_counts, EVENT_SCHEMA, rows, table, mappings)

    stopped(
        IncrementalTable,
        "add",
        lambda: ingest((1, "a", MAY, MAY), (2, "b", JUNE, JUNE)),
    )
    ingest((3, "a", MAY, JUNE))

    expected_counts = [
        (MAY.date(), "A", 2),
        (MAY.date(), "B", 2),
        (JUNE.date(), "(none)", 1),
    ]
    assert sorted(collect_tuples(table.read().drop(VERSION_COLUMN))) == expected_counts


def test_late_and_duplicate_posts_are_counted_once_without_state_store(
    spark, feed, stopped, tmp_path
):
    table = tables.load_health_table(spark, str(tmp_path / "health"))
    first_post = (1, 5, 1, 10, 200, MAY, 20)

    def ingest(*rows):
        feed(tables.stream_health, POST, rows, table)

    stopped(
        IncrementalTable,
        "add",
        lambda: ingest(first_post, (2, 5, 1, 10, 500, JUNE, None)),
    )
    stopped(IncrementalTable, "add", lambda: ingest(first_post), before=True)
    ingest((3, 5, 2, 10, None, MAY.replace(second=59), 30))

    metrics_df = table.read().select(
        "minute_start",
        "posts",
        "failed_posts",
        "retry_posts",
        "accepted_rows",
        "slowest_ms",
    )
    assert sorted(collect_tuples(metrics_df)) == [
        (MAY, 2, 1, 1, 10, 30),
        (JUNE, 1, 1, 0, 0, None),
    ]
    assert (
        table.increment(table.version()).count() == 1
        and not (tmp_path / "progress" / "state").exists()
    )
