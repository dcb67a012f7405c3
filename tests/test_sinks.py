"""Tests for file and API sinks. Output is verified without Spark's readers wherever possible."""

import csv
import json
import os
import time
from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from labelmill.endpoint import Response
from labelmill.errors import LoadAborted, SettingsError
from labelmill.operators.batching import BatchPolicy
from labelmill.rehearsal import EchoSender
from labelmill.sinks.api import ApiSink
from labelmill.sinks.files import CsvSink, DryRunSink, JsonLinesSink
from tests.helpers import assert_same_rows, read_part_lines, read_json_objects
from tests.odd_tables import TEXTS

SINGLE_RETRY_POLICY = BatchPolicy(batch_size=3, max_attempts=2)


def test_json_lines_sink_preserves_null_fields_at_every_depth(spark, tmp_path):
    schema = "a int, b struct<c: date, d: decimal(5,2)>, e string"
    df = spark.createDataFrame([(None, (None, Decimal("1.50")), "é")], schema)
    result = JsonLinesSink(str(tmp_path)).load(df)
    assert read_part_lines(tmp_path) == ['{"a":null,"b":{"c":null,"d":1.5},"e":"é"}']
    assert (
        result.sink_type,
        result.total_records,
        result.loaded_records,
        result.failed_records,
    ) == ("file", 1, 1, 0)


def test_load_overwrites_by_default_and_supports_append(spark, tmp_path):
    JsonLinesSink(str(tmp_path)).load(spark.range(5))
    JsonLinesSink(str(tmp_path)).load(spark.range(2))
    JsonLinesSink(str(tmp_path), append=True).load(spark.range(1))
    assert sorted(row["id"] for row in read_json_objects(tmp_path)) == [0, 0, 1]

    assert JsonLinesSink(str(tmp_path)).load(spark.range(0)).total_records == 0
    assert read_part_lines(tmp_path) == []


@pytest.mark.parametrize("name", ["thesis.txt", "part-00000.snappy.parquet"])
def test_load_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("precious")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(SettingsError, match="won't be replaced"):
            JsonLinesSink(str(path)).load(spark.range(1))
    assert (tmp_path / name).read_text() == "precious"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [text for text in TEXTS if text] + ['"', '""', "\\", '\\"', ",", "NaN"]
    df = spark.createDataFrame(
        [(value, [value]) for value in values], "text string, labels array<string>"
    )
    sink = CsvSink(str(tmp_path))
    sink.load(df)

    expected = [(value, json.dumps([value], ensure_ascii=False)) for value in values]
    assert_same_rows(sink.read(spark, "text string, labels string").collect(), expected)
    csv_reader_rows = []
    for path in tmp_path.glob("part-*"):
        with open(path, encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == ["text", "labels"]
        csv_reader_rows += rows
    assert_same_rows(csv_reader_rows, expected)


def test_dry_run_writes_preview_and_loads_no_records(spark, tmp_path):
    df = spark.createDataFrame(
        [(Decimal("1200.50"), None)], "amount decimal(18,2), day date"
    )
    result = DryRunSink(str(tmp_path)).load(df)
    assert (result.total_records, result.loaded_records) == (1, 0)
    assert read_json_objects(tmp_path) == [{"amount": "1200.50", "day": None}]


def test_request_bodies_have_normalized_keys_and_preserve_row_order(spark, calls):
    df = spark.range(4).select(
        F.col("id").alias("Package No."), F.lit(date(2025, 1, 2)).alias("1st")
    )
    result = ApiSink(calls.sender(), SINGLE_RETRY_POLICY, load_key="run").load(
        df.orderBy(F.desc("`Package No.`"))
    )

    def make_body(*numbers):
        return json.dumps(
            {
                "rows": [
                    {"package_no": number, "col_1st": "2025-01-02"}
                    for number in numbers
                ]
            }
        )

    posts = sorted(tuple(call.values()) for call in calls.all())
    assert posts == [("run-1", 1, 1, make_body(3, 2, 1)), ("run-2", 2, 1, make_body(0))]
    assert (result.sink_type, result.total_records, result.loaded_records) == (
        "http",
        4,
        4,
    )
    assert result.post_log.count() == len(calls.all()) == 2


def test_empty_input_sends_no_requests(spark, calls):
    assert ApiSink(calls.sender()).load(spark.range(0)).total_records == 0
    assert not calls.all()


def test_retry_reuses_request_body_and_batch_key(spark, calls):
    def fail_first_attempt(post):
        if post.attempt == 1:
            raise ConnectionError("no route")
        return Response(204)

    ApiSink(calls.sender(fail_first_attempt), BatchPolicy(pause_seconds=0.01)).load(
        spark.range(2)
    )
    first_call, retry_call = calls.all()
    assert retry_call == first_call | {"attempt": 2}


def test_retry_delay_applies_only_between_attempts(monkeypatch):
    events = []
    monkeypatch.setattr(
        time, "sleep", lambda seconds: events.append(f"pause {seconds}")
    )
    for attempt in BatchPolicy(max_attempts=3, pause_seconds=2).attempts():
        events.append(attempt)
    assert events == [1, "pause 2", 2, "pause 2", 3]


def test_abort_leaves_all_earlier_batches_loaded(spark, calls):
    sender = calls.sender(EchoSender(refuse=lambda post: post.batch_index in (12, 20)))
    with pytest.raises(
        LoadAborted, match="batch 12 was not accepted in 2 attempts: 503 refused"
    ) as exc_info:
        ApiSink(sender, SINGLE_RETRY_POLICY).load(spark.range(300).orderBy("id"))

    sent_batches = {call["batch_index"] for call in calls.all()}
    assert set(range(1, 13)) <= sent_batches and len(sent_batches) < 100
    assert exc_info.value.result.loaded_records == 3 * len(sent_batches - {12, 20})


def test_rejected_batches_are_dead_lettered_and_cleared_by_successful_load(
    spark, tmp_path
):
    df = spark.range(60).select(
        "id", F.lit('📦 "x"').alias("text"), F.lit(None).cast("int").alias("gap")
    )
    result = ApiSink(
        EchoSender(refuse=lambda post: post.batch_index > 13),
        SINGLE_RETRY_POLICY,
        str(tmp_path),
    ).load(df)

    assert (result.loaded_records, result.failed_records, result.failed_batches) == (
        39,
        21,
        7,
    )
    assert [failure.batch_index for failure in result.failures] == [14, 15, 16, 17, 18]
    dead_letters = sorted(read_json_objects(tmp_path), key=lambda row: row["id"])
    assert dead_letters == [
        {"id": row_id, "text": '📦 "x"', "gap": None} for row_id in range(39, 60)
    ]

    ApiSink(EchoSender(), SINGLE_RETRY_POLICY, str(tmp_path)).load(df)
    assert read_part_lines(tmp_path) == []


def test_task_retry_resends_same_batches_without_double_counting(spark, calls):
    def crash_worker_once(post):
        if post.batch_index == 9 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return Response(200)

    result = ApiSink(calls.sender(crash_worker_once), SINGLE_RETRY_POLICY).load(
        spark.range(30).repartition(5)
    )

    assert (result.total_records, result.loaded_records) == (30, 30)
    distinct_posts = {(call["batch_key"], call["body"]) for call in calls.all()}
    assert len(calls.all()) > len(distinct_posts) == 10
    assert sorted(
        row["id"] for _, body in distinct_posts for row in json.loads(body)["rows"]
    ) == list(range(30))
