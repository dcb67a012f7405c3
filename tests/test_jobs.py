"""End-to-end tests for job validation, output and run summaries."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from labelmill.categorizers.rules import RuleCategorizer
from labelmill.errors import CategorizationAborted, MissingColumnsError, SettingsError
from labelmill.operators.batching import BatchPolicy
from labelmill.plans.delivery import (
    Extract,
    categorize_only,
    deliver_categorized,
    deliver_raw,
)
from labelmill.plans.records import replay_dead_letters, run_record_etl
from labelmill.queries.raw_loads import load_abort_on_failure
from labelmill.rehearsal import EchoSender, LengthLimitedCategorizer
from labelmill.sinks.api import ApiSink
from labelmill.sinks.files import DryRunSink, JsonLinesSink
from labelmill.sources.record_files import read_lines
from labelmill.sources.tables import ParquetSource
from labelmill.stores.mappings import MappingStore
from tests.helpers import read_json_objects, run_sql


@pytest.fixture
def purchases(spark):
    rows = [
        (10, "meja dan kursi"),
        (9, " tinta "),
        (2, None),
        (None, "lemari"),
        (9, "kertas panjang"),
    ]
    return spark.createDataFrame(rows, "source_event_id int, raw_value string")


def test_raw_load_applies_limit_after_sort_and_samples_first_rows(
    spark, odd_dir, tmp_path
):
    query = "SELECT id, title FROM original_data ORDER BY id DESC"
    extract = Extract.from_query(
        ParquetSource(spark, odd_dir),
        query,
        columns=["id"],
        row_limit=4,
        preview_limit=2,
    )
    summary = deliver_raw(extract, JsonLinesSink(str(tmp_path))).to_dict()

    assert read_json_objects(tmp_path) == [
        {"id": 222},
        {"id": 219},
        {"id": 216},
        {"id": 213},
    ]
    assert summary["sample_rows"] == [{"id": 222}, {"id": 219}]
    assert (summary["flow"], summary["source_query"], summary["total_output_rows"]) == (
        "raw_to_api",
        query,
        4,
    )
    assert json.loads(json.dumps(summary))["load_result"]["loaded_records"] == 4


@pytest.mark.parametrize("repeatable", [False, True])
def test_categorized_load_sample_preserves_source_order(spark, as_if_large, repeatable):
    df = (
        spark.range(50)
        .select("id", F.concat(F.lit("pipa "), F.col("id") % 3).alias("note"))
        .orderBy(F.desc("id"))
    )
    summary = deliver_categorized(
        Extract(df, repeatable=repeatable), DryRunSink(), RuleCategorizer()
    )

    assert [row["id"] for row in summary.sample_rows] == list(range(49, 39, -1))
    assert summary.sample_rows[0] == {
        "id": 49,
        "note": "pipa 1",
        "note_categorized": '["pipa 1"]',
    }
    assert (summary.dry_run, summary.load_result, summary.categorized_columns) == (
        True,
        None,
        ("note",),
    )
    assert summary.total_input_rows == summary.total_output_rows == 50


def test_labels_all_rows_of_nondeterministic_source(spark, tmp_path):
    random_uuid = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    extract = Extract(spark.range(20).select(random_uuid.alias("text")))
    deliver_categorized(extract, JsonLinesSink(str(tmp_path)), RuleCategorizer())
    assert [
        json.loads(row["text_categorized"]) for row in read_json_objects(tmp_path)
    ] == [[row["text"]] for row in read_json_objects(tmp_path)]


def test_nondeterministic_source_sample_matches_written_rows(spark, tmp_path):
    extract = Extract(
        spark.range(20).withColumn(
            "text", F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
        )
    )
    sample = deliver_raw(extract, JsonLinesSink(str(tmp_path))).sample_rows
    assert sample == sorted(read_json_objects(tmp_path), key=lambda row: row["id"])[:10]


@pytest.mark.parametrize("repeatable", [False, True])
def test_source_failure_preserves_existing_output(spark, tmp_path, repeatable):
    sink = JsonLinesSink(str(tmp_path))
    deliver_raw(Extract(spark.range(100)), sink)
    original_files = {path: path.read_bytes() for path in tmp_path.iterdir()}
    failing_df = spark.sql(
        "SELECT if(id < 999, id, raise_error('bad row')) AS id FROM range(1000)"
    )
    with pytest.raises(Exception, match="bad row"):
        deliver_raw(Extract(failing_df, repeatable=repeatable), sink)
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_files


@pytest.mark.parametrize("table", ["mappings", "batches", "errors", "report"])
def test_categorize_only_validates_output_dirs_before_model_calls(
    purchases, calls, tmp_path, table
):
    (tmp_path / table).mkdir()
    (tmp_path / table / "thesis.txt").touch()
    with pytest.raises(SettingsError, match="won't be replaced"):
        categorize_only(
            Extract(purchases),
            ["raw_value"],
            calls.categorizer(),
            output_path=str(tmp_path),
        )
    assert not calls.all()


def test_record_etl_reports_failed_batches_and_preserves_output_if_all_fail(
    purchases, tmp_path
):
    sink = JsonLinesSink(str(tmp_path))
    run = run_record_etl(
        Extract(purchases), sink, LengthLimitedCategorizer(max_length=6), BatchPolicy(1)
    )
    assert [error["error_message"] for error in run.to_dict()["model_errors"]] == [
        "the request is too long"
    ] * 2
    with pytest.raises(CategorizationAborted, match="too long"):
        run_record_etl(Extract(purchases), sink, LengthLimitedCategorizer(max_length=1))
    assert [record["raw_value"] for record in read_json_objects(tmp_path)] == ["tinta"]


def test_validates_schema_before_model_calls_or_writes(
    spark, purchases, calls, tmp_path
):
    sink = JsonLinesSink(str(tmp_path / "out"))
    with pytest.raises(MissingColumnsError, match="no column gone, lost"):
        deliver_categorized(
            Extract(purchases, columns=["lost"]),
            sink,
            calls.categorizer(),
            ["raw_value", "gone"],
        )
    with pytest.raises(SettingsError, match="JSON cannot carry"):
        deliver_categorized(
            Extract(purchases.withColumn("scan", F.lit(b"x"))),
            sink,
            calls.categorizer(),
        )
    with pytest.raises(SettingsError, match="no text column"):
        deliver_categorized(Extract(spark.range(3)), sink, calls.categorizer())
    assert not calls.all() and not (tmp_path / "out").exists()


def test_rejects_unsafe_overwrite_before_model_or_api_calls(purchases, calls, tmp_path):
    (tmp_path / "thesis.txt").touch()
    for sink in (
        JsonLinesSink(str(tmp_path)),
        ApiSink(calls.sender(), dead_letter_path=str(tmp_path)),
    ):
        for job in (deliver_categorized, run_record_etl):
            with pytest.raises(SettingsError, match="won't be replaced"):
                job(Extract(purchases), sink, calls.categorizer())
    assert not calls.all()


def test_from_table_rejects_missing_select_and_sort_columns(spark, odd_dir):
    with pytest.raises(
        MissingColumnsError, match="table agencies has no column founded, town"
    ):
        Extract.from_table(
            ParquetSource(spark, odd_dir),
            "agencies",
            ["agency", "town"],
            order_by=["founded"],
        )


@pytest.mark.parametrize(
    "option", [{"row_limit": 0}, {"preview_limit": 0}, {"columns": []}]
)
def test_extract_rejects_zero_limits_and_empty_column_list(purchases, option):
    with pytest.raises(SettingsError):
        Extract(purchases, **option)


def test_failed_categorization_posts_nothing_and_preserves_existing_output(
    purchases, calls, tmp_path
):
    file_sink = JsonLinesSink(str(tmp_path / "out"))
    deliver_raw(Extract(purchases), file_sink)
    original_rows = read_json_objects(file_sink.path)
    for sink in (file_sink, ApiSink(calls.sender())):
        with pytest.raises(CategorizationAborted):
            deliver_categorized(
                Extract(purchases), sink, LengthLimitedCategorizer(max_length=6)
            )
    assert not calls.all()
    assert read_json_objects(file_sink.path) == original_rows
    assert sorted(original_rows, key=str) == sorted(
        (row.asDict() for row in purchases.collect()), key=str
    )


def test_rerun_with_mapping_store_retries_only_failed_values(
    spark, purchases, calls, tmp_path
):
    sink = JsonLinesSink(str(tmp_path / "out"))
    store = MappingStore(spark, str(tmp_path / "store"))
    with pytest.raises(CategorizationAborted):
        deliver_categorized(
            Extract(purchases),
            sink,
            LengthLimitedCategorizer(max_length=6),
            None,
            BatchPolicy(1),
            store,
        )
    deliver_categorized(Extract(purchases), sink, calls.categorizer(), store=store)

    assert calls.values() == ["kertas panjang", "meja dan kursi"]
    labels = sorted(
        row["raw_value_categorized"] for row in read_json_objects(sink.path)
    )
    assert labels == [
        '["kertas panjang"]',
        '["lemari"]',
        '["meja", "kursi"]',
        '["tinta"]',
        "[]",
    ]


def test_record_etl_dead_letters_can_be_replayed(spark, purchases, calls, tmp_path):
    dead_letter_path = str(tmp_path / "letters")
    sink = ApiSink(
        EchoSender(refuse=lambda post: post.batch_index == 2),
        BatchPolicy(1, max_attempts=1),
        dead_letter_path,
    )

    def choosy(request):
        return (
            "" if "kertas panjang" in request.raw_values else RuleCategorizer()(request)
        )

    run = run_record_etl(
        Extract(purchases),
        sink,
        choosy,
        BatchPolicy(1),
        datetime(2026, 1, 1, 7, 0, 0, 500),
    )
    summary = run.to_dict()
    assert (summary["total_input_rows"], summary["total_distinct_values"]) == (3, 3)
    assert (summary["total_categorized_records"], summary["total_errors"]) == (2, 2)

    expected_record = {
        "source_event_id": "10",
        "raw_value": "meja dan kursi",
        "labels": ["meja", "kursi"],
        "confidence_score": 0.0,
        "model_name": "choosy",
        "categorized_at": "2026-01-01T07:00:00.000500Z",
    }
    assert read_json_objects(dead_letter_path) == [expected_record]
    replay_dead_letters(
        read_lines(spark, dead_letter_path),
        ApiSink(calls.sender()),
        str(tmp_path / "quarantine"),
    )
    assert [call["body"] for call in calls.all()] == [
        json.dumps({"rows": [expected_record]})
    ]


@pytest.mark.parametrize("dataset", ["generated_dir", "odd_dir", "empty_dir"])
def test_aborted_package_load_reports_progress(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    notes = [
        note or ""
        for (note,) in run_sql(folder, "SELECT note FROM original_data ORDER BY id")[1]
    ]
    rejected_batches = {
        index // 10 + 1 for index, note in enumerate(notes) if len(note) > 2000
    }
    max_loaded_records = sum(
        index // 10 + 1 not in rejected_batches for index in range(len(notes))
    )
    *report, loaded_records = load_abort_on_failure(spark, folder).first()

    if rejected_batches:
        assert report == [
            len(notes),
            "aborted",
            min(rejected_batches),
            4,
            10 * (min(rejected_batches) - 1),
        ]
    else:
        assert report == [len(notes), "loaded", None, None, len(notes)]
    assert report[-1] <= loaded_records <= max_loaded_records
