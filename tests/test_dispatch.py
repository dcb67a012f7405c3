"""Tests for settings, job dispatch and the CLI. All hosts and tokens are fake."""

import dataclasses
import json

import pytest

from labelmill.__main__ import main
from labelmill.errors import SettingsError
from labelmill.plans.dispatch import build_sink, run_job
from labelmill.plans.settings import Settings
from tests.helpers import read_json_objects

API_SETTINGS = Settings(
    target_type="api",
    target_api_base_url="https://api.example/",
    target_account_uid="acc",
    target_dataset_uid="set",
    target_access_token="made-up-token",
)


def test_settings_parse_strings_and_later_sources_take_precedence():
    environment = {
        "MODE": "ETL",
        "BATCH_PROCESS": "25",
        "DO_CATEGORIZE": "no",
        "RAW_COLUMNS": "a, b",
        "HOME": "/",
    }
    options = {
        "BATCH_PROCESS": " 7 ",
        "RAW_COLUMNS": " ",
        "SOURCE_ROW_LIMIT": "3",
        "LOAD_RETRY_DELAY_SECONDS": "0.5",
    }
    assert Settings.from_texts(environment, options) == Settings(
        mode="etl",
        batch_process=7,
        do_categorize=False,
        raw_columns=("a", "b"),
        source_row_limit=3,
        load_retry_delay_seconds=0.5,
    )


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("MODE", "sideways"),
        ("TARGET_TYPE", "fax"),
        ("BATCH_PROCESS", "0"),
        ("SOURCE_ROW_LIMIT", "0"),
        ("PREVIEW_ROW_LIMIT", "many"),
        ("LOAD_MAX_RETRIES", "-1"),
        ("DRY_RUN", "perhaps"),
        ("ORDER_BY", "id"),
    ],
)
def test_invalid_setting_error_includes_setting_name(name, text):
    with pytest.raises(SettingsError, match=name.lower()):
        Settings.from_texts({name: text})


def test_builds_api_sink_from_settings(spark):
    sink = build_sink(
        spark, dataclasses.replace(API_SETTINGS, batch_process=50, load_max_retries=1)
    )
    assert (
        sink.sender.endpoint.url
        == "https://api.example/api/v1/accounts/acc/datasets/set/data"
    )
    assert (
        sink.policy.batch_size,
        sink.policy.max_attempts,
        sink.policy.pause_seconds,
    ) == (50, 2, 2)
    assert "made-up-token" not in repr(API_SETTINGS)
    assert (
        dataclasses.replace(
            API_SETTINGS, target_api_path_insert_data="/in/{dataset_uid}"
        ).insert_path()
        == "/in/set"
    )


@pytest.mark.parametrize(
    ("settings", "named"),
    [
        (Settings(), "target_output_path"),
        (
            dataclasses.replace(API_SETTINGS, target_api_base_url=None),
            "target_api_base_url",
        ),
        (dataclasses.replace(API_SETTINGS, target_dataset_uid=None), "dataset_uid"),
        (Settings(target_output_path="unused"), "source_query or table_name"),
        (
            Settings(mode="etl", target_output_path="unused"),
            "llm_base_url, llm_api_key, llm_model",
        ),
        (
            Settings(
                mode="categorize_only", categorizer="rules", target_output_path="unused"
            ),
            "at least one column",
        ),
    ],
)
def test_missing_settings_fail_job_before_reading_source(spark, settings, named):
    with pytest.raises(SettingsError, match=named):
        run_job(spark, settings)


def test_skips_categorization_when_disabled(spark, calls, tmp_path):
    settings = Settings(
        mode="to_api",
        do_categorize=False,
        source_query="SELECT 'a' AS note",
        target_output_path=str(tmp_path / "out"),
    )
    summary = run_job(spark, settings, calls.categorizer())
    assert (summary["flow"], summary["applied_categorization"]) == (
        "categorize_to_api",
        False,
    )
    assert read_json_objects(tmp_path / "out") == [{"note": "a"}] and not calls.all()


def test_dry_run_does_not_call_target_api(spark, odd_dir, calls):
    settings = dataclasses.replace(
        API_SETTINGS,
        dry_run=True,
        source_path=odd_dir,
        table_name="agencies",
        order_by=("agency",),
    )
    summary = run_job(spark, settings, sender=calls.sender())
    assert summary["sample_rows"][0]["agency"] == " Balai" and not calls.all()
    assert (
        spark.read.json(summary["dry_run_output_path"]).count()
        == summary["total_output_rows"]
        == 3
    )


def test_categorize_only_writes_mappings_batches_and_errors(spark, odd_dir, tmp_path):
    settings = Settings(
        mode="categorize_only",
        categorizer="rules",
        source_path=odd_dir,
        table_name="agencies",
        target_columns_json='[{"name": "agency_no", "description": "Nomor"}]',
        target_output_path=str(tmp_path),
    )
    (report,) = run_job(spark, settings)["columns"]
    assert (report["column_hint"], report["total_values"]) == ("Nomor", 3)
    assert [row["labels"] for row in read_json_objects(tmp_path / "mappings")] == [
        ["1"],
        ["2"],
        ["3"],
    ]
    assert [row["status"] for row in read_json_objects(tmp_path / "batches")] == ["ok"]
    assert read_json_objects(tmp_path / "errors") == []


def test_cli_prints_summary_or_error(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setenv("TARGET_OUTPUT_PATH", str(tmp_path))
    options = [
        "--mode",
        "record_etl",
        "--categorizer",
        "rules",
        "--raw-id-column",
        "id",
        "--source-query",
    ]

    assert main([*options, "SELECT 1 AS id, 'meja dan kursi' AS raw_value"]) == 0
    assert json.loads(capsys.readouterr().out)["total_categorized_records"] == 1
    assert [row["labels"] for row in read_json_objects(tmp_path)] == [["meja", "kursi"]]

    assert main([*options, "SELECT 1 AS id"]) == 1
    assert "has no column raw_value" in capsys.readouterr().err
