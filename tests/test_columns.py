"""Tests for column selection and inference."""

import pytest

from labelmill.errors import MissingColumnsError, SettingsError
from labelmill.operators import columns
from labelmill.operators.columns import TargetColumn
from labelmill.operators.profiling import (
    guess_id_column,
    guess_value_column,
    suggest_targets,
)
from labelmill.queries.sources import resolve_id_column, resolve_value_column
from tests.helpers import run_sql, collect_tuples
from tests.odd_tables import TEXTS

UUID = "3f2504e0-4f89-41d3-9a0c-0305e82c3301"


def test_duplicate_name_resolves_to_last_column(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS `b.c`, 3 AS a, 4 AS A")
    assert columns.select_columns(df).first().asDict() == {"a": 3, "b.c": 2, "A": 4}
    assert collect_tuples(columns.select_columns(df, ["A", "a", "A"])) == [(4, 3)]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="table t has no column ID, note; it has id"
    ) as exc_info:
        columns.select_columns(spark.range(1), ["note", "id", "ID", "note"], "table t")
    assert exc_info.value.missing == ["ID", "note"]


def test_normalized_name_collision_keeps_last_column_even_if_null(spark):
    df = spark.sql("SELECT 'x' AS `Work State`, 1 AS `1st`, NULL AS `WORK-STATE!`")
    assert columns.normalize_names(df).first().asDict() == {
        "work_state": None,
        "col_1st": 1,
    }
    assert columns.find_shadowed_columns(df.columns) == ["Work State"]


def test_parses_target_columns_from_json():
    targets = columns.parse_target_columns(
        '[{"name": " title ", "description": "Uraian"}, {"name": "note"}]'
    )
    assert targets == [TargetColumn("title", "Uraian"), TargetColumn("note")]


@pytest.mark.parametrize(
    "text",
    [
        "[",
        "{}",
        "[]",
        '["a"]',
        '[{"name": " "}]',
        '[{"name": "a", "size": 1}]',
        '[{"name": "a"}, {"name": "A"}]',
    ],
)
def test_rejects_invalid_target_columns(text):
    with pytest.raises(SettingsError):
        columns.parse_target_columns(text)


def test_parse_column_list_strips_whitespace_and_rejects_empty_list():
    assert columns.parse_column_list("id, title ,,note") == ("id", "title", "note")
    with pytest.raises(SettingsError):
        columns.parse_column_list(" , ")


@pytest.mark.parametrize(
    ("query", "guess"),
    [
        ("1 AS id, 1 AS source_event_id", ("source_event_id", "preferred")),
        ("1 AS uuid, 1 AS id, 1 AS ID, 1 AS x_id", ("ID", "name")),
        (f"'{UUID}' AS ref, 1 AS Call_ID, 1 AS run_id", ("Call_ID", "suffix")),
        (
            f"1 AS n, 'x' AS code, if(id = 4999, ' {UUID}', NULL) AS ref",
            ("ref", "uuid"),
        ),
        ("1 AS n, 2 AS m", ("n", "first")),
    ],
)
def test_id_column_rules_apply_in_order_over_all_rows(spark, query, guess):
    assert guess_id_column(spark.sql(f"SELECT {query} FROM range(5000)")) == guess


@pytest.mark.parametrize(
    ("query", "guess"),
    [
        ("'x' AS value, 'x' AS raw_value", ("raw_value", "preferred")),
        ("'x' AS title, 1 AS Value", ("Value", "name")),
        (
            "'x' AS code, ' ' AS blank, if(id = 4999, 'x', NULL) AS rare",
            ("rare", "text"),
        ),
        ("'x' AS code, 1 AS n", (None, "none")),
    ],
)
def test_value_column_rules_apply_in_order_over_all_rows(spark, query, guess):
    assert (
        guess_value_column(
            spark.sql(f"SELECT {query} FROM range(5000)"), id_column="code"
        )
        == guess
    )


def test_suggest_targets_ranks_keyword_matches_first(spark):
    df = spark.sql(
        "SELECT 'x' AS code, 'x' AS city, ' ' AS note, 1 AS value, 'x' AS Nama_Paket, 'x' AS y, 'x' AS z"
    )
    assert suggest_targets(df, "code") == [
        ("Nama_Paket", "keyword"),
        ("city", "text"),
        ("y", "text"),
    ]


def test_resolves_id_columns_for_procurement_tables(spark, generated_dir):
    assert collect_tuples(resolve_id_column(spark, generated_dir)) == [
        ("event_raw_staging", "source_event_id", "preferred"),
        ("original_data", "id", "name"),
        ("model_replies", "call_id", "suffix"),
        ("agencies", "registry_ref", "uuid"),
        ("taxonomy", "category_no", "first"),
        ("aliased", "Event_Id", "name"),
    ]


def test_resolves_value_columns_for_edge_case_tables(spark, odd_dir):
    def count_non_blank(table, column):
        return sum(
            bool(value and value.strip())
            for (value,) in run_sql(odd_dir, f"SELECT {column} FROM {table}")[1]
        )

    assert count_non_blank("event_raw_staging", "raw_value") > len(TEXTS)
    assert collect_tuples(resolve_value_column(spark, odd_dir)) == [
        (
            "event_raw_staging",
            "raw_value",
            "preferred",
            count_non_blank("event_raw_staging", "raw_value"),
        ),
        ("original_data", "note", "name", count_non_blank("original_data", "note")),
        ("agencies", "agency", "text", 3),
        ("load_attempts", "reason", "text", count_non_blank("load_attempts", "reason")),
        ("aliased", "Value", "name", 0),
        ("numbers", None, "none", 0),
    ]
