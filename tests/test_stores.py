"""Tests for tables and scratch storage that must survive job interruptions."""

from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from labelmill.errors import SettingsError
from labelmill.folders import list_folder
from labelmill.stores import table as table_module
from labelmill.stores.mappings import MappingStore
from labelmill.stores.table import VERSION_COLUMN, IncrementalTable
from labelmill.workspace import materialize, shared_folder, short_lived_scratch
from tests.helpers import collect_tuples


def make_sum_table(spark, path, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(
            F.sum("n").alias("n"), F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
        )

    return IncrementalTable(
        spark, str(path), "key string, n bigint", sum_by_key, **options
    )


def mappings(spark, *rows):
    records = [
        ("title", value, labels, "m", datetime(2025, month, 1), month)
        for value, labels, month in rows
    ]
    schema = """column_name string, raw_value string, labels array<string>, model_name string,
        categorized_at timestamp_ntz, mapping_id bigint"""
    return spark.createDataFrame(records, schema)


def test_compaction_preserves_table_contents(spark, tmp_path):
    table = make_sum_table(spark, tmp_path, compact_every=2)
    assert table.read().count() == table.version() == 0
    for version in (1, 2, 3):
        table.add(spark.sql(f"SELECT 'a' AS key, {version} AS n"), tag=f"tag-{version}")
        assert collect_tuples(table.read()) == [("a", sum(range(version + 1)), version)]
        assert [table.has_tag(f"tag-{n}") for n in (1, 2, 3)] == [
            n <= version for n in (1, 2, 3)
        ]

    assert table.unmerged().count() == 2
    assert [
        Path(folder).name.split(".")[2] for folder in table.superseded_folders()
    ] == ["tag-1", "tag-2"]


def test_table_with_many_versions_avoids_full_listing_and_rewrite(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "_SHELF_SIZES", (4, 2))
    table = make_sum_table(spark, tmp_path, compact_every=2)
    listed_names = []
    for version in range(1, 11):
        table.add(spark.sql(f"SELECT '{version}' AS key, 1 AS n"), tag=f"tag-{version}")
    assert spark.read.parquet(str(next(tmp_path.rglob("*10.merged*")))).count() == 2

    def list_folder_spy(*args):
        listed_names.extend(names := list_folder(*args))
        return names

    monkeypatch.setattr(table_module, "list_folder", list_folder_spy)
    assert (
        not table.has_tag("tag-11", since="tag-10")
        and table.read().count() == table.version() == 10
    )
    assert {int(name[:12]) for name in listed_names if "." in name} == {8, 9, 10}


def test_incomplete_write_leaves_table_unchanged(spark, tmp_path):
    table = make_sum_table(spark, tmp_path)
    table.add(spark.sql("SELECT 'a' AS key, 1 AS n"))
    with pytest.raises(Exception, match="lost"):
        table.add(
            spark.sql(
                "SELECT 'a' AS key, if(id < 99, id, raise_error('lost')) AS n FROM range(100)"
            )
        )
    table.add(spark.sql("SELECT 'a' AS key, 50 AS n"), tag="unmarked")
    next(tmp_path.rglob("*.unmarked.*/_SUCCESS")).unlink()

    assert collect_tuples(table.read()) == [("a", 1, 1)] and not table.has_tag(
        "unmarked"
    )
    assert table.add(spark.sql("SELECT 'a' AS key, 2 AS n")) == 2
    assert collect_tuples(table.read()) == [("a", 3, 2)]


def test_upsert_keeps_latest_mapping_regardless_of_arrival_order(spark, tmp_path):
    store = MappingStore(spark, str(tmp_path))
    store.upsert(
        mappings(
            spark,
            *[
                (value, ["A", "B"], 5)
                for value in ("kept", "confirmed", "updated", "late")
            ],
        )
    )
    updates_df = mappings(
        spark,
        ("inserted", ["C"], 1),
        ("confirmed", ["A", "B"], 6),
        ("updated", ["B", "A"], 6),
        ("late", ["Old"], 4),
    )
    actions = {
        row.raw_value: row.merge_action
        for row in store.upsert_with_report(updates_df).collect()
    }
    assert actions == {
        action: action for action in ("kept", "confirmed", "updated", "inserted")
    } | {"late": "updated"}

    latest_mappings = sorted(
        collect_tuples(store.read().select("raw_value", "mapping_id"))
    )
    assert latest_mappings == [
        ("confirmed", 6),
        ("inserted", 1),
        ("kept", 5),
        ("late", 5),
        ("updated", 6),
    ]
    store.upsert(updates_df)
    assert (
        sorted(collect_tuples(store.read().select("raw_value", "mapping_id")))
        == latest_mappings
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(
        spark.sql("SELECT 1 AS `a b`, 2 AS `a b`, NULL AS nothing")
    )
    assert (materialized_df.columns, collect_tuples(materialized_df)) == (
        ["a b", "a b", "nothing"],
        [(1, 2, None)],
    )
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_scratch_cleans_up_only_its_own_files(spark):
    def file_exists(df):
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1))
    with short_lived_scratch(spark):
        scoped_df = materialize(spark.range(1))
        assert file_exists(scoped_df)
    assert (
        file_exists(outer_df)
        and not file_exists(scoped_df)
        and file_exists(materialize(spark.range(1)))
    )


def test_shared_folder_requires_checkpoint_dir_except_in_local_mode():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_not_called()

    session.sparkContext.master = "local[2]"
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
