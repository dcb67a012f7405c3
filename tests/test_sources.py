"""Tests for table and query sources. The database is in-memory Derby within the session; credentials are fake."""

import uuid
from datetime import date
from decimal import Decimal

import pytest

from labelmill.errors import SettingsError
from labelmill.sources.record_files import quarantine_bad_lines
from labelmill.sources.tables import CatalogSource, ParquetSource
from tests.helpers import read_part_lines, physical_plan, collect_tuples
from tests.odd_tables import BAD_LINES, VALID_LINES

PACKAGES = [
    (n if n % 7 else None, f"paket {n}", Decimal(f"{n}.50"), date(2025, 1, n + 1))
    for n in range(30)
]


def test_query_supports_braces_comments_ctes_and_trailing_semicolon(spark, odd_dir):
    query = """WITH agencies AS (SELECT * FROM AGENCIES WHERE agency_no < 3) -- the first two
        SELECT '{x}' AS `b {}`, agency_no::string AS a FROM agencies ORDER BY a DESC; \n"""
    df = ParquetSource(spark, odd_dir).query(query)
    assert (df.columns, collect_tuples(df)) == (
        ["b {}", "a"],
        [("{x}", "2"), ("{x}", "1")],
    )
    assert collect_tuples(ParquetSource(spark, odd_dir).query("SELECT '{x}'")) == [
        ("{x}",)
    ]
    assert not spark.catalog.tableExists("agencies")


@pytest.mark.parametrize(
    "statement",
    [
        None,
        " ;\n",
        "DROP VIEW agencies",
        "INSERT INTO agencies SELECT * FROM agencies",
        "WITH a AS (SELECT 1) INSERT OVERWRITE DIRECTORY 'out' USING json SELECT * FROM a",
        "SELECT 1; DROP VIEW agencies",
        "SELECT 1); DROP VIEW agencies; (SELECT 1",
        "SET spark.sql.ansi.enabled=false",
    ],
)
def test_query_requires_single_read_only_statement(spark, odd_dir, statement):
    for source in (ParquetSource(spark, odd_dir), CatalogSource(spark)):
        with pytest.raises(SettingsError):
            source.query(statement)


def test_unknown_table_error_lists_available_tables(spark, odd_dir):
    source = ParquetSource(spark, odd_dir, only=["taxonomy", "agencies", "absent"])
    for read_table in (
        lambda: source.query("SELECT * FROM record_lines"),
        lambda: source.table("record_lines"),
    ):
        with pytest.raises(
            SettingsError, match="no table record_lines; it has agencies, taxonomy$"
        ):
            read_table()


def test_query_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    df = (
        ParquetSource(spark, odd_dir)
        .query("SELECT * FROM original_data WHERE quantity > 9")
        .select("id")
    )
    plan = physical_plan(df)
    assert (
        "GreaterThan(quantity,9)" in plan
        and "ReadSchema: struct<id:bigint,quantity:int>" in plan
    )


def test_catalog_source_exposes_session_temp_views(spark):
    session = spark.newSession()
    session.range(3).createTempView("numbers")
    source = CatalogSource(session)
    assert source.table_names() == ["numbers"]
    assert (
        source.table("numbers").count()
        == source.query("SELECT sum(id) FROM numbers").first()[0]
        == 3
    )
    with pytest.raises(SettingsError, match="no table number; it has numbers"):
        source.table("number")


def test_bad_record_lines_are_quarantined_unchanged(spark, tmp_path):
    lines_df = spark.createDataFrame(
        [(line,) for line in [*VALID_LINES, " ", *BAD_LINES]], "line_text string"
    )
    validated_df = quarantine_bad_lines(lines_df, str(tmp_path))
    assert validated_df.filter("is_valid").count() == len(VALID_LINES)
    assert sorted(read_part_lines(tmp_path)) == sorted(BAD_LINES)
