"""The common source interface and shared query helpers."""

from collections.abc import Callable
from typing import Protocol

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from labelmill.errors import SettingsError
from labelmill.functions.text import WHITE_SPACE
from labelmill.operators.frames import create_small_dataframe


class Source(Protocol):
    """A read-only set of named tables that can be read in full or through a single SQL query."""

    spark: SparkSession
    #: Whether results preserve the query's ORDER BY.
    keeps_order: bool

    def table_names(self) -> list[str]:
        """Return the names of the queryable tables in code-point order."""

    def table(self, name: str) -> DataFrame:
        """Read a full table."""

    def query(self, sql: str) -> DataFrame:
        """Run a query, preserving its column names and column order. Anything but a single query is rejected."""


def describe_tables(source: Source) -> DataFrame:
    """Return one row per table with its name, position in code-point order, and comma-separated column names."""
    numbered_names = enumerate(source.table_names(), start=1)
    rows = [
        (name, table_no, ",".join(source.table(name).columns))
        for table_no, name in numbered_names
    ]
    return create_small_dataframe(
        source.spark, rows, "table_name string, table_no int, column_names string"
    )


def strip_statement(sql: str | None) -> str:
    """Strip surrounding whitespace and trailing semicolons from a SQL statement."""
    statement = (sql or "").rstrip(WHITE_SPACE + ";").strip()
    if not statement:
        raise SettingsError("the source query is blank")
    return statement


def as_subquery(sql: str | None) -> str:
    """Wrap the statement as a subquery so that write statements fail to parse."""
    return f"(\n{strip_statement(sql)}\n)"


def analyze_query(source: Source, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Build a query's DataFrame, raising an actionable ``SettingsError`` for parse errors and missing tables."""
    try:
        return build_df()
    except ParseException as error:
        raise SettingsError(
            f"the source query must be one query that only reads: {error.getMessage()}"
        ) from error
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        raise unknown_table_error(
            source, error.getMessageParameters()["relationName"].replace("`", "")
        ) from error


def unknown_table_error(source: Source, name: str) -> SettingsError:
    """Build a missing-table error that lists the available tables."""
    return SettingsError(
        f"the source has no table {name}; it has {', '.join(source.table_names()) or 'none'}"
    )
