"""Shared test helpers."""

import json
import sys
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import duckdb
from pyspark import cloudpickle
from pyspark.sql import functions as F

from labelmill.categorizers.rules import RuleCategorizer
from labelmill.rehearsal import EchoSender

cloudpickle.register_pickle_by_value(sys.modules["tests"])

#: Disables automatic broadcast joins and AQE partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def collect_tuples(df):
    """Collect the rows as plain tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Floats in [0, 1] are rounded because sums are order-dependent."""

    def to_multiset(rows):
        return Counter(
            repr(
                tuple(
                    (
                        f"{cell:.10f}"
                        if isinstance(cell, float) and 0 <= cell <= 1
                        else cell
                    )
                    for cell in row
                )
            )
            for row in rows
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"surplus rows: {extra[:3]}\nlacking rows: {missing[:3]}"


def run_sql(data_dir, sql):
    """Run a DuckDB query over the directory's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def read_part_lines(directory):
    """Read the lines of a directory's part files without Spark."""
    contents = (
        path.read_bytes().decode() for path in sorted(Path(directory).rglob("part-*"))
    )
    return [line for text in contents for line in text.split("\n")[:-1]]


def read_json_objects(directory):
    """Read the records of a JSON Lines directory without Spark."""
    return [json.loads(line) for line in read_part_lines(directory)]


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[-1] for row in df.select("*", F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def texts(spark, *values):
    """Create a DataFrame with a single ``text`` column."""
    return spark.createDataFrame([(value,) for value in values], "text string")


def physical_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass(frozen=True)
class CallLog:
    """Records categorizer and sender calls in a file, since they run in other processes."""

    path: Path

    def note(self, call):
        with open(self.path, "ab", buffering=0) as log:
            log.write(json.dumps(call._asdict()).encode() + b"\n")

    def all(self):
        return (
            [json.loads(line) for line in self.path.read_text().splitlines()]
            if self.path.exists()
            else []
        )

    def values(self):
        return sorted(value for call in self.all() for value in call["raw_values"])

    def categorizer(self, delegate=RuleCategorizer()):
        return _LoggedCallable(self, delegate)

    def sender(self, delegate=EchoSender()):
        return _LoggedCallable(self, delegate)


@dataclass(frozen=True)
class _LoggedCallable:
    log: CallLog
    answer: object
    model_name: str = "logged"

    def __call__(self, call):
        self.log.note(call)
        return self.answer(call)
