import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from labelmill.session import build_session
from tests import odd_tables
from tests.helpers import LARGE_DATA_CONF, CallLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        # Allow two attempts per task so tests can simulate a task failure.
        "spark.master": "local[*,2]",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("labelmill-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for a single test."""
    original_conf = {}

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_conf):
    """Force small inputs through the code paths used for large data."""
    for name, value in LARGE_DATA_CONF.items():
        set_conf(name, value)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, since a materialized result's own plan shows only a scan."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def calls(tmp_path):
    """Return a log of the calls made from Spark tasks."""
    return CallLog(tmp_path / "calls.jsonl")


@pytest.fixture(scope="session")
def generated_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)
