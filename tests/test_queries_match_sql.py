"""Tests that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

import importlib
import pkgutil
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from labelmill import queries
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, run_sql

#: Maps each dataset fixture name to the Spark session config used to read it.
DATASETS = {
    "generated_dir": {},
    "odd_dir": LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, sql in vars(module).items():
            if name.endswith("_SQL"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module", params=list(DATASETS))
def runs(request, spark):
    """Yield the dataset directory and a future per selected query, run concurrently since planning dominates runtime."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for name, value in DATASETS[request.param].items():
        session.conf.set(name, value)

    thread_state = threading.local()
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if request.param == "odd_dir":
            getattr(thread_state, "plans", []).append(
                writer._df._jdf.queryExecution().sparkPlan().toString()
            )
        original_write(writer, *args, **kwargs)

    def run_query(query):
        thread_state.plans = []
        result_df = query(session, data_dir)
        rows = result_df.collect()
        return (
            result_df.columns,
            rows,
            "".join(thread_state.plans)
            + result_df._jdf.queryExecution().executedPlan().toString(),
        )

    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_queries = [
        params["query"] for params in test_params if params["runs"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield data_dir, {
            query: pool.submit(run_query, query) for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_sql(runs, query, sql):
    data_dir, futures = runs
    expected_columns, expected_rows = run_sql(data_dir, sql)
    columns, rows, plan = futures[query].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]
