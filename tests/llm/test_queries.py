"""Tests that corpus queries with a reference SQL statement return the same rows as DuckDB."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labelmill.llm import queries
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        None,
        "",
        "x" * 100,
        "x" * 100,
        "Menu",
        *(f" Menu\n\nown line {n // 2}\n" for n in range(7)),
    ]
    ids = list(range(len(texts)))
    sites = [None if n % 6 == 5 else f"s{n % 6}" for n in range(len(texts))]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "source": sites}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": sites, "html": texts}),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["generated_dir", "small_dir"])
@pytest.mark.parametrize(
    "statement", [name for name in vars(queries) if name.endswith("_SQL")]
)
def test_query_matches_sql(request, spark, tables, statement):
    data_dir = request.getfixturevalue(tables)
    columns, rows = run_sql(data_dir, getattr(queries, statement))
    result = getattr(queries, statement.removesuffix("_SQL").lower())(spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), rows)
