"""Tests comparing each packaged exact-result query with its DuckDB reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlake.catalog import QUERIES
from orderlake.duckdb_sql import has_sql, build_query_sql
from tests.checks import assert_matches_sql, physical_plan

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


def check(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, build_query_sql(query), data_dir)
    assert not UNSCALABLE_OPERATORS.search(physical_plan(result_df))


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    """Yield a future per selected test, run concurrently because each leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(check, spark, name, folders[dataset])
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["archived", "odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if has_sql(query)]
)
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
