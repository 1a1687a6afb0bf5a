"""Test that every named query with reference SQL matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from outlay.queries.catalog import discover_queries
from tests.compare import assert_same_as_sql, get_reference_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        result = QUERIES[name](spark.newSession(), data_dir)
        assert_same_as_sql(result, get_reference_sql(name), data_dir)

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[name, tables].result()
