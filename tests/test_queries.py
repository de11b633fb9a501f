"""Check that every query with reference SQL returns exactly the same result as that SQL.

Covers typical data, edge-case data with skew handling and top-k pruning forced on, and empty
tables. Jobs this small are dominated by stage scheduling overhead, so the queries for each
dataset run concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from corate.queries import catalog
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.conftest import force_top_k_pruning, shrink_limits

WITH_SQL = {
    name: query for name, query in catalog().items() if get_reference_sql(query)
}
WITHOUT_SQL = [query for query in catalog().values() if not get_reference_sql(query)]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected SQL comparisons on one dataset and return completed futures by query name."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}

    def compare(query) -> None:
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        if request.param == "odd_dir":
            shrink_limits(patch)
            force_top_k_pruning(patch)
        return {
            name: pool.submit(compare, query)
            for name, query in WITH_SQL.items()
            if f"test_matches_sql[{request.param}-{name}]" in selected_tests
        }


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).dropna().isEmpty()
