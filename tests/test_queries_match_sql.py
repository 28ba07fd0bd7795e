"""Check that every named query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loanloom.plans.catalog import QUERIES, get_equivalent_sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates runtime on small tables."""

    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir),
            get_equivalent_sql(name),
            data_dir,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_equivalent_sql(name)])
def test_query_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()
