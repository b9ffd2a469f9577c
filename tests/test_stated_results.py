"""Tests comparing each named query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chargegap.queries.catalog import get_queries, get_reference_sql
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since small queries mostly wait on Spark."""

    def compare(name, data_dir):
        assert_matches_sql(
            get_queries()[name](spark, data_dir), get_reference_sql()[name], data_dir
        )

    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", get_reference_sql())
@pytest.mark.parametrize("tables", ["medium_data", "odd_data", "empty_data"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", sorted(get_queries().keys() - get_reference_sql().keys())
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_data, name
):
    assert get_queries()[name](spark, empty_data).collect() == []
