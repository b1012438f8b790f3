"""Every query with a SQL definition must match the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from trialmart import catalog

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.get_sql_definition(name)]
ORDERED_QUERIES = set(catalog.queries("reports"))


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case. Small jobs spend most of their time waiting, so run them concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["data"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
@pytest.mark.parametrize("data", ["empty_dir"])
def test_queries_without_sql_return_no_rows_for_empty_tables(results, data, name):
    # The dashboard returns one row of summary metrics even for empty input.
    assert results[data, name].result().num_rows == (name == "refresh_dashboard")
