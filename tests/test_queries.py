"""Compare each named query with its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farelane.queries import discover_queries
from farelane.statements import get_query_sql
from tests.comparing import assert_same_rows, collect_rows, run_duckdb_query

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Maps each dataset fixture to the SparkSession fixture used to query it.
SESSION_FIXTURE_BY_DATASET = {
    "sample_data": "spark",
    "awkward_data": "contrary_spark",
    "empty_data": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected test cases in a thread pool, since a single query leaves most cores idle."""

    def run_query(name, session, data_dir):
        return collect_rows(QUERIES[name](session, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_query,
                case["name"],
                request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["data"]]),
                request.getfixturevalue(case["data"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_duckdb_query(
        get_query_sql(QUERIES[name]), request.getfixturevalue(data)
    )
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(results, name, data):
    rows = results[name, data].result()
    if name == "approx_distinct_routes":
        assert [tuple(row.values()) for row in rows] == [("all", None, None, 0, 0, 0)]
    else:
        assert rows == []
