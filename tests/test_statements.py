"""Test that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linepulse.catalog import all_queries
from linepulse.statements import has_statement
from tests.compare import assert_same_rows, run_statement

QUERIES = all_queries()

# A streaming consumer must return the same rows as the batch query over the same records.
STATEMENT_TO_QUERY = {
    "vehicle_positions_stream": "vehicle_positions",
    "trip_updates_stream": "trip_updates",
    "service_alerts_stream": "service_alerts",
    "weather_stream": "weather_readings",
    "combined_feed_stream": "combined_feed",
    **{name: name for name in QUERIES if has_statement(name)},
}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir):
    return {"sample": f"{data_root}/sf0.01", "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Small queries leave cores idle, so run them in parallel."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENT_TO_QUERY)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_statement(folders[tables], STATEMENT_TO_QUERY[name])
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(results[name, tables].result(), expected)
