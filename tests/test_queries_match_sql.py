"""Tests that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from tillroll.queries.catalog import QUERIES, get_query_sql

# Scenario name -> (Spark session fixture, data directory fixture).
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward_and_split": ("splitting_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def run(query, spark, data_dir):
    return query(spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def results(request):
    """Run the selected queries concurrently, as one query on tiny tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["setup"]): pool.submit(
            run,
            QUERIES[case["name"]],
            *map(request.getfixturevalue, SCENARIOS[case["setup"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SCENARIOS)
@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_reference_sql(request, results, name, setup):
    data_dir = request.getfixturevalue(SCENARIOS[setup][1])
    assert_same_table(
        results[name, setup].result(), run_sql(data_dir, get_query_sql(name))
    )
