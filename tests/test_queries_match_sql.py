"""Tests that each query with a reference SQL statement returns the same rows, on edge-case and sample data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbwatt.queries import get_query_catalog
from kerbwatt.queries.statements import SQL_FILES, load_statement
from tests.support import assert_same_rows, run_sql, sample_dir

QUERIES = get_query_catalog()


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Yield an (actual, expected) future per selected case. Cases run concurrently because their jobs are small."""
    data_dirs = {"odd": odd_dir, "sample": sample_dir("sf0.01")}

    def run_query_and_reference(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow(), run_sql(
            load_statement(name), data_dirs[data]
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params for item in selected if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query_and_reference, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd", "sample"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_FILES])
def test_query_matches_reference_sql(results, name, data):
    actual, expected = results[name, data].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def test_only_queries_without_exact_results_lack_reference_sql():
    assert set(QUERIES) - set(SQL_FILES) == {
        "approx_household_counts",
        "approx_link_agents",
        "approx_mileage_quantiles",
        "area_segments",
        "impute_mileage",
        "plugin_propensity",
        "publish_map_layers",
    }
