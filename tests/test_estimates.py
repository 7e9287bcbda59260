"""Test sketch-based estimates against exact results."""

import math

import pytest

from kerbwatt.operators import sketches
from kerbwatt.queries.registers import approx_household_counts, approx_mileage_quantiles
from kerbwatt.queries.roads import approx_link_agents
from kerbwatt.queries.statements import load_statement
from tests.support import run_sql, sample_dir, collect_sorted


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def pair_with_exact_rows(approx_df, statement_name, input_dir, *key_columns):
    """Pair each approximate row with the exact row that has the same key."""
    approx, exact = (
        {tuple(row[column] for column in key_columns): row for row in table.to_pylist()}
        for table in (
            approx_df.toArrow(),
            run_sql(load_statement(statement_name), input_dir),
        )
    )
    assert approx.keys() == exact.keys()
    return [(approx[key], exact[key]) for key in exact]


def assert_close_counts(pairs, column):
    errors = [
        (abs(approx[column] - exact[column]), exact[column]) for approx, exact in pairs
    ]
    assert all(
        error <= max(0.15 * exact_count, 3) and (exact_count or not error)
        for error, exact_count in errors
    )
    assert sum(
        error > max(0.05 * exact_count, 2) for error, exact_count in errors
    ) <= math.ceil(len(errors) / 100)


def test_agents_per_link(spark, folder):
    pairs = pair_with_exact_rows(
        approx_link_agents(spark, folder), "exact_link_agents", folder, "link_id"
    )
    for column in ("agents", "mud_agents"):
        assert_close_counts(pairs, column)


def test_agents_per_link_at_high_cardinality(spark):
    traversals_df = spark.range(600_000).selectExpr(
        "id % 200000 AS agent_id", "1 AS link_id", "0 AS is_mud"
    )
    assert collect_sorted(sketches.estimate_agents_per_link(traversals_df)) == [
        (1, pytest.approx(200_000, rel=0.05), 0)
    ]


def test_household_counts_at_each_geo_level(spark, folder):
    pairs = pair_with_exact_rows(
        approx_household_counts(spark, folder),
        "exact_household_counts",
        folder,
        "geo_level",
        "geo_id",
    )
    assert all(approx["residents"] == exact["residents"] for approx, exact in pairs)
    for column in ("households", "properties"):
        assert_close_counts(pairs, column)


def test_mileage_quantile_rank_error_is_within_one_percent(spark, folder):
    approx_df = approx_mileage_quantiles(spark, folder)
    for approx, exact in pair_with_exact_rows(
        approx_df, "sorted_mileage", folder, "municipality_id", "powertrain"
    ):
        values, n = exact["km"], len(exact["km"])
        assert approx["n"] == n
        for percentile in sketches.PERCENTILES:
            lower_bound = values[max(1, math.floor((percentile - 1) / 100 * n)) - 1]
            upper_bound = values[min(n, math.ceil((percentile + 1) / 100 * n) + 1) - 1]
            assert (
                lower_bound - 1e-6 <= approx[f"p{percentile}_km"] <= upper_bound + 1e-6
            )
