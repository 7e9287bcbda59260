"""Tests that check proximity searches against brute-force pairwise distances."""

import numpy as np
import pytest

from kerbwatt.operators import proximity
from kerbwatt.operators.proximity import nearest_site, prepare_sites, within_reach
from kerbwatt.operators.tiles import DualTreeTraversal
from kerbwatt.queries import chargers
from kerbwatt.queries.statements import load_statement
from tests.support import arrow, assert_same_rows, create_df, run_sql, collect_sorted

POINTS_SCHEMA = "id BIGINT, x_m DOUBLE, y_m DOUBLE"
SITES_SCHEMA = "site BIGINT, x_m DOUBLE, y_m DOUBLE, weight BIGINT"


def generate_points(seed, cluster_size):
    """Generate a grid with many distance ties, sparse points, distant outliers and dense clusters."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [
            rng.integers(-25, 25, (150, 2)) * 80.0,
            rng.uniform(-50_000, 50_000, (60, 2)),
            rng.normal([-3e6, 7e6], 900, (3, 2)),
            rng.uniform(0, 500, (cluster_size, 2)),
            rng.normal(-700, 1e-7, (cluster_size // 10, 2)),
        ]
    )


@pytest.fixture
def descents(monkeypatch):
    """Record the input positions of each dual-tree traversal."""
    traversal_inputs = []
    original_pairs_in_reach = DualTreeTraversal.pairs_in_reach

    def traversal_spy(traversal):
        traversal_inputs.append(collect_sorted(traversal.points, "x_m", "y_m"))
        return original_pairs_in_reach(traversal)

    monkeypatch.setattr(DualTreeTraversal, "pairs_in_reach", traversal_spy)
    return traversal_inputs


def build_proximity_data(spark, cluster_size):
    homes = generate_points(1, cluster_size)
    stations = generate_points(2, cluster_size)
    points_df = create_df(
        spark, POINTS_SCHEMA, [(i, *xy) for i, xy in enumerate(homes)]
    )
    sites_df = create_df(
        spark,
        SITES_SCHEMA,
        [(i, *xy, 1 + i % 3) for i, xy in enumerate(stations)] + [(-1, None, 0, 1)],
    )
    return (
        points_df,
        sites_df,
        np.sqrt(((homes[:, None] - stations[None]) ** 2).sum(axis=2)),
    )


@pytest.mark.parametrize("crowd", [0, 1500])
def test_radius_search_returns_aggregates_and_nearest_distance(spark, crowd, descents):
    points_df, sites_df, distances = build_proximity_data(spark, crowd)
    sites = prepare_sites(sites_df, 400, weight="sum", site="min")
    assert (distances == 400).any()
    expected = [
        (
            (i, (1 + site_ids % 3).sum(), site_ids.min(), row.min())
            if len(site_ids := np.flatnonzero(row <= 400))
            else {"id": i}
        )
        for i, row in enumerate(distances)
    ]
    assert_same_rows(
        within_reach(points_df, sites, nearest=True).drop("x_m", "y_m"),
        arrow("id BIGINT, weight BIGINT, site BIGINT, nearest_m DOUBLE", expected),
    )
    assert bool(descents) == bool(crowd)


def test_tree_traversal_runs_only_for_positions_in_dense_tiles(spark, descents):
    dense_sites = [
        (i, 200 + i % 40, 200 + i // 40, 1) for i in range(proximity.CROWDED_SITES + 1)
    ]
    sites = prepare_sites(
        create_df(spark, SITES_SCHEMA, [*dense_sites, (-1, 9000, 0, 1)]),
        400,
        weight="sum",
    )
    points_df = create_df(
        spark,
        POINTS_SCHEMA,
        [(1, 210, 210), (2, 210, 210), (3, 9000, 400), (4, 5000, 0)],
    )
    assert collect_sorted(within_reach(points_df, sites), "id", "weight") == [
        (1, len(dense_sites)),
        (2, len(dense_sites)),
        (3, 1),
        (4, None),
    ]
    assert descents == [[(210, 210)]]


def test_search_radius_expands_only_for_unmatched_positions(spark, monkeypatch):
    search_inputs = []
    original_search = proximity._pairs_in_reach

    def search_spy(positions, sites, **kwargs):
        search_inputs.append([x for (x,) in collect_sorted(positions, "x_m")])
        return original_search(positions, sites, **kwargs)

    monkeypatch.setattr(proximity, "_pairs_in_reach", search_spy)
    sites = prepare_sites(
        create_df(spark, SITES_SCHEMA, [(7, 0, 0, 1), (8, 1000, 0, 1)]),
        None,
        site="min",
    )
    nearest_df = nearest_site(
        create_df(spark, POINTS_SCHEMA, [(1, 100, 0), (2, -9000, 0), (3, 1e9, 0)]),
        sites,
        "site",
    )
    assert collect_sorted(nearest_df, "id", "site", "distance_m") == [
        (1, 7, 100),
        (2, 7, 9000),
        (3, 8, 1e9 - 1000),
    ]
    assert search_inputs == [[-9000, 100, 1e9], [-9000, 1e9], [1e9]]


@pytest.mark.parametrize("radius", [400, None])
@pytest.mark.parametrize("crowd", [0, 1500])
def test_nearest_site_breaks_ties_by_lowest_id(spark, crowd, radius):
    points_df, sites_df, distances = build_proximity_data(spark, crowd)
    expected = [
        (i, row.argmin(), row.min()) if row.min() <= (radius or np.inf) else {"id": i}
        for i, row in enumerate(distances)
    ]
    assert_same_rows(
        nearest_site(
            points_df, prepare_sites(sites_df, radius, site="min"), "site"
        ).drop("x_m", "y_m"),
        arrow("id BIGINT, site BIGINT, distance_m DOUBLE", expected),
    )


@pytest.mark.parametrize("stations", [[], [(9, 0, 0, 1)]])
def test_nearest_site_keeps_points_with_null_coordinates_or_no_match(spark, stations):
    points_df = create_df(
        spark, POINTS_SCHEMA, [(1, None, 0), (2, 0, None), (3, -240, 320)]
    )
    nearest_df = nearest_site(
        points_df,
        prepare_sites(create_df(spark, SITES_SCHEMA, stations), None, site="min"),
        "site",
    )
    expected_row = (3, 9, 400) if stations else (3, None, None)
    assert collect_sorted(nearest_df, "id", "site", "distance_m") == [
        (1, None, None),
        (2, None, None),
        expected_row,
    ]


@pytest.mark.parametrize("name", ["charger_walk_zones", "charger_siting"])
def test_zones_and_siting_match_sql_with_forced_tree_traversal(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(proximity, "CROWDED_SITES", 0)
    assert_same_rows(
        getattr(chargers, name)(spark, odd_dir), run_sql(load_statement(name), odd_dir)
    )
