"""Exact distance searches between large sets of points and sites, both with ``x_m`` and ``y_m``.

Every search starts as a grid join: each distinct position is compared with the sites around its square tile.
Only unresolved positions need further work. Those in dense tiles use ``tiles.DualTreeTraversal``, and
in an unbounded search, those with no nearby site are retried with a larger radius.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from kerbwatt.functions.geometry import HAS_POSITION, POSITION
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.relational import union_by_name, aggregate_by
from kerbwatt.operators.tiles import (
    TILE_COLUMNS,
    DualTreeTraversal,
    Sites,
    replicate_sites_to_tiles,
    grid_level_for_distance,
    join_sites_in_range,
    grid_cell_exprs,
)
from kerbwatt.sources.store import materialize

# A tile with more candidate sites than this is subdivided.
CROWDED_SITES = 1024
# Radii tried by an unbounded search before it falls back to one covering all remaining positions and sites.
SEARCH_RADII_M = (2000.0, 32_000.0)


def prepare_sites(
    rows: DataFrame, radius_m: float | None, by: Sequence[str] = (), **agg_funcs: str
) -> Sites:
    """Materialize one row per position, for searches within ``radius_m`` (unbounded if ``None``).

    ``agg_funcs`` maps each value column to its aggregate function (``sum``, ``min``, ``max`` or ``bit_or``).
    The ``by`` columns are additional join keys between points and sites. Rows without a position are ignored.
    """
    agg_exprs = {
        column: f"{function}({column})" for column, function in agg_funcs.items()
    }
    valid_sites = rows.filter(HAS_POSITION).selectExpr(*by, *POSITION, *agg_funcs)
    unique_sites = materialize(
        (
            aggregate_by(valid_sites, [*by, *POSITION], **agg_exprs)
            if agg_exprs
            else valid_sites.distinct()
        ),
        "sites",
    )
    return Sites(unique_sites, radius_m, tuple(by), agg_exprs)


def within_reach(points: DataFrame, sites: Sites, nearest: bool = False) -> DataFrame:
    """Add the aggregated values of the sites within the radius (inclusive), and optionally ``nearest_m``.

    They are null if no site is in range. ``points`` is read twice, so materialize it if it is expensive to compute.
    """
    pairs = _pairs_in_reach(
        _distinct_positions(points, sites),
        sites,
        count=bool(sites.totals),
        nearest=nearest,
    )
    agg_exprs = {
        **sites.totals,
        **({"nearest_m": "min(distance_m)"} if nearest else {}),
    }
    return _join_search_results(
        points, aggregate_by(pairs, sites.place, **agg_exprs), sites
    )


def nearest_site(points: DataFrame, sites: Sites, id_column: str) -> DataFrame:
    """Add the nearest site's id and ``distance_m``. The id must be aggregated with ``min``; ties go to the lowest id.

    Both are null if no site is in range. ``points`` is read twice, so materialize it if it is expensive to compute.
    """

    def find_nearest(positions: DataFrame, radius_m: float) -> DataFrame:
        pairs = _pairs_in_reach(
            positions, replace(sites, radius_m=radius_m), count=False, nearest=True
        )
        nearest = aggregate_by(
            pairs, sites.place, best=f"min(struct(distance_m, {id_column}))"
        )
        return nearest.selectExpr(*sites.place, f"best.{id_column}", "best.distance_m")

    if sites.radius_m is not None:
        return _join_search_results(
            points,
            find_nearest(_distinct_positions(points, sites), sites.radius_m),
            sites,
        )
    unmatched = materialize(_distinct_positions(points, sites), "positions")
    matched_dfs = []
    for radius_m in (*SEARCH_RADII_M, None):
        matches = find_nearest(
            unmatched, radius_m or _max_search_radius(unmatched, sites)
        )
        results = materialize(unmatched.join(matches, sites.place, "left"), "ring")
        matched_dfs.append(results.filter("distance_m IS NOT NULL"))
        if (
            unmatched := results.filter("distance_m IS NULL").select(*sites.place)
        ).isEmpty():
            break
    return _join_search_results(points, union_by_name(matched_dfs), sites)


def _distinct_positions(points: DataFrame, sites: Sites) -> DataFrame:
    return points.filter(HAS_POSITION).select(*sites.place).distinct()


def _join_search_results(
    points: DataFrame, found: DataFrame, sites: Sites
) -> DataFrame:
    """Join the per-position search results back to the points."""
    joined = lookup(points, found, sites.place, spread_by=", ".join(points.columns))
    return joined.selectExpr(*points.columns, *found.columns[len(sites.place) :])


def _max_search_radius(positions: DataFrame, sites: Sites) -> float:
    """Return an upper bound on the distance between any position and any site."""
    coordinates = union_by_name(df.select(*POSITION) for df in (positions, sites.rows))
    return coordinates.selectExpr(
        "1.5 * greatest(1D, max(x_m) - min(x_m), max(y_m) - min(y_m))"
    ).first()[0]


def _pairs_in_reach(
    positions: DataFrame, sites: Sites, count: bool, nearest: bool
) -> DataFrame:
    """Return the position-site pairs needed to ``count`` the sites in range, find the ``nearest``, or both."""
    level = grid_level_for_distance(sites.radius_m)
    tile_keys = [*sites.by, *TILE_COLUMNS]
    candidates = replicate_sites_to_tiles(sites, level)
    dense_tiles = aggregate_by(candidates, tile_keys, sites="count(*)").filter(
        f"sites > {CROWDED_SITES}"
    )
    if dense_tiles.isEmpty():
        return join_sites_in_range(positions, candidates, sites, level)
    dense_tiles = materialize(dense_tiles, "crowded")
    positions = materialize(positions, "positions")
    dense_positions = (
        positions.selectExpr("*", *grid_cell_exprs("tile", level))
        .join(dense_tiles, tile_keys, "semi")
        .select(*sites.place)
    )
    dense_sites = candidates.join(dense_tiles, tile_keys, "semi").selectExpr(
        *sites.by, "site_x AS x_m", "site_y AS y_m", *sites.totals
    )
    dense_pairs = DualTreeTraversal(
        dense_positions, replace(sites, rows=dense_sites.distinct()), count, nearest
    ).pairs_in_reach()
    return union_by_name(
        [
            join_sites_in_range(
                positions, candidates.join(dense_tiles, tile_keys, "anti"), sites, level
            ),
            dense_pairs,
        ]
    )
