"""Walking access to public chargers and site selection for new ones. Distances are Euclidean."""

from __future__ import annotations

import itertools
from dataclasses import replace

from pyspark.sql import DataFrame

from kerbwatt.functions.geometry import HAS_POSITION, POSITION, cell, distance
from kerbwatt.functions.numeric import double, explode_ints
from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators.graphs import connected_components
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.proximity import (
    Sites,
    nearest_site,
    prepare_sites,
    within_reach,
)
from kerbwatt.operators.relational import add_columns, union_by_name, aggregate_by
from kerbwatt.sources.store import materialize

# Grid cell id = column * CELLS_PER_COLUMN + row.
CELLS_PER_COLUMN = 2**32


def station_sites(stations: DataFrame, radius_m: float | None) -> Sites:
    """Prepare ``station_summary`` for searches within ``radius_m``, or at any distance if it is ``None``."""
    return prepare_sites(
        add_columns(stations, stations="1L"), radius_m, stations="sum", station_id="min"
    )


def walk_coverage(homes: DataFrame, sites: Sites) -> DataFrame:
    """Add ``stations_in_reach``, ``nearest_m`` and ``covered``, all null for homes without coordinates."""
    return within_reach(homes, sites, nearest=True).selectExpr(
        *homes.columns,
        f"if({HAS_POSITION}, coalesce(stations, 0), NULL) AS stations_in_reach",
        "nearest_m",
        "int(stations_in_reach > 0) AS covered",
    )


def with_nearest_station(homes: DataFrame, sites: Sites) -> DataFrame:
    """Add the nearest ``station_id`` and its ``distance_m``."""
    return nearest_site(homes, sites, "station_id")


def walk_zones(stations: DataFrame, walk_m: float) -> DataFrame:
    """Cluster stations into zones: the connected components of intersecting ``walk_m`` buffers.

    Grid cells are small enough that all stations in a cell are connected. The graph therefore uses cells
    as nodes, and an edge needs only one nearby station pair rather than all of them.
    """
    max_distance_m = 2 * walk_m
    cell_size_m = 0.7 * max_distance_m
    cell_id = (
        f"{cell('x_m', cell_size_m)} * {CELLS_PER_COLUMN} + {cell('y_m', cell_size_m)}"
    )
    station_cells = stations.filter(HAS_POSITION).selectExpr(
        "station_id", *POSITION, "outlets", f"{cell_id} AS node"
    )
    station_cells = materialize(station_cells, "stations")

    sites = prepare_sites(station_cells, max_distance_m, by=["node"])
    offsets = (
        dx * CELLS_PER_COLUMN + dy
        for dx, dy in itertools.product(range(-2, 3), repeat=2)
    )
    exploded_sites = add_columns(
        sites.rows, step=explode_ints(offset for offset in offsets if offset > 0)
    )
    probes = exploded_sites.selectExpr(
        "node AS own_node", "node + step AS node", *POSITION
    )
    edges = within_reach(probes, sites, nearest=True).filter("nearest_m IS NOT NULL")
    components = connected_components(edges.selectExpr("own_node AS a", "node AS b"))

    station_zones = add_columns(
        lookup(station_cells, components, ["node"]), zone="coalesce(component, node)"
    )
    agg_exprs = {
        "zone_id": "min(station_id)",
        "zone_stations": "count(*)",
        "zone_outlets": "sum(outlets)",
    }
    zone_totals = aggregate_by(station_zones, ["zone"], **agg_exprs)
    return lookup(station_zones, zone_totals, ["zone"], "inner").selectExpr(
        "station_id", *POSITION, *agg_exprs
    )


def charger_siting(uncovered: DataFrame, walk_m: float, picks: int) -> DataFrame:
    """Greedily select up to ``picks`` homes per municipality with the most ``uncovered`` residents within ``walk_m``.

    Every home is scored once. Each selection then updates only the scores within ``2 * walk_m`` of it, and all
    municipalities are processed in parallel.
    """
    if picks < 1:
        raise ValueError("picks must be at least 1")
    location_columns = ["municipality_id", *POSITION]
    residents = uncovered.selectExpr(
        f"{extract_municipality_code()} AS municipality_id",
        *POSITION,
        "1L AS residents",
    )
    homes = prepare_sites(residents, walk_m, by=["municipality_id"], residents="sum")
    candidates = within_reach(
        homes.rows.selectExpr(*location_columns, "residents AS living_here"), homes
    )
    candidates = candidates.withColumnRenamed("residents", "score")

    selected_sites = []
    for round_no in range(1, picks + 1):
        candidates = materialize(candidates, "candidates")
        best_sites = aggregate_by(
            candidates,
            ["municipality_id"],
            pick="min(struct(-score AS loss, x_m, y_m))",
        )
        selected_sites.append(add_columns(best_sites, round_no=str(round_no)))
        if round_no < picks:
            candidates = _remove_served_homes(candidates, best_sites, homes)
    return union_by_name(selected_sites).selectExpr(
        "municipality_id",
        "round_no",
        "pick.x_m",
        "pick.y_m",
        "-pick.loss AS newly_covered",
    )


def _remove_served_homes(
    candidates: DataFrame, best_sites: DataFrame, homes: Sites
) -> DataFrame:
    """Drop homes served by the selected sites and subtract their residents from nearby candidates' scores."""
    columns = ["municipality_id", *POSITION, "living_here"]
    dist = distance(POSITION, ("pick.x_m", "pick.y_m"))
    # The margin allows for floating-point error in the triangle inequality.
    walk_radius = double(homes.radius_m)
    rescore_radius = double(2.001 * homes.radius_m)
    joined = lookup(candidates, best_sites, ["municipality_id"], "inner")
    served = joined.filter(f"{dist} <= {walk_radius}").selectExpr(
        "municipality_id", *POSITION, "living_here AS residents"
    )
    nearby = joined.filter(
        f"{dist} > {walk_radius} AND {dist} <= {rescore_radius}"
    ).selectExpr(*columns, "score")
    unaffected = joined.filter(f"{dist} > {rescore_radius}").selectExpr(
        *columns, "score"
    )
    rescored = within_reach(nearby, replace(homes, rows=served))
    return unaffected.unionByName(
        rescored.selectExpr(*columns, "score - coalesce(residents, 0) AS score")
    )
