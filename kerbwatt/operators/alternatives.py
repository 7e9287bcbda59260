"""Two alternatives to charging near home: driving to a fast charger, and daytime destination charging."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions, RoadAssumptions
from kerbwatt.functions.geometry import POSITION, distance
from kerbwatt.functions.numeric import double
from kerbwatt.operators.demand import public_sessions
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.proximity import nearest_site, prepare_sites
from kerbwatt.operators.relational import add_columns, window_clause, aggregate_by
from kerbwatt.operators.roads import (
    IS_DRIVABLE,
    STEP_BITS,
    driving_distances,
    home_cell_exprs,
)
from kerbwatt.session import run_concurrently

DETOUR_PARTS = {
    "_pp": "p_public",
    "_unrouted": "if(route_m IS NULL, p_public, NULL)",
    "_detour": "p_public * 2 * route_m / 1000",
}
MICROSECONDS_PER_HOUR = 3600 * 10**6


def with_fast_routes(
    vehicles: DataFrame, stations: DataFrame, road_links: DataFrame
) -> DataFrame:
    """Add ``route_m``: the shortest-path distance from each vehicle's home to a fast station, or null if unreachable.

    Homes and stations are snapped to the nearest endpoint of a drivable link, adding the straight-line distance.
    """
    endpoints_expr = "stack(2, from_node, from_x_m, from_y_m, to_node, to_x_m, to_y_m) AS (node, x_m, y_m)"
    junctions = prepare_sites(
        road_links.filter(IS_DRIVABLE).selectExpr(endpoints_expr), None, node="min"
    )
    fast = stations.filter("power_band = 'high'").select("station_id", *POSITION)
    snap_to_network = partial(nearest_site, sites=junctions, id_column="node")
    homes, fast = run_concurrently(
        vehicles.sparkSession, snap_to_network, [vehicles, fast]
    )
    distances = driving_distances(
        fast.filter("node IS NOT NULL").selectExpr("node", "distance_m AS distance"),
        road_links,
    )
    routed = lookup(homes, distances, ["node"], spread_by="vehicle_id")
    return routed.selectExpr(*vehicles.columns, "distance_m + distance AS route_m")


def fast_charging_detour(
    forecast: DataFrame, vehicles: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Sum sessions and round-trip km per area from one year's cohorts with ``DETOUR_PARTS`` and routed vehicles."""
    agg_exprs = {
        name: f"coalesce(sum({public_sessions('bev', suffix, assumptions.charging.grow_sessions)}), 0)"
        for name, suffix in zip(
            ("sessions", "unrouted_sessions", "detour_km"), DETOUR_PARTS
        )
    }
    longest_routes = aggregate_by(
        vehicles,
        ["area_id"],
        longest_route_m="max(route_m) FILTER (WHERE p_public > 0)",
    )
    return aggregate_by(forecast, ["area_id"], **agg_exprs).join(
        longest_routes, "area_id"
    )


def destinations(
    traversals: DataFrame, network: DataFrame, min_hours: float, away_m: float
) -> DataFrame:
    """Find each multi-family agent's longest stop of at least ``min_hours`` and more than ``away_m`` from home.

    A stop is located at the end of the last preceding link with coordinates. Steps are sorted within runs of
    bounded size, then windows over the runs fill in each run's starting position and end time.
    """
    link_end_expr = "if(to_x_m + to_y_m IS NULL, NULL, struct(to_x_m AS x_m, to_y_m AS y_m)) AS link_end"
    steps = lookup(
        traversals.distinct(),
        network.selectExpr("link_id", "km", link_end_expr),
        ["link_id"],
    )
    run_window = window_clause("agent_id", "run_no", order="step_no")
    steps = add_columns(
        add_columns(
            steps,
            run_no=f"shiftright(step_no, {STEP_BITS})",
            began="unix_micros(entered_at)",
        ),
        left_at=f"lead(began) {run_window}",
        place=f"last(link_end, true) {run_window}",
    )
    min_micros = round(min_hours * MICROSECONDS_PER_HOUR)
    stop_expr = "struct(step_no, began, left_at, place, home_x_m, home_y_m)"
    runs = aggregate_by(
        steps,
        ["agent_id", "run_no"],
        km="sum(km)",
        first_at="min_by(began, step_no)",
        last_place="max_by(place, step_no)",
        halts=f"collect_list({stop_expr}) FILTER (WHERE is_mud = 1 AND (left_at IS NULL OR left_at - began >= {min_micros}))",
    )
    preceding_window = window_clause(
        "agent_id", order="run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    runs = add_columns(
        runs,
        vehicle_km=f"sum(km) {window_clause('agent_id')}",
        next_run_at=f"lead(first_at) {window_clause('agent_id', order='run_no')}",
        earlier_place=f"last(last_place, true) {preceding_window}",
    )
    stops = add_columns(
        runs.selectExpr("* EXCEPT (halts)", "inline(halts)"),
        parked="coalesce(left_at, next_run_at) - began",
        spot="coalesce(place, earlier_place)",
    )
    home_distance = distance(("spot.x_m", "spot.y_m"), ("home_x_m", "home_y_m"))
    longest_stops = aggregate_by(
        stops.filter(f"parked >= {min_micros} AND {home_distance} > {double(away_m)}"),
        ["agent_id"],
        stop="min_by(struct(spot.x_m, spot.y_m, parked, vehicle_km), struct(-parked, step_no))",
    )
    hours_expr = f"stop.parked / {MICROSECONDS_PER_HOUR} AS parked_hours"
    return longest_stops.selectExpr(
        "agent_id", "stop.x_m", "stop.y_m", hours_expr, "stop.vehicle_km"
    )


def destination_potential(
    stops: DataFrame, roads: RoadAssumptions = DEFAULT.roads
) -> DataFrame:
    """Aggregate ``destinations`` and their walk coverage by grid cell."""
    return aggregate_by(
        add_columns(stops, **home_cell_exprs(*POSITION, roads)),
        ["cell_x", "cell_y"],
        agents="count(*)",
        parked_hours="sum(parked_hours)",
        vehicle_km="coalesce(sum(vehicle_km), 0)",
        covered_agents="count_if(covered = 1)",
        covered_km="coalesce(sum(covered * vehicle_km), 0)",
    )
