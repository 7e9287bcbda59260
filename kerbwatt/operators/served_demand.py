"""Estimate the public charging demand that existing chargers or electric roads could serve.

Coverage is an additional per-vehicle weight, aggregated by cohort like the parking and dwelling weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, RoadAssumptions
from kerbwatt.functions.formulas import DAYS_PER_YEAR
from kerbwatt.functions.geometry import POSITION
from kerbwatt.functions.numeric import explode_ints
from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators.demand import distance_sums, plugin_energy
from kerbwatt.operators.fleet import COHORT
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.relational import add_columns, window_clause, aggregate_by
from kerbwatt.operators.roads import home_cell_exprs

PUBLIC_WEIGHTS = {"_pp": "p_public"}
UNCOVERED_WEIGHTS = {**PUBLIC_WEIGHTS, "_uncovered": "if(covered = 0, p_public, NULL)"}
REPLACEABLE_WEIGHTS = {
    "_mud": "is_mud",
    "_mud_pp": "is_mud * p_public",
    "_replaceable": "is_mud * p_public * energy_coverage",
}


def _sum_or_zero(expression: str) -> str:
    return f"coalesce(sum({expression}), 0)"


def uncovered_demand(projected_cohorts: DataFrame) -> DataFrame:
    """Sum publicly parked vehicles and their energy by area, from one year of cohorts with ``UNCOVERED_WEIGHTS``."""
    return aggregate_by(
        projected_cohorts.filter("area_id IS NOT NULL"),
        ["area_id"],
        parked_public=_sum_or_zero("n_pp"),
        parked_uncovered=_sum_or_zero("n_uncovered"),
        kwh_pp=_sum_or_zero(plugin_energy("_pp")),
        kwh_uncovered=_sum_or_zero(plugin_energy("_uncovered")),
    )


def top_underserved(uncovered: DataFrame, top_n: int) -> DataFrame:
    """Return each municipality's ``top_n`` areas by uncovered energy, with their share of its total.

    The rank uses a separate window so that Spark can keep only each task's top rows before the shuffle.
    """
    rounded_kwh = "round(kwh_uncovered, 3)"
    areas = add_columns(
        uncovered.filter(f"{rounded_kwh} > 0"),
        municipality_id=extract_municipality_code(),
    )
    ranked = add_columns(
        areas,
        area_rank=f"row_number() {window_clause('municipality_id', order=f'{rounded_kwh} DESC, area_id')}",
    )
    totals = aggregate_by(
        areas, ["municipality_id"], municipal_kwh="sum(kwh_uncovered)"
    )
    top_areas = ranked.filter(f"area_rank <= {top_n}").join(totals, "municipality_id")
    return top_areas.selectExpr(
        "municipality_id",
        "area_rank",
        "area_id",
        "kwh_uncovered",
        "kwh_uncovered / municipal_kwh AS municipal_share",
    )


def aggregate_station_cohorts(vehicles: DataFrame) -> DataFrame:
    """Aggregate the vehicles that have a ``station_id`` by station and cohort."""
    assigned_vehicles = vehicles.filter("station_id IS NOT NULL")
    return aggregate_by(
        assigned_vehicles,
        ["station_id", *COHORT],
        vehicles="count(*)",
        **distance_sums(PUBLIC_WEIGHTS),
    )


def catchment_demand(
    station_cohorts: DataFrame, stations: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compute the load per station and year from ``aggregate_station_cohorts`` output projected over ``years``."""
    station_load = aggregate_by(
        station_cohorts,
        ["station_id", "calendar_year"],
        vehicles="sum(vehicles)",
        kwh_per_day=f"sum({plugin_energy('_pp')}) / {DAYS_PER_YEAR}",
    )
    station_years = add_columns(stations, calendar_year=explode_ints(years)).join(
        station_load, ["station_id", "calendar_year"], "left"
    )
    return station_years.fillna(0, ["vehicles", "kwh_per_day"]).selectExpr(
        *station_load.columns, "try_divide(kwh_per_day, 24 * total_kw) AS utilisation"
    )


def with_road_coverage(
    vehicles: DataFrame, coverage: DataFrame, roads: RoadAssumptions = DEFAULT.roads
) -> DataFrame:
    """Add the ``energy_coverage`` of each vehicle's home grid cell."""
    cell_exprs = home_cell_exprs(*POSITION, roads)
    cell_coverage = coverage.selectExpr(*cell_exprs, "energy_coverage")
    return lookup(
        add_columns(vehicles, **cell_exprs),
        cell_coverage,
        list(cell_exprs),
        spread_by="vehicle_id",
    )


def replaceable_demand(projected_cohorts: DataFrame) -> DataFrame:
    """Sum multi-family public charging energy by area and year, from cohorts with ``REPLACEABLE_WEIGHTS``."""
    area_totals = aggregate_by(
        projected_cohorts.filter("area_id IS NOT NULL AND n_mud > 0"),
        ["area_id", "calendar_year"],
        kwh_pp=_sum_or_zero(plugin_energy("_mud_pp")),
        replaceable_kwh=_sum_or_zero(plugin_energy("_replaceable")),
    )
    return add_columns(
        area_totals, replaceable_share="if(kwh_pp > 0, replaceable_kwh / kwh_pp, NULL)"
    )
