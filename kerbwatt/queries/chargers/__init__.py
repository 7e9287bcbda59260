"""Queries on existing public chargers: locations, coverage and supply gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.functions.geometry import POSITION
from kerbwatt.operators import (
    access,
    alternatives,
    demand,
    evidence,
    outlets,
    people,
    reports,
    roads,
    served_demand,
)
from kerbwatt.plans.model import FleetModel, PlanningModel
from kerbwatt.plans.publish import MAP_YEARS
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import TableStore, materialize


def station_summary(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Build the map's charger layer: stations open as of ``snapshot_date``, with their outlets and power."""
    records_df = Inputs(spark, input_dir)["outlet_records"]
    return outlets.station_summary(
        records_df, snapshot_date or assumptions.chargers.snapshot_date
    )


def outlet_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the charger feed as validity periods per outlet to support point-in-time supply queries."""
    history_df = outlets.outlet_history(Inputs(spark, input_dir)["outlet_records"])
    return TableStore(spark, output_dir).replace("outlet_history", history_df)


def supply_by_year(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each area's public charging supply in service at the end of every past year."""
    history_df = outlets.outlet_history(Inputs(spark, input_dir)["outlet_records"])
    stations_df = outlets.stations_by_year(
        history_df, assumptions.chargers.snapshot_date.year - 1
    )
    return outlets.area_supply(stations_df, ["calendar_year"])


def charger_walk_coverage(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each resident's coverage flag and the number of public stations within a five-minute walk."""
    sites_df = access.station_sites(
        station_summary(spark, input_dir, assumptions), assumptions.chargers.walk_m
    )
    return access.walk_coverage(Inputs(spark, input_dir)["residence"], sites_df).drop(
        *POSITION
    )


def nearest_station(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Find each resident's nearest public station, with no distance limit."""
    sites_df = access.station_sites(
        station_summary(spark, input_dir, assumptions), radius_m=None
    )
    homes_df = Inputs(spark, input_dir)["residence"].selectExpr("person_id", *POSITION)
    return access.with_nearest_station(homes_df, sites_df).drop(*POSITION)


def charger_walk_zones(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Build the map's coverage zones: connected components of stations with overlapping walking radii."""
    return access.walk_zones(
        station_summary(spark, input_dir, assumptions), assumptions.chargers.walk_m
    )


def charger_siting(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    picks: int = 5,
) -> DataFrame:
    """Select new sites per municipality that bring the most uncovered residents of flats within walking distance."""
    inputs = Inputs(spark, input_dir)
    walk_m = assumptions.chargers.walk_m
    in_flats_df = (
        people.describe_dwellings(inputs["housing"])
        .filter("in_flat")
        .select("person_id")
        .distinct()
    )
    sites_df = access.station_sites(
        station_summary(spark, input_dir, assumptions), walk_m
    )
    residents_df = materialize(
        inputs["residence"]
        .filter("area_id IS NOT NULL")
        .join(in_flats_df, "person_id"),
        "residents",
    )
    return access.charger_siting(
        access.walk_coverage(residents_df, sites_df).filter("covered = 0"),
        walk_m,
        picks,
    )


def charging_supply_gap(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Compare each area's forecast public charging demand with its current supply."""
    forecast_df, stations_df = PlanningModel(
        Inputs(spark, input_dir), assumptions
    ).together("area_forecast", "stations")
    return reports.supply_gap(
        reports.daily_demand(forecast_df), outlets.area_supply(stations_df)
    )


def outlets_needed(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    utilisation: float = 0.25,
    outlet_kw: float = 11,
) -> DataFrame:
    """Estimate additional outlets needed per area and year. ``utilisation`` is the share of the day at full power."""
    return reports.outlets_needed(
        charging_supply_gap(spark, input_dir, assumptions), utilisation, outlet_kw
    )


def fast_charging_detour(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    year: int = 2035,
) -> DataFrame:
    """Estimate annual detour distance per area if publicly parked battery-electric vehicles used only fast stations."""
    model = PlanningModel(
        Inputs(spark, input_dir), assumptions, carry=POSITION, keep=["driven"]
    )
    routed_df = alternatives.with_fast_routes(
        *model.with_trends("driven", "stations"), model.inputs["road_links"]
    )
    vehicles_df = materialize(routed_df, "routed")
    cohorts_df = demand.sum_cohorts(vehicles_df, assumptions, alternatives.DETOUR_PARTS)
    return alternatives.fast_charging_detour(
        model.project(model.localize(cohorts_df), [year]), vehicles_df, assumptions
    )


def destination_charging_potential(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    min_hours: float = 4,
    away_m: float = 1000,
) -> DataFrame:
    """Find multi-family households' long stops away from home and estimate the driving chargers there could serve."""
    inputs = Inputs(spark, input_dir)
    network_df = roads.build_road_network(inputs["road_links"], assumptions.roads)
    stops_df = materialize(
        alternatives.destinations(inputs["traversals"], network_df, min_hours, away_m),
        "destinations",
    )
    sites_df = access.station_sites(
        station_summary(spark, input_dir, assumptions), assumptions.chargers.walk_m
    )
    return alternatives.destination_potential(
        access.walk_coverage(stops_df, sites_df), assumptions.roads
    )


def uncovered_public_demand(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    year: int = 2035,
) -> DataFrame:
    """Return publicly parked vehicles and annual energy per area, in total and beyond walking distance of a charger."""
    model = PlanningModel(
        Inputs(spark, input_dir), assumptions, carry=POSITION, keep=["driven"]
    )
    vehicles_df = access.walk_coverage(
        *model.with_trends("driven", "walkable_stations")
    )
    cohorts_df = demand.sum_cohorts(
        vehicles_df, assumptions, served_demand.UNCOVERED_WEIGHTS
    )
    return served_demand.uncovered_demand(
        model.project(model.localize(cohorts_df), [year])
    )


def top_underserved_areas(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    year: int = 2035,
    top: int = 5,
) -> DataFrame:
    """Return each municipality's top areas by public charging energy demand beyond walking distance of a charger."""
    uncovered_df = uncovered_public_demand(spark, input_dir, assumptions, year)
    return served_demand.top_underserved(
        materialize(uncovered_df.select("area_id", "kwh_uncovered"), "uncovered"), top
    )


def station_catchment_demand(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    years: tuple[int, ...] = MAP_YEARS,
) -> DataFrame:
    """Estimate home-charging demand per station, assuming residents use the nearest one within walking distance."""
    model = PlanningModel(
        Inputs(spark, input_dir), assumptions, carry=POSITION, keep=["driven"]
    )
    vehicles_df = access.with_nearest_station(
        *model.with_trends("driven", "walkable_stations")
    )
    cohorts_df = demand.join_local_factors(
        served_demand.aggregate_station_cohorts(vehicles_df), model.local_cohorts
    )
    return served_demand.catchment_demand(
        model.project(cohorts_df, years), model.stations, years
    )


def supply_adoption_correlation(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Compute the correlation between battery-electric share and public outlet count across areas."""
    supply_df = outlets.area_supply(station_summary(spark, input_dir, assumptions))
    return evidence.supply_adoption_correlation(
        FleetModel(Inputs(spark, input_dir), assumptions).fleet, supply_df
    )


def supply_adoption_lead_lag(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    max_lag: int = 2,
    first_year: int = 2016,
) -> DataFrame:
    """Measure whether public charger supply leads or lags local battery-electric adoption."""
    inputs = Inputs(spark, input_dir)
    fleet_df = FleetModel(inputs, assumptions, carry=["first_registered"]).fleet
    years = range(first_year, assumptions.next_year)
    lags = range(-max_lag, max_lag + 1)
    return evidence.supply_adoption_lead_lag(
        fleet_df, inputs["outlet_records"], years, lags
    )
