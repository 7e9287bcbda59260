"""Electric vehicle consumption, range and climate adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatt.assumptions import (
    DEFAULT,
    Assumptions,
    ClimateAssumptions,
    UsageAssumptions,
)
from kerbwatt.codes import IS_BEV, IS_CAR
from kerbwatt.functions.formulas import (
    climate_multiplier,
    efficiency_trend,
    local_wh_per_km,
    range_km,
)
from kerbwatt.functions.numeric import double, explode_ints
from kerbwatt.functions.text import extract_municipality_code, parse_plain_number
from kerbwatt.operators.joins import broadcast_join_if_small
from kerbwatt.operators.relational import add_columns, alias_exprs, aggregate_by
from kerbwatt.operators.vehicles import deduplicate_vehicles

SEASONS = ("annual", "january", "july")
MULTIPLIERS = tuple(f"{season}_multiplier" for season in SEASONS)
RANGE_HISTORY_YEARS = 10


def parse_temperatures(county_temperatures: DataFrame) -> DataFrame:
    """Add or overwrite ``annual_c``, ``january_c`` and ``july_c``. Unparseable text becomes null."""
    celsius_exprs = {
        f"{season}_c": parse_plain_number(f"{season}_text") for season in SEASONS
    }
    return add_columns(county_temperatures.drop(*celsius_exprs), **celsius_exprs)


def climate_multipliers(
    municipalities: DataFrame,
    temperatures: DataFrame,
    climate: ClimateAssumptions = DEFAULT.climate,
) -> DataFrame:
    """Join county temperatures to each municipality and derive its energy multipliers."""
    celsius_columns = [f"{season}_c" for season in SEASONS]
    multipliers = {
        name: climate_multiplier(column, climate)
        for name, column in zip(MULTIPLIERS, celsius_columns)
    }
    return municipalities.join(temperatures, "county").selectExpr(
        "municipality_id",
        "municipality_name",
        *celsius_columns,
        *alias_exprs(**multipliers),
    )


def with_climate(
    df: DataFrame, climate: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join columns or expressions from ``climate_multipliers`` on the municipality of each ``area_id``."""
    climate_lookup = climate.selectExpr("municipality_id AS _home", *columns)
    return broadcast_join_if_small(
        add_columns(df, _home=extract_municipality_code()),
        climate_lookup,
        ["_home"],
        how,
    ).drop("_home")


def is_in_consumption_sample(usage: UsageAssumptions) -> str:
    """Return a SQL predicate for vehicles that count towards their area's mean consumption."""
    return f"{IS_BEV} AND model_year >= {usage.sample_first_model_year} AND wh_per_km IS NOT NULL"


def area_consumption(
    fleet: DataFrame, climate: DataFrame, usage: UsageAssumptions = DEFAULT.usage
) -> DataFrame:
    """Compute the mean rated consumption of recent BEVs per area, omitting areas without samples or climate data."""
    samples = aggregate_by(
        fleet.filter(is_in_consumption_sample(usage)),
        ["area_id"],
        wh_per_km=local_wh_per_km("sum(wh_per_km)", "count(*)", usage),
        sample_size="count(*)",
    )
    return with_climate(samples, climate, *MULTIPLIERS, how="inner")


def battery_capacity(
    fleet: DataFrame, consumption: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Project a new car's consumption, range and battery capacity for each fleet area and output year."""
    areas = (
        fleet.filter("area_id IS NOT NULL")
        .select("area_id")
        .distinct()
        .join(consumption, "area_id", "left")
    )
    base_kwh_per_km = (
        f"coalesce(wh_per_km, {double(assumptions.usage.national_wh_per_km)}) / 1000"
    )
    return add_columns(
        areas, model_year=explode_ints(assumptions.output_years)
    ).selectExpr(
        "area_id",
        "model_year",
        *alias_exprs(
            kwh_per_km=f"{base_kwh_per_km} * {efficiency_trend('model_year', assumptions)}",
            range_km=range_km("model_year", assumptions.charging),
            bev_battery_kwh="range_km * kwh_per_km",
            phev_battery_kwh=f"bev_battery_kwh * {double(assumptions.charging.phev_battery_fraction)}",
        ),
    )


def range_sample(vehicles: DataFrame, assumptions: Assumptions = DEFAULT) -> DataFrame:
    """Select the raw register's battery-electric cars from the last ten model years that have a WLTP range."""
    year_bounds = (
        f"{assumptions.next_year - RANGE_HISTORY_YEARS} AND {assumptions.snapshot_year}"
    )
    in_sample = f"{IS_BEV} AND {IS_CAR} AND model_year BETWEEN {year_bounds} AND range_km_wltp IS NOT NULL"
    return deduplicate_vehicles(
        vehicles, ["model_year", "range_km_wltp"], where=in_sample
    )


def range_by_model_year(cars: DataFrame) -> DataFrame:
    """Compute the car count and mean WLTP range per model year."""
    return aggregate_by(
        cars, ["model_year"], n="count(*)", avg_range_km="avg(range_km_wltp)"
    )
