"""Views of the demand forecast for planners and for the map."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatt.functions.formulas import DAYS_PER_YEAR
from kerbwatt.functions.numeric import double
from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators.energy import MULTIPLIERS, with_climate
from kerbwatt.operators.relational import (
    add_columns,
    alias_exprs,
    window_clause,
    aggregate_by,
)

PUBLIC_KWH = "(bev_kwh_pp + phev_kwh_pp)"
VEHICLE_COUNTS = tuple(
    f"{kind}{suffix}"
    for kind in ("vehicles", "bev", "phev")
    for suffix in ("", "_mud", "_pp")
)
ROLLUP_MEASURES = (
    "vehicles",
    "vehicles_pp",
    "bev",
    "bev_pp",
    "phev",
    "phev_pp",
    "bev_kwh_pp",
    "phev_kwh_pp",
    "ev_sessions",
)


def explode_geo_levels(df: DataFrame, **levels: str) -> DataFrame:
    """Explode each row into one row per ``geo_level`` with its ``geo_id``, plus a country-level row."""
    geo_structs = [
        f"struct('{level}', {geo_id})"
        for level, geo_id in {**levels, "country": "NULL"}.items()
    ]
    typed_structs = ", ".join(
        f"CAST({geo_struct} AS STRUCT<geo_level: STRING, geo_id: STRING>)"
        for geo_struct in geo_structs
    )
    return df.selectExpr("*", f"inline(array({typed_structs}))")


def daily_demand(forecast: DataFrame) -> DataFrame:
    """Compute average daily public charging sessions and energy."""
    annual_exprs = {
        "bev_sessions": "bev_sessions",
        "phev_sessions": "phev_sessions",
        "sessions": "ev_sessions",
        "kwh": PUBLIC_KWH,
    }
    daily_exprs = (
        f"{expression} / {DAYS_PER_YEAR} AS {name}_per_day"
        for name, expression in annual_exprs.items()
    )
    return forecast.selectExpr("area_id", "calendar_year", *daily_exprs)


def demand_comparison(
    forecast: DataFrame, areas: DataFrame, first_year: int, second_year: int
) -> DataFrame:
    """Pivot two years of daily sessions and vehicle counts into one row per area, with its centroid."""
    years = (first_year, second_year)
    measures = {
        "sessions_per_day": f"ev_sessions / {DAYS_PER_YEAR}",
        **{name: name for name in VEHICLE_COUNTS},
    }
    pivot_exprs = {
        f"{name}_{year}": f"max(if(calendar_year = {year}, {expression}, NULL))"
        for year in years
        for name, expression in measures.items()
    }
    session_columns = [f"sessions_per_day_{year}" for year in years]
    pivoted = aggregate_by(forecast, ["area_id"], **pivot_exprs)
    return pivoted.join(areas, "area_id", "left").selectExpr(
        "area_id",
        "x_m",
        "y_m",
        *session_columns,
        " || '->' || ".join(
            f"CAST({column} AS DECIMAL(20, 1))" for column in session_columns
        )
        + " AS label",
        *(column for column in pivot_exprs if column not in session_columns),
    )


def demand_rollup(forecast: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Aggregate demand by municipality, then roll those totals up to county and country level."""
    sum_exprs = {name: f"sum({name})" for name in ROLLUP_MEASURES}
    municipal_totals = aggregate_by(
        forecast,
        [f"{extract_municipality_code()} AS municipality_id", "calendar_year"],
        areas="count(*)",
        **sum_exprs,
    )
    exploded = explode_geo_levels(
        municipal_totals.join(municipalities, "municipality_id", "left"),
        municipality="municipality_id",
        county="county",
    )
    return aggregate_by(
        exploded,
        ["geo_level", "geo_id", "calendar_year"],
        areas="sum(areas)",
        **sum_exprs,
    )


def seasonal_demand(demand: DataFrame, climate: DataFrame) -> DataFrame:
    """Compute daily public charging energy as an annual mean and at January and July temperatures."""
    month_exprs = {
        f"{month}_kwh_per_day": f"mean_kwh_per_day * {month}_multiplier / annual_multiplier"
        for month in ("january", "july")
    }
    return with_climate(demand, climate, *MULTIPLIERS).selectExpr(
        "area_id",
        "calendar_year",
        *alias_exprs(mean_kwh_per_day=f"{PUBLIC_KWH} / {DAYS_PER_YEAR}", **month_exprs),
    )


def supply_gap(daily: DataFrame, supply: DataFrame) -> DataFrame:
    """Compute ``daily_demand`` per outlet and per kilowatt of the existing ``area_supply``."""
    demand = daily.selectExpr(
        "area_id", "calendar_year", "sessions_per_day", "kwh_per_day"
    )
    return add_columns(
        demand.join(supply, "area_id", "left").fillna(
            0, ["stations", "outlets", "total_kw"]
        ),
        sessions_per_outlet="try_divide(sessions_per_day, outlets)",
        hours_needed="try_divide(kwh_per_day, total_kw)",
    )


def outlets_needed(gap: DataFrame, utilisation: float, outlet_kw: float) -> DataFrame:
    """Compute each area's yearly outlet shortfall and additions from ``supply_gap``. Added outlets carry forward."""
    if not (0 < utilisation <= 1 and outlet_kw > 0):
        raise ValueError(
            "utilisation must be above 0 and at most 1, and outlet_kw positive"
        )
    shortfall = add_columns(
        gap.select("area_id", "calendar_year", "kwh_per_day", "outlets", "total_kw"),
        kw_needed=f"if(kwh_per_day < 0, 0, kwh_per_day) / {double(24 * utilisation)}",
        more_outlets=f"ceil(round(if(kw_needed < total_kw, 0, kw_needed - total_kw) / {double(outlet_kw)}, 9))",
    )
    prior_years_window = window_clause(
        "area_id",
        order="calendar_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    return add_columns(
        shortfall,
        outlets_to_add=f"more_outlets - least(more_outlets, coalesce(max(more_outlets) {prior_years_window}, 0))",
    )
