"""Longitudinal analysis of the yearly registers: ownership history and backtests of the forecast's assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.codes import IS_ACTIVE, IS_PLUGIN
from kerbwatt.functions.geometry import HAS_POSITION, POSITION
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.parking import PROPERTY_KEY
from kerbwatt.operators.proximity import prepare_sites, within_reach
from kerbwatt.operators.relational import (
    add_columns,
    alias_exprs,
    window_clause,
    union_by_name,
    aggregate_by,
    with_totals,
)
from kerbwatt.operators.vehicles import IS_PRIVATE_CAR, classify_powertrain
from kerbwatt.sources.store import materialize

PERSON_YEAR = ["person_id", "register_year"]
_CAR_COUNTS = {"cars": "count(*)", "plugins": f"count_if({IS_PLUGIN})"}
# A set of years is encoded as one bitmask per 64-year era, with one bit per year.
_ERA = "shiftright(register_year, 6)"
_YEAR_BIT = "shiftleft(1L, register_year & 63)"


def union_register_years(
    history: DataFrame, current: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Union a register's earlier years with the current register, labelled with the snapshot year."""
    year = assumptions.snapshot_year
    combined = union_by_name(
        [
            history.filter(f"register_year < {year}"),
            add_columns(current, register_year=str(year)),
        ]
    )
    return combined.select(*history.columns)


def private_cars(vehicles: DataFrame) -> DataFrame:
    """Return each year's deduplicated active private cars, with the owner as ``person_id``."""
    cars = classify_powertrain(vehicles).filter(IS_PRIVATE_CAR)
    columns = (
        "vehicle_id",
        "register_year",
        "owner_id AS person_id",
        "model_year",
        "powertrain",
    )
    return cars.selectExpr(*columns).distinct()


def ownership_panel(
    homes: DataFrame,
    cars: DataFrame,
    stations: DataFrame,
    overflow: DataFrame,
    walk_m: float,
) -> DataFrame:
    """Build a person-year panel of car counts and whether a station was within walking distance at year end.

    ``stations`` is the output of ``stations_by_year``. Whether a property's cars overflow into public parking is
    known for the snapshot year only, and is assumed to hold for all years.

    Stations and parking are looked up once for all the years that a person spent in one home.
    """
    station_years = add_columns(
        stations, register_year="calendar_year", era=_ERA, open_years=_YEAR_BIT
    )
    sites = prepare_sites(station_years, walk_m, by=["era"], open_years="bit_or")
    overflow_properties = overflow.filter("public_cars > 0").selectExpr(
        *PROPERTY_KEY, "1 AS public_parking"
    )
    residence_periods = materialize(
        lookup(
            _aggregate_residence_periods(homes, cars),
            overflow_properties,
            PROPERTY_KEY,
            spread_by="person_id",
        ),
        "stays",
    )
    person_years = within_reach(residence_periods, sites).selectExpr(
        "*", "inline(years)"
    )
    panel = person_years.fillna(0, [*_CAR_COUNTS, "open_years", "public_parking"])
    covered_expr = (
        f"if({HAS_POSITION}, int((open_years & {_YEAR_BIT}) != 0), NULL) AS covered"
    )
    return panel.selectExpr(
        *PERSON_YEAR,
        *PROPERTY_KEY,
        *POSITION,
        *_CAR_COUNTS,
        covered_expr,
        "public_parking",
    )


def _aggregate_residence_periods(homes: DataFrame, cars: DataFrame) -> DataFrame:
    """Return one row per person, home and ``era``, with a ``years`` array of residence years and their car counts."""
    counts = aggregate_by(
        cars.filter("register_year IS NOT NULL"), PERSON_YEAR, **_CAR_COUNTS
    )
    counts_by_year = f"map_from_entries(collect_list(struct(register_year, struct({', '.join(_CAR_COUNTS)}))))"
    joined = homes.join(
        aggregate_by(counts, ["person_id"], by_year=counts_by_year), "person_id", "left"
    )
    homes_with_counts = add_columns(
        joined,
        era=_ERA,
        **{name: f"by_year[register_year].{name}" for name in _CAR_COUNTS},
    )
    years_expr = f"collect_list(struct(register_year, {', '.join(_CAR_COUNTS)}))"
    return aggregate_by(
        homes_with_counts,
        ["person_id", *PROPERTY_KEY, *POSITION, "era"],
        years=years_expr,
    )


def fleet_turnover(
    vehicles: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Count each year's active vehicles by class, powertrain and age, and those no longer active a year later.

    A year is excluded if the next one has no register, since all its vehicles would appear to retire.
    """
    cohort_keys = ["register_year", "vehicle_class", "powertrain", "age"]
    active = add_columns(
        classify_powertrain(vehicles).filter(IS_ACTIVE),
        age="register_year + 1 - model_year",
    )
    next_active_year = (
        f"lead(register_year) {window_clause('vehicle_id', order='register_year')}"
    )
    retention = add_columns(
        active.select("vehicle_id", *cohort_keys).distinct(),
        stays=f"{next_active_year} <=> register_year + 1",
    )
    counts = with_totals(
        aggregate_by(
            retention, cohort_keys, n="count(*)", retired="count_if(NOT stays)"
        ),
        aggregate_by(
            vehicles,
            [],
            years=f"array_append(collect_set(register_year), {assumptions.snapshot_year})",
        ),
    )
    class_window = window_clause(*cohort_keys[:2])
    age_window = window_clause(*cohort_keys[:2], "age")
    cumulative_window = window_clause(*cohort_keys[:3], order="age NULLS LAST")
    survival = f"if(any(retired = n) {cumulative_window}, 0, exp(sum(ln(1 - retired / n)) {cumulative_window}))"
    return counts.filter("array_contains(years, register_year + 1)").selectExpr(
        *cohort_keys,
        "n",
        f"n / sum(n) {class_window} AS age_share",
        "retired",
        f"n * (sum(retired) {age_window} / sum(n) {age_window}) AS expected_retired",
        f"if(age IS NULL, NULL, {survival}) AS survival",
    )


def adoption_convergence(
    homes: DataFrame, cars: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Estimate the persistence of area deviations from the national plug-in share for each pair of years.

    A deviation is the age-standardised ratio minus 1. The later deviation is regressed on the earlier one
    through the origin, weighted by the expected plug-in count in the earlier year.
    """
    cars_with_area = lookup(
        cars, homes.select(*PERSON_YEAR, "area_id"), PERSON_YEAR, "inner"
    )
    valid_cars = cars_with_area.filter("area_id IS NOT NULL AND model_year IS NOT NULL")
    counts = materialize(
        aggregate_by(
            valid_cars, ["register_year", "model_year", "area_id"], **_CAR_COUNTS
        ),
        "yearly_cohorts",
    )
    national_shares = aggregate_by(
        counts, ["register_year", "model_year"], share="sum(plugins) / sum(cars)"
    )
    areas = aggregate_by(
        lookup(counts, national_shares, ["register_year", "model_year"], "inner"),
        ["area_id", "register_year"],
        expected="sum(cars * share)",
        deviation="round(try_divide(sum(plugins), sum(cars * share)) - 1, 12)",
    ).filter("expected > 0")
    earlier = areas.selectExpr(
        "area_id", *alias_exprs(from_year="register_year", w="expected", a="deviation")
    )
    later = areas.selectExpr(
        "area_id", *alias_exprs(to_year="register_year", b="deviation")
    )
    convergence_year = assumptions.adoption.convergence_year
    return aggregate_by(
        earlier.join(later, "area_id").filter("from_year < to_year"),
        ["from_year", "to_year"],
        areas="count(*)",
        persistence="try_divide(sum(w * a * b), sum(w * a * a))",
        assumed_persistence=f"try_divide({convergence_year} - to_year, {convergence_year} - from_year)",
    )
