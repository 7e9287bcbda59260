"""Estimate which vehicles use public parking.

No register lists parking spaces. They are estimated per property from its household count, building age
and local population density. Vehicles beyond that capacity are assumed to park on the street.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, PUBLISHED_PARKING, ParkingAssumptions
from kerbwatt.functions.numeric import (
    band_by_lower_bound,
    band_by_upper_bound,
    clamp,
    double,
)
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.relational import add_columns, aggregate_by

PROPERTY_KEY = ("area_id", "property_id")
HAS_PROPERTY = "area_id IS NOT NULL AND property_id IS NOT NULL"
IS_MULTI_UNIT = "building_class = 'multi_unit'"


def property_profile(residents: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each property's household count, earliest build year, building class and local density.

    ``residents`` holds housing rows enriched with building attributes and the person's ``area_id``; duplicates
    do not affect the result. A property is multi-unit if any of its dwellings is.
    """
    properties = aggregate_by(
        residents,
        PROPERTY_KEY,
        households="count(DISTINCT coalesce(dwelling_id, property_id))",
        build_year="min(build_year)",
        building_class="CASE WHEN bool_or(in_multi_unit) THEN 'multi_unit' "
        "WHEN bool_and(in_house) THEN 'house' ELSE 'other' END",
    )
    return lookup(
        properties,
        areas.selectExpr("area_id", "pop_density"),
        ["area_id"],
        spread_by="property_id",
    )


def parking_rate(
    profile: DataFrame, parking: ParkingAssumptions = DEFAULT.parking
) -> DataFrame:
    """Add spaces per household: ``base_rate``, its ``density_adj`` and the resulting ``rate``."""
    build_year_rate = band_by_upper_bound(
        "build_year", parking.flat_rates, parking.new_flat_rate
    )
    density_adjustment = band_by_lower_bound(
        "pop_density", parking.density_adjustments, parking.sparse_adjustment
    )
    clamped_rate = clamp(
        "base_rate + density_adj",
        double(parking.min_flat_rate),
        double(parking.max_flat_rate),
    )
    return add_columns(
        profile,
        base_rate=f"if({IS_MULTI_UNIT}, {build_year_rate}, {double(parking.house_rate)})",
        density_adj=(
            density_adjustment
            if parking.adjust_houses
            else f"if({IS_MULTI_UNIT}, {density_adjustment}, 0)"
        ),
        rate=f"if({IS_MULTI_UNIT}, {clamped_rate}, base_rate + density_adj)",
    )


def private_parking_supply(
    profile: DataFrame, parking: ParkingAssumptions = DEFAULT.parking
) -> DataFrame:
    """Add the parking rate and the ``spaces`` that a property's residents can use."""
    usable_share = (
        f"if({IS_MULTI_UNIT}, {double(parking.resident_share * parking.occupancy)}, 1)"
    )
    spaces = (
        f"households * rate * {usable_share} * {double(parking.spaces_percent / 100)}"
    )
    return add_columns(parking_rate(profile, parking), spaces=f"round({spaces}, 9)")


def published_parking_rate(
    profile: DataFrame, parking: ParkingAssumptions = DEFAULT.parking
) -> DataFrame:
    """Compute the rate and spaces from the published table, alongside ``coded_spaces`` computed from ``parking``."""
    coded_supply = private_parking_supply(profile, parking).selectExpr(
        *profile.columns, "spaces AS coded_spaces"
    )
    published_supply = private_parking_supply(coded_supply, PUBLISHED_PARKING)
    return published_supply.selectExpr(*PROPERTY_KEY, "rate", "spaces", "coded_spaces")


def parking_overflow(
    fleet: DataFrame, supply: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Split each property's vehicles into ``private_cars`` that fit its spaces and the remaining ``public_cars``."""
    car_counts = aggregate_by(
        fleet.filter(HAS_PROPERTY), [*PROPERTY_KEY, *by], cars="count(*)"
    )
    return add_columns(
        car_counts.join(supply.selectExpr(*PROPERTY_KEY, "spaces"), list(PROPERTY_KEY)),
        private_cars="least(spaces, cars)",
        public_cars="cars - private_cars",
    )


def with_public_parking(
    fleet: DataFrame, overflow: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``p_public``, the probability that a vehicle uses public parking, or null if its property is unknown.

    Most properties have enough spaces, so only those with overflow are joined.
    """
    join_keys = [*PROPERTY_KEY, *by]
    overflow_properties = overflow.filter("public_cars > 0").selectExpr(
        *join_keys, "public_cars / cars AS _crowding"
    )
    return lookup(
        fleet, overflow_properties, join_keys, spread_by="vehicle_id"
    ).selectExpr(
        "* EXCEPT (_crowding)",
        f"if({HAS_PROPERTY}, coalesce(_crowding, 0), NULL) AS p_public",
    )
