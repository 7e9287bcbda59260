"""Join the person registers into one row per person."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.codes import PREFIX_FLAT, PREFIX_HOUSE, PREFIX_SPECIAL
from kerbwatt.functions.text import clean_label
from kerbwatt.operators.relational import add_columns, replace_columns


def describe_dwellings(housing: DataFrame) -> DataFrame:
    """Clean ``dwelling_type`` and derive the ``in_flat``, ``in_multi_unit`` and ``in_house`` flags.

    Special housing is treated as multi-unit for parking, but its residents are not counted as living in flats.
    """
    return add_columns(
        replace_columns(housing, dwelling_type=clean_label("dwelling_type")),
        in_flat=f"startswith(dwelling_type, '{PREFIX_FLAT}') IS TRUE",
        in_multi_unit=f"in_flat OR startswith(dwelling_type, '{PREFIX_SPECIAL}') IS TRUE",
        in_house=f"startswith(dwelling_type, '{PREFIX_HOUSE}') IS TRUE",
    )


def get_person_dwellings(housing: DataFrame) -> DataFrame:
    """Add the dwelling flags and deduplicate housing records by person."""
    return describe_dwellings(housing).dropDuplicates(["person_id"])


def registered(persons: DataFrame, year: int, *columns: str) -> DataFrame:
    """Select ``person_id`` and the given columns or expressions from one year's population register."""
    return persons.filter(f"register_year = {year}").selectExpr("person_id", *columns)


def registered_areas(
    persons: DataFrame, residence: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return the people in the snapshot year's population register with their ``area_id``, if any."""
    areas = residence.selectExpr("person_id", "area_id")
    return registered(persons, assumptions.snapshot_year).join(
        areas, "person_id", "left"
    )


def car_benefits(
    income: DataFrame, persons: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return the people taxed for a car benefit, left-joined to the tax year's population register."""
    registrations = registered(
        persons,
        assumptions.tax_year,
        "true AS in_tax_year",
        "municipality_id AS tax_municipality_id",
    )
    recipients = income.filter("car_benefit > 0").selectExpr("person_id", "car_benefit")
    return recipients.join(registrations, "person_id", "left")


def homes(residence: DataFrame, housing: DataFrame | None = None) -> DataFrame:
    """Return one row per residence record, with dwelling attributes if ``housing`` is given.

    The ``has_residence`` and ``has_housing`` flags distinguish a missing row from one with null values.
    """
    flagged_residence = add_columns(residence, has_residence="true")
    if housing is None:
        return flagged_residence
    return flagged_residence.join(
        add_columns(get_person_dwellings(housing), has_housing="true"),
        "person_id",
        "left",
    )


def with_registration(
    df: DataFrame, persons: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Add ``in_snapshot_year``: true for the people in that year's population register, otherwise null."""
    registrations = registered(
        persons, assumptions.snapshot_year, "true AS in_snapshot_year"
    )
    return df.join(registrations, "person_id", "left")
