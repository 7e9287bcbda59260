"""Current fleet queries: powertrains, local adoption and household vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators import fleet, people, vehicles
from kerbwatt.plans.extracts import store_fleet
from kerbwatt.plans.model import FleetModel, RegisterModel
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import TableStore


def classify_powertrain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vehicle's cleaned powertrain, derived from its label and fuel codes."""
    return vehicles.deduplicate_vehicles(
        Inputs(spark, input_dir)["vehicles"], vehicles.CLASSIFIED_COLUMNS
    )


def model_year_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return national plug-in shares among active vehicles, by class and model year."""
    vehicles_df = Inputs(spark, input_dir)["vehicles"]
    return vehicles.model_year_mix(
        vehicles.deduplicate_vehicles(
            vehicles_df, [*vehicles.CLASSIFIED_COLUMNS, "status"]
        )
    )


def leased_fleet_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return national plug-in shares among leased company cars, a proxy for benefit cars."""
    columns = ["status", "vehicle_class", "owner_id", "leased", "powertrain"]
    return vehicles.leased_fleet_mix(
        vehicles.deduplicate_vehicles(Inputs(spark, input_dir)["vehicles"], columns)
    )


def area_cohort_counts(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Count active private cars, total and plug-in, by owner's area, model year and dwelling type."""
    inputs = Inputs(spark, input_dir)
    cars_df = vehicles.deduplicate_vehicles(
        inputs["vehicles"],
        ["owner_id", "model_year", "powertrain"],
        where=vehicles.IS_PRIVATE_CAR,
    )
    person_areas_df = people.registered_areas(
        inputs["persons"], inputs["residence"], assumptions
    )
    owners_df = person_areas_df.join(
        people.get_person_dwellings(inputs["housing"]), "person_id", "left"
    )
    return vehicles.count_powertrains(
        vehicles.with_owner(cars_df, owners_df),
        ["area_id", "model_year", "dwelling_type"],
    )


def standardized_adoption_ratio(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each area's ratio of observed to expected plug-ins, given the age of its private cars."""
    return RegisterModel(Inputs(spark, input_dir), assumptions).adoption_ratios


def household_fleet(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Write private vehicles and matched benefit cars with all columns; return their user, cohort and powertrain."""
    fleet_df = store_fleet(
        Inputs(spark, input_dir), TableStore(spark, output_dir), assumptions
    )
    return fleet_df.selectExpr(*fleet.USER_COLUMNS, *fleet.COHORT, "powertrain")


def area_fleet_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Count household vehicles by home area, vehicle class and model year, and write the result."""
    counts_df = FleetModel(Inputs(spark, input_dir), assumptions).area_counts
    return TableStore(spark, output_dir).replace("area_counts", counts_df)


def fleet_age_distribution(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each area's distribution of vehicle classes and ages, which the forecast holds constant."""
    return fleet.fleet_age_distribution(
        FleetModel(Inputs(spark, input_dir), assumptions).area_counts, assumptions
    )
