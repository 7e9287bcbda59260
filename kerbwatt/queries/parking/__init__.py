"""Queries on private parking supply and overflow to public parking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators import evidence, parking
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.people import describe_dwellings
from kerbwatt.plans.model import ParkingModel
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import TableStore


def property_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each property's household count, build year, building class and local population density."""
    inputs = Inputs(spark, input_dir)
    residents_df = lookup(
        describe_dwellings(inputs["housing"]), inputs["residence"], ["person_id"]
    )
    return parking.property_profile(residents_df, inputs["areas"])


def parking_rate(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each property's parking spaces per household and the attributes used to derive that rate."""
    return parking.parking_rate(property_profile(spark, input_dir), assumptions.parking)


def private_parking_supply(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each property's parking rate and number of private spaces."""
    supply_df = parking.private_parking_supply(
        property_profile(spark, input_dir), assumptions.parking
    )
    return supply_df.selectExpr(
        *parking.PROPERTY_KEY, "base_rate", "density_adj", "rate", "spaces"
    )


def published_parking_rate(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Compare each property's spaces according to the published parking table with those used in the forecast."""
    return parking.published_parking_rate(
        property_profile(spark, input_dir), assumptions.parking
    )


def parking_overflow(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Split each property's vehicle count between private spaces and overflow to public parking."""
    return ParkingModel(Inputs(spark, input_dir), assumptions).overflow


def public_parking_probability(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Write the public parking probability of each household vehicle with a known property."""
    parked_df = ParkingModel(Inputs(spark, input_dir), assumptions).parked.filter(
        parking.HAS_PROPERTY
    )
    return TableStore(spark, output_dir).replace(
        "public_parking", parked_df.selectExpr("vehicle_id", "p_public")
    )


def adoption_by_parking(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Measure whether households that rely on public parking own fewer plug-ins than expected for their cars' age."""
    model = ParkingModel(Inputs(spark, input_dir), assumptions)
    return evidence.adoption_by_parking(model.parked, model.model_year_mix)
