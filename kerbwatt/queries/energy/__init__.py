"""Energy consumption, climate and range queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators import energy
from kerbwatt.plans.model import FleetModel
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import TableStore


def climate_multipliers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Parse and write the county temperatures, then return energy multipliers per municipality."""
    inputs = Inputs(spark, input_dir)
    parsed_df = energy.parse_temperatures(inputs["county_temperatures"])
    temperatures_df = TableStore(spark, output_dir).replace("temperatures", parsed_df)
    return energy.climate_multipliers(
        inputs["municipalities"], temperatures_df, assumptions.climate
    )


def area_consumption(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return mean consumption of recent battery-electric vehicles per area; small samples use the national mean."""
    return FleetModel(
        Inputs(spark, input_dir), assumptions, carry=["wh_per_km"]
    ).consumption


def battery_capacity_forecast(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return the assumed battery capacity of new cars per area and model year."""
    model = FleetModel(
        Inputs(spark, input_dir), assumptions, carry=["wh_per_km"], keep=["matches"]
    )
    return energy.battery_capacity(model.fleet, model.consumption, assumptions)


def range_by_model_year(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return the mean range of battery-electric cars by model year, the basis for the assumed trend."""
    return energy.range_by_model_year(
        energy.range_sample(Inputs(spark, input_dir)["vehicles"], assumptions)
    )
