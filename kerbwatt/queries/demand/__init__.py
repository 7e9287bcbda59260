"""Queries for the demand forecast, its intermediate stages and downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators import demand, reports
from kerbwatt.plans import publish
from kerbwatt.plans.forecast import run_forecast
from kerbwatt.plans.model import USAGE_COLUMNS, DemandModel, FleetModel
from kerbwatt.plans.publish import MAP_YEARS
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import TableStore


def charging_demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Forecast vehicles, charging energy and public charging sessions per area and year; write and export the result.

    Reruns with the same ``output_dir`` reuse completed stages whose inputs are unchanged.
    """
    return run_forecast(
        Inputs(spark, input_dir), TableStore(spark, output_dir), assumptions
    )


def vehicle_features(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each household vehicle's features: dwelling, age, distance, consumption, climate and parking."""
    model = DemandModel(Inputs(spark, input_dir), assumptions)
    return demand.vehicle_features(
        *model.together("driven", "consumption", "climate"), assumptions
    )


def project_vehicle_years(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Project consumption, range, energy and session sizes per vehicle and year, holding vehicle age constant."""
    model = FleetModel(
        Inputs(spark, input_dir), assumptions, carry=USAGE_COLUMNS, keep=["matches"]
    )
    fleet_df, curve_df, population_df, climate_df = model.together(
        "fleet", "sales_curve", "population", "climate"
    )
    usage_df = demand.with_usage(fleet_df, assumptions)
    cohorts_df = demand.with_local_factors(
        demand.sum_cohorts(usage_df, assumptions, parts={}),
        curve_df,
        climate_df,
        assumptions,
    )
    vehicles_df = demand.join_local_factors(usage_df, cohorts_df)
    return demand.project_vehicle_years(
        demand.project(
            vehicles_df, curve_df, population_df, assumptions.output_years, assumptions
        )
    )


def aggregate_demand(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return unrounded vehicles, energy and public charging sessions per area and year, including the unknown area."""
    return DemandModel(Inputs(spark, input_dir), assumptions).demand


def daily_demand(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return average daily public charging sessions and energy per area and forecast year."""
    return reports.daily_demand(
        DemandModel(Inputs(spark, input_dir), assumptions).area_forecast
    )


def demand_comparison(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    years: tuple[int, int] = MAP_YEARS,
) -> DataFrame:
    """Build the map's demand layer, comparing each area's daily sessions and vehicle counts between two years."""
    inputs = Inputs(spark, input_dir)
    forecast_df = DemandModel(
        inputs, assumptions.changed(output_years=years)
    ).area_forecast
    return reports.demand_comparison(forecast_df, inputs["areas"], *years)


def demand_rollup(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Roll up the forecast to municipality, county and national totals."""
    inputs = Inputs(spark, input_dir)
    return reports.demand_rollup(
        DemandModel(inputs, assumptions).area_forecast, inputs["municipalities"]
    )


def seasonal_demand(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Compare daily public charging energy in January and July with the annual mean, for winter capacity planning."""
    model = DemandModel(Inputs(spark, input_dir), assumptions)
    return reports.seasonal_demand(
        model.demand.filter("area_id IS NOT NULL"), model.climate
    )


def publish_map_layers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
    years: tuple[int, int] = MAP_YEARS,
) -> DataFrame:
    """Publish the map's five data layers as one consistent release, and return its manifest."""
    layer_builders = publish.get_layer_builders(
        Inputs(spark, input_dir), assumptions, years
    )
    return publish.ReleaseStore(spark, output_dir).publish(layer_builders)
