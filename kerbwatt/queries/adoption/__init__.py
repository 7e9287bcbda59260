"""Plug-in adoption queries: national sales, local calibration and share forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.codes import IS_CAR
from kerbwatt.operators import adoption, quality
from kerbwatt.operators.fleet import COHORT
from kerbwatt.operators.vehicles import (
    CLASSIFIED_COLUMNS,
    IS_PRIVATE_CAR,
    count_powertrains,
    deduplicate_vehicles,
    with_owner,
)
from kerbwatt.plans.model import FleetModel
from kerbwatt.plans.views import stage_views
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import TableStore, materialize


def population_index(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each municipality's forecast population relative to the base year."""
    return adoption.population_index(
        Inputs(spark, input_dir)["population"], assumptions
    )


def historic_sales_shares(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return observed national powertrain shares per model year."""
    vehicles_df = deduplicate_vehicles(
        Inputs(spark, input_dir)["vehicles"], ["model_year", "powertrain"]
    )
    return adoption.historic_sales_shares(vehicles_df, assumptions)


def sales_share_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Combine observed and assumed national shares per model year and write the ``sales_curve`` table."""
    curve_df = adoption.sales_share_curve(
        historic_sales_shares(spark, input_dir, assumptions), assumptions
    )
    return TableStore(spark, output_dir).replace("sales_curve", curve_df)


def cohort_share_grid(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return national powertrain shares for every combination of vehicle age and forecast year."""
    curve_df = adoption.sales_share_curve(
        historic_sales_shares(spark, input_dir, assumptions), assumptions
    )
    return adoption.cohort_share_grid(curve_df, assumptions)


def local_calibration(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Compare plug-in counts per area and vehicle class with the national curve's prediction for their model years."""
    return FleetModel(Inputs(spark, input_dir), assumptions).calibration


def adoption_forecast(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Forecast battery-electric and plug-in hybrid shares and counts per area, vehicle class, age and year."""
    return FleetModel(Inputs(spark, input_dir), assumptions).adoption_forecast


def adoption_backtest(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    holdout_years: int = 2,
) -> DataFrame:
    """Backtest local adoption ratios against the national mix, holding out the latest model years."""
    inputs = Inputs(spark, input_dir)
    # Exclude benefit cars to avoid leakage: the model assigns them using ratios computed over all model years.
    cars_df = deduplicate_vehicles(
        inputs["vehicles"], ["owner_id", *CLASSIFIED_COLUMNS], where=IS_PRIVATE_CAR
    )
    counts_df = materialize(
        count_powertrains(with_owner(cars_df, inputs["residence"]), COHORT),
        "private_cars",
    )
    return adoption.adoption_backtest(
        counts_df, assumptions.snapshot_year - holdout_years, assumptions.snapshot_year
    )


def forecast_share_audit(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Count forecast cohorts whose shares are negative or sum to more than one, per municipality and year."""
    return quality.audit_shares(adoption_forecast(spark, input_dir, assumptions))


def register_stage_views(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    year: int = 2035,
) -> DataFrame:
    """Register the stages as temp views and query each area's car count, adoption and consumption."""
    query = f"""
        SELECT area_id, cars, bev_cars, bev_ratio, wh_per_km
        FROM (
            SELECT area_id, vehicle_class, sum(total) AS cars, sum(bev_count) AS bev_cars
            FROM adoption_forecast
            WHERE {IS_CAR} AND calendar_year = {int(year)}
            GROUP BY area_id, vehicle_class
        )
        JOIN local_calibration USING (area_id, vehicle_class)
        LEFT JOIN area_consumption USING (area_id)
    """
    with stage_views(Inputs(spark, input_dir), assumptions):
        return spark.sql(query)
