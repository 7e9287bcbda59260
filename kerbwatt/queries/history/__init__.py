"""Queries on historical register snapshots, for comparing observed trends with the forecast's assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators import history, outlets, people
from kerbwatt.plans.model import ParkingModel
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import TableStore


def ownership_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Write a person-year panel of residence, car ownership and charger access within walking distance."""
    inputs = Inputs(spark, input_dir)
    homes_df = people.homes(inputs["residence"], inputs["housing"])
    panel_df = history.ownership_panel(
        history.union_register_years(
            inputs["residence_history"], homes_df, assumptions
        ),
        history.private_cars(_load_vehicle_history(inputs, assumptions)),
        outlets.stations_by_year(
            outlets.outlet_history(inputs["outlet_records"]), assumptions.snapshot_year
        ),
        ParkingModel(inputs, assumptions).overflow,
        assumptions.chargers.walk_m,
    )
    return TableStore(spark, output_dir).replace("ownership_panel", panel_df)


def fleet_turnover(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Track the fleet's age distribution and compare retirement rates of plug-ins and other same-age vehicles."""
    return history.fleet_turnover(
        _load_vehicle_history(Inputs(spark, input_dir), assumptions), assumptions
    )


def fit_adoption_convergence(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Estimate how fast areas' plug-in ratios converge to 1, for comparison with the assumed linear convergence."""
    inputs = Inputs(spark, input_dir)
    homes_df = history.union_register_years(
        inputs["residence_history"], inputs["residence"], assumptions
    )
    return history.adoption_convergence(
        homes_df,
        history.private_cars(_load_vehicle_history(inputs, assumptions)),
        assumptions,
    )


def _load_vehicle_history(inputs: Inputs, assumptions: Assumptions) -> DataFrame:
    return history.union_register_years(
        inputs["vehicle_history"], inputs["vehicles"], assumptions
    )
