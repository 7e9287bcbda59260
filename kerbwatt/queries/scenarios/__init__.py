"""Sensitivity of the forecast to its assumptions and random seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators.relational import alias_exprs, aggregate_by
from kerbwatt.operators.reports import PUBLIC_KWH
from kerbwatt.plans.model import DemandModel
from kerbwatt.plans.scenarios import (
    compare_demand,
    compare_municipalities,
    standard_scenarios,
    shift_sales_curves,
)
from kerbwatt.sources.inputs import Inputs


def demand_scenarios(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Compare public charging demand for the baseline and four scenarios that each change one assumption."""
    measures = alias_exprs(kwh_pp=PUBLIC_KWH, sessions="bev_sessions + phev_sessions")
    return compare_demand(
        Inputs(spark, input_dir), standard_scenarios(assumptions), "scenario", measures
    )


def sales_curve_sensitivity(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    shifts: Sequence[int] = (-2, 0, 2, 5),
) -> DataFrame:
    """Compare municipal public charging demand with the EV sales curves shifted by each given number of years."""
    scenarios = {shift: shift_sales_curves(assumptions, shift) for shift in shifts}
    return compare_municipalities(Inputs(spark, input_dir), scenarios, "shift_years")


def parking_sensitivity(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    percents: Sequence[int] = (80, 100, 120),
) -> DataFrame:
    """Compare municipal public charging demand with estimated private parking spaces scaled to each percentage."""
    scenarios = {
        percent: assumptions.changed(parking={"spaces_percent": percent})
        for percent in percents
    }
    return compare_municipalities(Inputs(spark, input_dir), scenarios, "spaces_percent")


def benefit_draw_spread(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    draws: int = 5,
    year: int = 2035,
) -> DataFrame:
    """Return each area's mean, min and max public charging energy in ``year`` across random benefit car draws."""
    seeds = range(assumptions.draw.seed, assumptions.draw.seed + draws)
    model = DemandModel.for_seeds(
        Inputs(spark, input_dir), assumptions.changed(output_years=[year]), seeds
    )
    return aggregate_by(
        model.demand.filter("area_id IS NOT NULL"),
        ["area_id"],
        draws=f"count({PUBLIC_KWH})",
        **{
            f"{statistic}_kwh_pp": f"{statistic}({PUBLIC_KWH})"
            for statistic in ("mean", "min", "max")
        },
    )
