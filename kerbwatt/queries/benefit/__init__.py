"""Queries for each step of matching company cars to recipients of a taxable car benefit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators import benefit, fleet, people
from kerbwatt.operators.vehicles import deduplicate_vehicles
from kerbwatt.plans.model import FleetModel, RegisterModel
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import TableStore


def benefit_car_mix(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Estimate each area's benefit car powertrain mix from leased company cars and local plug-in adoption."""
    return RegisterModel(Inputs(spark, input_dir), assumptions).benefit_car_mix


def benefit_recipient_counts(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Count recipients of a taxable car benefit per area."""
    inputs = Inputs(spark, input_dir)
    recipients_df = people.car_benefits(
        inputs["income"], inputs["persons"], assumptions
    )
    return benefit.recipient_counts(
        recipients_df.join(inputs["residence"], "person_id")
    )


def benefit_quotas(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Split each area's recipient count into quotas of battery-electric, plug-in hybrid and other cars."""
    return FleetModel(Inputs(spark, input_dir), assumptions).quotas


def municipal_quota_rollup(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Sum benefit car quotas by municipality."""
    return benefit.municipal_quota_rollup(benefit_quotas(spark, input_dir, assumptions))


def assign_powertrain_by_quota(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Randomly assign each recipient a powertrain from the local quotas and rank them nationally by benefit."""
    return FleetModel(Inputs(spark, input_dir), assumptions).assigned.selectExpr(
        "person_id",
        f"{extract_municipality_code()} AS municipality_id",
        "area_id",
        "car_benefit",
        "draw_rank",
        "stratum",
        "match_rank",
    )


def shuffle_company_pool(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Rank recent company cars in a reproducible random order within each powertrain stratum."""
    vehicles_df = Inputs(spark, input_dir)["vehicles"]
    pool_df = deduplicate_vehicles(
        vehicles_df, ["powertrain"], where=benefit.is_in_pool(assumptions.draw)
    )
    return benefit.shuffle_company_pool(pool_df, [assumptions.draw.seed]).selectExpr(
        "vehicle_id", "stratum", "match_rank"
    )


def match_benefit_cars(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
    seed: int | None = None,
) -> DataFrame:
    """Match company cars to recipients one-to-one and write the pairs. ``seed`` overrides the configured seed."""
    if seed is not None:
        assumptions = assumptions.changed(draw={"seed": seed})
    pairs_df = FleetModel(Inputs(spark, input_dir), assumptions).matches.selectExpr(
        "vehicle_id", "person_id", "stratum"
    )
    return TableStore(spark, output_dir).replace("benefit_car_pairs", pairs_df)


def benefit_car_relocation(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Summarize how matching reallocates cars from the companies' municipalities to the recipients'."""
    model = FleetModel(Inputs(spark, input_dir), assumptions, carry=["municipality_id"])
    return fleet.benefit_car_relocation(model.matches)
