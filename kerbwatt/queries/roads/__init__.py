"""Queries on electric roads as an alternative to public charging near home."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.functions.geometry import POSITION
from kerbwatt.operators import demand, roads, served_demand, sketches
from kerbwatt.plans.model import PlanningModel
from kerbwatt.sources.inputs import Inputs


def _load_traversals_and_network(
    spark: SparkSession, input_dir: str, assumptions: Assumptions
) -> tuple[DataFrame, DataFrame]:
    """Load the link traversals and build the road network."""
    inputs = Inputs(spark, input_dir)
    return inputs["traversals"], roads.build_road_network(
        inputs["road_links"], assumptions.roads
    )


def electric_road_links(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each road link's daily traffic and whether it belongs to the candidate electric network."""
    return roads.link_traffic(
        *_load_traversals_and_network(spark, input_dir, assumptions)
    ).selectExpr(*roads.LINK_LAYER_COLUMNS)


def grid_traffic(
    spark: SparkSession,
    input_dir: str,
    assumptions: Assumptions = DEFAULT,
    mud_only: bool = True,
) -> DataFrame:
    """Aggregate daily driving by 1 km home grid cell. ``mud_only`` filters to multi-family households."""
    return roads.grid_traffic(
        *_load_traversals_and_network(spark, input_dir, assumptions),
        assumptions.roads,
        mud_only,
    )


def electric_road_share(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return the share of all households' driving that is on the candidate network, per 1 km home grid cell."""
    return roads.electric_road_share(
        grid_traffic(spark, input_dir, assumptions, mud_only=False)
    )


def electric_road_coverage(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Build the map's electric-road layer: how much of multi-family households' driving electric roads could power."""
    return roads.electric_road_coverage(
        grid_traffic(spark, input_dir, assumptions), assumptions.roads
    )


def electric_road_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sweep the electric-road capacity threshold to show the trade-off between network length and driving covered."""
    return roads.threshold_sweep(
        roads.link_traffic(*_load_traversals_and_network(spark, input_dir, DEFAULT))
    )


def agent_electric_road_gaps(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each agent's coverage and longest off-network stretch, which grid cell averages do not show."""
    return roads.agent_gaps(
        *_load_traversals_and_network(spark, input_dir, assumptions), assumptions.roads
    )


def electric_road_corridors(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Find the candidate network's connected components (corridors) to identify isolated fragments."""
    return roads.find_corridors(
        *_load_traversals_and_network(spark, input_dir, assumptions)
    )


def distance_to_electric_road(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Compute the shortest driving distance from each junction to the candidate network."""
    return roads.distance_to_network(
        roads.build_road_network(
            Inputs(spark, input_dir)["road_links"], assumptions.roads
        )
    )


def approx_link_agents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct daily drivers per link, to show how many people electrifying it would reach."""
    return sketches.estimate_agents_per_link(Inputs(spark, input_dir)["traversals"])


def electric_road_replaceable_demand(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Estimate multi-family households' public home charging that electric roads could replace, per area and year."""
    model = PlanningModel(Inputs(spark, input_dir), assumptions, carry=POSITION)
    vehicles_df = served_demand.with_road_coverage(
        *model.with_trends("driven", "road_coverage"), assumptions.roads
    )
    cohorts_df = demand.sum_cohorts(
        vehicles_df, assumptions, served_demand.REPLACEABLE_WEIGHTS
    )
    return served_demand.replaceable_demand(model.project(model.localize(cohorts_df)))
