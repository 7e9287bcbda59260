"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators.relational import aggregate_by
from kerbwatt.operators.reports import explode_geo_levels

# 2**13 HyperLogLog registers give a standard error of about 1.2%; small sets are counted almost exactly.
HLL_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (10, 50, 90)


def _hll_sketch_expr(expression: str) -> str:
    return f"hll_sketch_agg({expression}, {HLL_BITS})"


def mileage_quantiles(vehicles: DataFrame) -> DataFrame:
    """Estimate percentiles of annual ``km`` per home municipality and powertrain."""
    fractions = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    quantiles = aggregate_by(
        vehicles.filter("area_id IS NOT NULL AND km IS NOT NULL"),
        [f"{extract_municipality_code()} AS municipality_id", "powertrain"],
        n="count(*)",
        km=f"percentile_approx(km, array({fractions}), {QUANTILE_ACCURACY})",
    )
    return quantiles.selectExpr(
        "* EXCEPT (km)", *(f"km[{i}] AS p{p}_km" for i, p in enumerate(PERCENTILES))
    )


def estimate_household_counts(residents: DataFrame) -> DataFrame:
    """Count residents and estimate distinct households and properties per area, municipality and country.

    ``residents`` has one housing row per person, with an area. Area sketches are merged for the higher levels.
    """
    sketch_inputs = {
        "households": "coalesce(dwelling_id, property_id)",
        "properties": "property_id",
    }
    area_sketches = aggregate_by(
        residents,
        ["area_id"],
        residents="count(*)",
        **{
            name: _hll_sketch_expr(expression)
            for name, expression in sketch_inputs.items()
        },
    )
    return aggregate_by(
        explode_geo_levels(
            area_sketches, area="area_id", municipality=extract_municipality_code()
        ),
        ["geo_level", "geo_id"],
        residents="sum(residents)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in sketch_inputs
        },
    )


def estimate_agents_per_link(traversals: DataFrame) -> DataFrame:
    """Estimate the number of distinct agents on each link. The input does not need to be deduplicated."""
    return aggregate_by(
        traversals,
        ["link_id"],
        agents=f"hll_sketch_estimate({_hll_sketch_expr('agent_id')})",
        mud_agents=f"hll_sketch_estimate({_hll_sketch_expr('if(is_mud = 1, agent_id, NULL)')})",
    )
