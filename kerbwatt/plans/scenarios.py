"""Scenario analysis: run the model under several sets of assumptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.assumptions import PUBLISHED_PARKING, Assumptions
from kerbwatt.codes import PLUGINS
from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators.demand import MEASURES
from kerbwatt.operators.relational import union_by_name, aggregate_by
from kerbwatt.plans.model import DemandModel
from kerbwatt.session import run_concurrently
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import materialize


def compare_demand(
    inputs: Inputs,
    scenarios: Mapping[str | int, Assumptions],
    label_column: str,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute unrounded ``measures`` per known area and year for each scenario, identified by ``label_column``.

    Scenarios share every stage whose assumptions match. One that leaves the draw, parking and usage
    assumptions unchanged reuses the materialized cohorts and skips all vehicle-level processing.
    """
    model = DemandModel(inputs, keep=["cohorts"])

    def run_scenario(label: str | int) -> DataFrame:
        demand = model.under(scenarios[label]).demand.filter("area_id IS NOT NULL")
        materialized = materialize(
            demand.selectExpr("area_id", "calendar_year", *measures), "case"
        )
        return materialized.select(F.lit(label).alias(label_column), "*")

    return union_by_name(run_concurrently(inputs.spark, run_scenario, scenarios))


def compare_municipalities(
    inputs: Inputs, scenarios: Mapping[str | int, Assumptions], label_column: str
) -> DataFrame:
    """Sum publicly parked plug-ins, their energy and their sessions per scenario, municipality and year."""
    measures = [
        f"{plugin}_{measure}"
        for measure in ("pp", "kwh_pp", "sessions")
        for plugin in PLUGINS
    ]
    return aggregate_by(
        compare_demand(inputs, scenarios, label_column, measures),
        [
            label_column,
            f"{extract_municipality_code()} AS municipality_id",
            "calendar_year",
        ],
        **{measure: f"sum({measure})" for measure in measures},
    )


def standard_scenarios(base: Assumptions) -> dict[str, Assumptions]:
    """Return the baseline and the most commonly requested alternatives, each with a single change."""
    return {
        "coded": base,
        "phev_battery_30": base.changed(charging={"phev_battery_fraction": 0.3}),
        "published_parking": base.changed(parking=PUBLISHED_PARKING),
        "clamped_shares": base.changed(adoption={"clamp_shares": True}),
        "grown_sessions": base.changed(charging={"grow_sessions": True}),
    }


def shift_sales_curves(base: Assumptions, years: float) -> Assumptions:
    """Return a copy of ``base`` with both sales curve midpoints delayed by ``years``."""
    sales = base.sales
    return base.changed(
        sales={
            "bev_midpoint": sales.bev_midpoint + years,
            "plugin_midpoint": sales.plugin_midpoint + years,
        }
    )
