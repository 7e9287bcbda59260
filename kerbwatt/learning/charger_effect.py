"""Estimate the effect of a public charger within walking distance on plug-in adoption.

Operators build where plug-ins are already common, so a naive comparison overstates the effect. This module
uses difference-in-differences instead. Treated cars (a charger opens near the home) are compared with
control cars (none opens) from the same area and year of first registration, which controls for area-level
preferences and trends. The pre-treatment gap is then subtracted, which controls for fixed differences
between treated and control homes within an area.

The estimate includes two placebo tests: there should be no effect in the year before the opening, or for
homes with private parking. The register only records each car's current location, so relocations and
second-hand sales bias the estimate towards zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.codes import IS_CAR, IS_PLUGIN
from kerbwatt.functions.geometry import HAS_POSITION, POSITION
from kerbwatt.functions.instants import utc_year
from kerbwatt.operators.outlets import IS_OPEN
from kerbwatt.operators.proximity import Sites, prepare_sites, within_reach
from kerbwatt.operators.relational import (
    add_columns,
    alias_exprs,
    window_clause,
    aggregate_by,
)
from kerbwatt.sources.store import materialize

STUDY_YEARS = 12
# Event-time periods, in years from the charger's opening to the car's first registration.
BASELINE = "since_opening <= -2"
PERIODS = {
    "year_before": "since_opening = -1",
    "opening_year": "since_opening = 0",
    "first_year_after": "since_opening = 1",
    "second_year_after": "since_opening = 2",
    "later_years": "since_opening >= 3",
    "all_years_after": "since_opening >= 1",
}
# Half the width of a 95% confidence interval, in standard errors.
Z_95 = 1.96


def get_charger_openings(
    outlet_records: DataFrame, assumptions: Assumptions = DEFAULT
) -> Sites:
    """Return the sites that had an outlet in service by the snapshot year, with the first such year as ``opened``."""
    deduped = aggregate_by(
        outlet_records,
        ["outlet_id", "updated_at"],
        state="max_by(struct(x_m, y_m, in_service), record_id)",
    ).selectExpr("state.*", f"{utc_year('updated_at')} AS opened")
    in_service = deduped.filter(f"{IS_OPEN} AND opened <= {assumptions.snapshot_year}")
    return prepare_sites(in_service, assumptions.chargers.walk_m, opened="min")


def get_exposed_cars(
    fleet_parking: DataFrame, chargers: Sites, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return the private cars in the study, with the year in which a charger first ``opened`` near each home."""
    year_range = (
        f"{assumptions.next_year - STUDY_YEARS} AND {assumptions.snapshot_year}"
    )
    cars = fleet_parking.filter(
        f"is_benefit_car = 0 AND {IS_CAR} AND p_public IS NOT NULL AND {HAS_POSITION} "
        f"AND year(first_registered) BETWEEN {year_range}"
    ).selectExpr(
        "vehicle_id",
        "area_id",
        *POSITION,
        *alias_exprs(
            parking="if(p_public > 0, 'public', 'private')",
            registered="year(first_registered)",
            is_plugin=f"int({IS_PLUGIN})",
        ),
    )
    return within_reach(materialize(cars, "new_cars"), chargers)


def estimate_effect(cars: DataFrame) -> DataFrame:
    """Estimate the ``effect`` on the plug-in share per ``parking`` type and ``period``, with a confidence interval.

    Standard errors are clustered by area, since neighbours share chargers and other local factors.
    """
    # Each cohort (cars with the same opening year) is compared with controls from its area and registration year.
    stratum_window = window_clause("parking", "area_id", "registered")
    cohorts = aggregate_by(
        cars,
        ["parking", "area_id", "registered", "opened"],
        n="count(*)",
        share="avg(is_plugin)",
        controls=f"sum(if(opened IS NULL, count(*), 0)) {stratum_window}",
        control_share=f"max(if(opened IS NULL, avg(is_plugin), NULL)) {stratum_window}",
    )
    period_entries = ", ".join(
        f"'{name}', {condition}" for name, condition in PERIODS.items()
    )
    comparisons = add_columns(
        cohorts.filter("opened IS NOT NULL AND controls > 0"),
        since_opening="registered - opened",
        weight="n / (n + controls) * controls",
        lead="weight * (share - control_share)",
    ).selectExpr("*", f"explode(map({period_entries})) AS (period, in_period)")
    area_totals = aggregate_by(
        comparisons,
        ["parking", "period", "area_id"],
        cars="sum(if(in_period, n, 0))",
        lead="sum(if(in_period, lead, 0))",
        weight="sum(if(in_period, weight, 0))",
        base_lead=f"sum(if({BASELINE}, lead, 0))",
        base_weight=f"sum(if({BASELINE}, weight, 0))",
    )
    return _pool_area_estimates(area_totals.filter("weight + base_weight > 0"))


def _pool_area_estimates(area_totals: DataFrame) -> DataFrame:
    """Pool across areas. The effect is a difference of two ratios of sums; the delta method gives its variance."""
    gap = "try_divide(sum(lead), sum(weight))"
    base_gap = "try_divide(sum(base_lead), sum(base_weight))"
    gradient = {
        "lead": "try_divide(1, sum(weight))",
        "weight": f"-try_divide({gap}, sum(weight))",
        "base_lead": "-try_divide(1, sum(base_weight))",
        "base_weight": f"try_divide({base_gap}, sum(base_weight))",
    }
    variance = " + ".join(
        f"{gradient[a]} * {gradient[b]} * sum({a} * {b})"
        for a in gradient
        for b in gradient
    )
    pooled = aggregate_by(
        area_totals,
        ["parking", "period"],
        areas="count(*)",
        cars="sum(cars)",
        gap=gap,
        baseline_gap=base_gap,
        effect=f"{gap} - {base_gap}",
        std_error=f"sqrt(abs({variance}) * try_divide(count(*), count(*) - 1))",
    )
    return add_columns(
        pooled,
        effect_low=f"effect - {Z_95} * std_error",
        effect_high=f"effect + {Z_95} * std_error",
    )
