"""Fit the range trend and sales curves to the vehicle register instead of using assumed values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions, ChargingAssumptions
from kerbwatt.codes import IS_CAR
from kerbwatt.functions.formulas import s_curve
from kerbwatt.functions.numeric import double
from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators.relational import aggregate_by
from kerbwatt.operators.vehicles import count_powertrains

FIRST_SALES_YEAR = 2010
# The search interval starts at the span of model years and halves each step, so the final error is under a minute.
BISECTION_STEPS = 30


def fit_range_trend(
    cars: DataFrame, charging: ChargingAssumptions = DEFAULT.charging
) -> DataFrame:
    """Return a one-row least-squares fit of range on model year, evaluated at the assumed start and end years."""
    year_varies = "min(model_year) < max(model_year)"
    slope = f"if({year_varies}, regr_slope(range_km_wltp, model_year), NULL)"
    endpoints = {
        f"range_{year}_km": f"avg(range_km_wltp) + {slope} * ({year} - avg(model_year))"
        for year in (charging.range_start_year, charging.range_end_year)
    }
    has_variance = f"{year_varies} AND min(range_km_wltp) < max(range_km_wltp)"
    r_squared = f"if({has_variance}, regr_r2(range_km_wltp, model_year), NULL)"
    return aggregate_by(
        cars, [], n="count(*)", km_per_year=slope, **endpoints, r_squared=r_squared
    )


def fit_sales_curve(fleet: DataFrame, assumptions: Assumptions = DEFAULT) -> DataFrame:
    """Fit the maximum-likelihood midpoint of each municipality's BEV and PLUGIN curve at the assumed steepness.

    The likelihood is maximised where predicted and observed hits are equal. This depends only on the
    counts per model year, so each group is aggregated into a small array and solved in SQL by bisection.
    """
    min_year = FIRST_SALES_YEAR
    max_year = assumptions.snapshot_year
    scale = assumptions.sales.scale_years
    cars = fleet.filter(
        f"{IS_CAR} AND area_id IS NOT NULL AND model_year BETWEEN {min_year} AND {max_year}"
    )
    municipalities = aggregate_by(
        count_powertrains(
            cars, [f"{extract_municipality_code()} AS municipality_id", "model_year"]
        ),
        ["municipality_id"],
        years="sort_array(collect_list(struct(model_year, n AS cars)))",
        n="sum(n)",
        hits="map('BEV', sum(n_bev), 'PLUGIN', sum(n_bev + n_phev))",
    )
    targets = municipalities.selectExpr(
        "municipality_id", "years", "n", "explode(hits) AS (target, hits)"
    )

    # Closed-form solution if all cars had the middle model year. The true midpoint is within half the span of it.
    initial_guess = (
        f"{double((min_year + max_year) / 2)} - {double(scale)} * ln(hits / (n - hits))"
    )
    predicted = f"aggregate(years, 0D, (total, y) -> total + y.cars * {s_curve('y.model_year', 'guess', scale)})"
    next_guess = f"guess + sign({predicted} - hits) * {max_year - min_year} / pow(2, halving + 1)"
    midpoint = f"aggregate(sequence(1, {BISECTION_STEPS}), {initial_guess}, (guess, halving) -> {next_guess})"
    return targets.selectExpr(
        "municipality_id",
        "target",
        "n",
        "hits",
        f"if(hits > 0 AND hits < n, {midpoint}, NULL) AS midpoint",
    )
