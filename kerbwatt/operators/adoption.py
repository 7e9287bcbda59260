"""Forecast plug-in shares by area and year.

Each cohort (area, class, age) has a fixed age, so its model year advances with the calendar year. Its shares are
the national shares for that model year, scaled by a local ratio that converges to 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.codes import IS_CAR, IS_PLUGIN, PLUGINS
from kerbwatt.functions.formulas import s_curve
from kerbwatt.functions.numeric import clamp, double, explode_ints
from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators.fleet import with_age_share
from kerbwatt.operators.joins import broadcast_join_if_small
from kerbwatt.operators.relational import (
    add_columns,
    alias_exprs,
    window_clause,
    aggregate_by,
)
from kerbwatt.operators.vehicles import POWERTRAIN_SHARES, standardized_ratio_exprs


def population_index(
    population: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Add ``pop_index``, the population relative to the base year. Drop municipalities missing that year."""
    is_base_year = f"calendar_year = {assumptions.adoption.population_base_year}"
    municipality_window = window_clause("municipality_id")
    indexed = add_columns(
        population,
        has_base=f"bool_or({is_base_year}) {municipality_window}",
        pop_index=f"try_divide(population, max(if({is_base_year}, population, NULL)) {municipality_window})",
    )
    return indexed.filter("has_base").drop("has_base")


def historic_sales_shares(
    vehicles: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Compute observed powertrain shares per model year, across all vehicle statuses, classes and owners."""
    sold = vehicles.filter(f"model_year <= {assumptions.snapshot_year}")
    return aggregate_by(
        sold,
        ["model_year"],
        **POWERTRAIN_SHARES,
        icev_share=f"avg(int(NOT {IS_PLUGIN}))",
    )


def logistic_sales_shares(
    spark: SparkSession, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Project powertrain shares for model years after the snapshot using the assumed logistic curves."""
    sales = assumptions.sales
    bev = s_curve("id", double(sales.bev_midpoint), sales.scale_years)
    plugin = s_curve("id", double(sales.plugin_midpoint), sales.scale_years)
    return spark.range(
        assumptions.next_year, sales.last_model_year + 1, numPartitions=1
    ).selectExpr(
        *alias_exprs(
            model_year="int(id)",
            bev_share=bev,
            phev_share=f"{plugin} - {bev}",
            icev_share=f"1 - {plugin}",
        )
    )


def sales_share_curve(
    history: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Union ``historic_sales_shares`` with the projected shares."""
    return history.unionByName(logistic_sales_shares(history.sparkSession, assumptions))


def cohort_share_grid(
    curve: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return national shares for each calendar year and each vehicle age covered by the curve."""
    grid = add_columns(curve, calendar_year=explode_ints(assumptions.adoption_years))
    return grid.filter("model_year <= calendar_year").selectExpr(
        "calendar_year", "calendar_year - model_year AS age", *curve.columns
    )


def local_calibration(counts: DataFrame, curve: DataFrame) -> DataFrame:
    """Compute observed-to-expected plug-in ratios per area and class, using the sales curve by model year."""
    with_shares = broadcast_join_if_small(counts, curve, ["model_year"], "inner")
    return aggregate_by(
        with_shares, ["area_id", "vehicle_class"], **standardized_ratio_exprs()
    )


def with_local_ratios(
    cohorts: DataFrame, curve: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the two ``local_calibration`` ratios to powertrain counts keyed on ``by``, area, class and model year.

    Uses a window over each area's few cohorts, so input already partitioned by area needs no shuffle.
    """
    with_shares = broadcast_join_if_small(
        cohorts, curve.selectExpr("model_year", *POWERTRAIN_SHARES), ["model_year"]
    )
    ratio_exprs = standardized_ratio_exprs(
        window_clause(*by, "area_id", "vehicle_class")
    )
    ratio_columns = alias_exprs(
        bev_ratio=ratio_exprs["bev_ratio"], phev_ratio=ratio_exprs["phev_ratio"]
    )
    return with_shares.selectExpr("* EXCEPT (bev_share, phev_share)", *ratio_columns)


def project_shares(
    df: DataFrame,
    curve: DataFrame,
    population: DataFrame,
    years: Iterable[int],
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Explode each row by year, adding ``age``, the shifted ``model_year``, shares and ``pop_index``.

    The input needs an area, class, model year and the local ratios; other columns pass through.
    ``is_forecast`` is false and the shares are null where the area, class, ratios or population are missing.
    """
    yearly = df.selectExpr(
        "* EXCEPT (model_year)",
        *alias_exprs(
            age=f"{assumptions.next_year} - model_year",
            municipality_id=extract_municipality_code(),
            calendar_year=explode_ints(years),
        ),
    )
    national = curve.selectExpr(
        "model_year", *(f"{plugin}_share AS {plugin}_national" for plugin in PLUGINS)
    )
    with_shares = broadcast_join_if_small(
        add_columns(yearly, model_year="calendar_year - age"), national, ["model_year"]
    )
    growth = population.selectExpr(
        "municipality_id", "calendar_year", "pop_index", "true AS has_population"
    )
    return add_columns(
        broadcast_join_if_small(
            with_shares, growth, ["municipality_id", "calendar_year"]
        ),
        is_forecast="has_population IS TRUE AND vehicle_class IS NOT NULL AND bev_ratio IS NOT NULL",
        **_scaled_shares(assumptions),
        **{
            f"{plugin}_share": f"if(is_forecast, least(1, {plugin}_scaled), NULL)"
            for plugin in PLUGINS
        },
    )


def _scaled_shares(assumptions: Assumptions) -> dict[str, str]:
    """Build expressions that scale national shares by the converging local ratios, before the final cap at 1."""
    convergence_years = (
        assumptions.adoption.convergence_year - assumptions.snapshot_year
    )
    progress = (
        f"least(1, (calendar_year - {assumptions.snapshot_year}) / {convergence_years})"
    )
    bev, phev = (
        f"if(age >= 0, coalesce(({progress} + (1 - {progress}) * {plugin}_ratio) * {plugin}_national, 0), 0)"
        for plugin in PLUGINS
    )
    if assumptions.adoption.clamp_shares:
        bev = clamp(bev, "0", "1")
        phev = clamp(phev, "0", "1 - bev_scaled")
    return {"bev_scaled": bev, "phev_scaled": phev}


def adoption_forecast(
    counts: DataFrame,
    curve: DataFrame,
    population: DataFrame,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Forecast plug-in shares and counts per area, class, age and year from ``area_fleet_counts``."""
    cohorts = with_local_ratios(with_age_share(counts), curve)
    projected = project_shares(
        cohorts, curve, population, assumptions.adoption_years, assumptions
    )
    return projected.filter("is_forecast").selectExpr(
        "area_id",
        "vehicle_class",
        "calendar_year",
        "age",
        "model_year",
        "age_share",
        "coalesce(n * pop_index, 0) AS total",
        "bev_share",
        "least(total, total * bev_scaled) AS bev_count",
        "phev_share",
        "least(total, total * phev_scaled) AS phev_count",
    )


def adoption_backtest(
    counts: DataFrame, last_train_year: int, last_test_year: int
) -> DataFrame:
    """Backtest local ratios fitted through ``last_train_year`` against area plug-in counts for later model years.

    Each area gets two predictions from the actual national mix of the holdout cars: one unscaled and one
    scaled by the area's ratio. Errors are the total absolute error divided by the observed count (WAPE).
    """
    cars = counts.filter(
        f"{IS_CAR} AND area_id IS NOT NULL AND model_year <= {last_test_year}"
    )
    national = aggregate_by(
        cars, ["model_year"], **{f"{p}_share": f"sum(n_{p}) / sum(n)" for p in PLUGINS}
    )
    ratios = local_calibration(
        cars.filter(f"model_year <= {last_train_year}"), national
    )
    holdout = cars.filter(f"model_year > {last_train_year}").join(
        national, "model_year"
    )
    powertrain_structs = (
        f"struct('{p.upper()}' AS powertrain, n_{p} AS observed, n * {p}_share AS national, "
        f"n * least(1, coalesce({p}_ratio, 1) * {p}_share) AS local)"
        for p in PLUGINS
    )
    predicted = holdout.join(ratios, ["area_id", "vehicle_class"], "left").selectExpr(
        "model_year", "n", f"inline(array({', '.join(powertrain_structs)}))"
    )
    errors = {
        f"{model}_error": f"try_divide(sum(abs({model} - observed)), sum(observed))"
        for model in ("national", "local")
    }
    return aggregate_by(
        predicted,
        ["model_year", "powertrain"],
        areas="count(*)",
        cars="sum(n)",
        observed="sum(observed)",
        **errors,
    )
