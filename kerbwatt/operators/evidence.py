"""Associations of plug-in ownership with parking and public chargers. These do not imply causation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbwatt.codes import IS_BEV, IS_CAR
from kerbwatt.functions.instants import utc_year
from kerbwatt.functions.numeric import correlation, explode_ints, observed_to_expected
from kerbwatt.operators.outlets import first_records
from kerbwatt.operators.relational import union_by_name, aggregate_by
from kerbwatt.operators.vehicles import POWERTRAIN_SHARES, count_powertrains


def adoption_by_parking(fleet: DataFrame, powertrain_mix: DataFrame) -> DataFrame:
    """Compare observed and expected plug-in counts among private cars, by dwelling type and parking band."""
    p_public = "round(p_public, 9)"
    band = (
        f"CASE WHEN p_public IS NULL THEN 'unknown' WHEN {p_public} = 0 THEN 'private' "
        f"WHEN {p_public} < 0.5 THEN 'mixed' ELSE 'public' END"
    )
    cars = fleet.filter(f"is_benefit_car = 0 AND {IS_CAR}")
    counts = count_powertrains(
        cars, ["is_mud", f"{band} AS parking_band", "model_year"]
    )
    national_shares = powertrain_mix.filter(IS_CAR).selectExpr(
        "model_year", "bev_share + phev_share AS plugin_share"
    )
    observed = "sum(n_bev + n_phev)"
    expected = "sum(n * plugin_share)"
    return aggregate_by(
        counts.join(national_shares, "model_year"),
        ["is_mud", "parking_band"],
        n="sum(n)",
        observed=observed,
        expected=expected,
        ratio=observed_to_expected(observed, expected),
    )


def supply_adoption_correlation(fleet: DataFrame, supply: DataFrame) -> DataFrame:
    """Return a single row with the correlation between BEV share and outlet count across areas."""
    shares = aggregate_by(
        fleet.filter("area_id IS NOT NULL"),
        ["area_id"],
        bev_share=POWERTRAIN_SHARES["bev_share"],
    )
    return aggregate_by(
        shares.join(supply, "area_id", "left"),
        [],
        areas="count(*)",
        correlation=correlation("bev_share", "coalesce(outlets, 0)"),
    )


def supply_adoption_lead_lag(
    fleet: DataFrame, records: DataFrame, years: Sequence[int], lags: Sequence[int]
) -> DataFrame:
    """Correlate each area's new BEVs in a year with its new outlets ``lag_years`` later."""
    new_bevs = aggregate_by(
        fleet.filter("area_id IS NOT NULL"),
        ["area_id"],
        **{
            f"bevs_{year}": f"count_if({IS_BEV} AND year(first_registered) = {year})"
            for year in years
        },
    )
    new_outlets = aggregate_by(
        first_records(records, ["area_id", "updated_at"]),
        ["area_id"],
        **{
            f"outlets_{year}": f"count_if({utc_year('updated_at')} = {year})"
            for year in years
        },
    )
    year_pairs = ", ".join(
        f"struct({lag} AS lag_years, bevs_{year} AS bevs, coalesce(outlets_{year + lag}, 0) AS outlets)"
        for lag in lags
        for year in years
        if year + lag in years
    )
    pairs = new_bevs.join(new_outlets, "area_id", "left").selectExpr(
        f"inline(array({year_pairs}))"
    )
    all_lags = fleet.sparkSession.sql(f"SELECT {explode_ints(lags)} AS lag_years")
    return aggregate_by(
        union_by_name([pairs, all_lags]),
        ["lag_years"],
        pairs="count(bevs)",
        correlation=correlation("bevs", "outlets"),
    )
