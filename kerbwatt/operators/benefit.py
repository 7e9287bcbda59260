"""Allocate company cars to their likely drivers.

The vehicle register lists a benefit car under its company, and the tax register identifies recipients but not
their cars. Cars charge where their drivers live, so the two are matched by stratified random sampling.

The sampling steps take a list of seeds and return a ``seed`` column, so that multiple draws share one
set of shuffles. Other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, BenefitCarAllocation
from kerbwatt.codes import IS_ACTIVE, IS_CAR, IS_COMPANY_OWNED, IS_PLUGIN
from kerbwatt.functions.numeric import explode_ints
from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.ranking import rank_at_random, rank_in_order
from kerbwatt.operators.relational import (
    add_columns,
    alias_exprs,
    aggregate_by,
    with_totals,
)

STRATA = ("bev", "phev", "other")


def benefit_car_mix(
    ratios: DataFrame,
    leased_mix: DataFrame,
    config: BenefitCarAllocation = DEFAULT.draw,
) -> DataFrame:
    """Estimate benefit car powertrain shares per area by scaling the leased mix with local adoption ratios."""
    bev = "bev_ratio * leased_bev_share"
    phev = "phev_ratio * leased_phev_share"
    non_bev_share = f"greatest(0, 1 - {bev})" if config.clamp_shares else f"1 - {bev}"
    return with_totals(ratios, leased_mix).selectExpr(
        "area_id",
        "leased_bev_share",
        "leased_phev_share",
        *alias_exprs(
            bev_share=f"least(1, {bev})",
            phev_share=f"least({non_bev_share}, {phev})",
            other_share=f"greatest(0, {non_bev_share} - {phev})",
        ),
    )


def recipient_counts(recipients: DataFrame) -> DataFrame:
    """Count each area's recipients who are in the tax year's population register."""
    return aggregate_by(
        recipients.filter("in_tax_year"),
        ["area_id"],
        municipality_id="max(tax_municipality_id)",
        recipients="count(*)",
    )


def benefit_quotas(mix: DataFrame, counts: DataFrame) -> DataFrame:
    """Split each area's recipient count into expected (fractional) car counts per stratum."""
    quota_exprs = {
        f"{stratum}_quota": f"recipients * {stratum}_share" for stratum in STRATA
    }
    return counts.join(mix, "area_id").selectExpr(
        "area_id", "recipients", *alias_exprs(**quota_exprs)
    )


def municipal_quota_rollup(quotas: DataFrame) -> DataFrame:
    """Sum the quotas by municipality."""
    agg_exprs = {f"{stratum}_quota": f"sum({stratum}_quota)" for stratum in STRATA}
    return aggregate_by(
        quotas,
        alias_exprs(municipality_id=extract_municipality_code()),
        areas="count(*)",
        **agg_exprs,
    )


def shuffle_recipients(recipients: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Assign recipients a random ``draw_rank`` within each seed and area, dropping those with a null area."""
    seeded = add_columns(
        recipients.filter("area_id IS NOT NULL"), seed=explode_ints(seeds)
    )
    return rank_at_random(
        seeded,
        ["seed", "area_id"],
        "person_id",
        "seed || ':person'",
        "draw_rank",
        bucket_digits=1,
    )


def assign_powertrain_by_quota(
    ranked_recipients: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Assign ``stratum`` by filling each area's quotas in ``draw_rank`` order, then rank each stratum by benefit.

    A quota takes the ranks strictly below it. Quotas are rounded first because floating-point error can push
    a whole number slightly up or down, and a single changed stratum shifts every subsequent match.
    """
    limits = quotas.selectExpr(
        "area_id",
        "round(bev_quota, 9) AS bev_limit",
        "round(bev_quota + phev_quota, 9) AS plugin_limit",
    )
    assigned = lookup(ranked_recipients, limits, ["area_id"], "inner").selectExpr(
        "* EXCEPT (bev_limit, plugin_limit)",
        "CASE WHEN draw_rank < bev_limit THEN 'BEV' WHEN draw_rank < plugin_limit THEN 'PHEV' "
        "ELSE 'OTHER' END AS stratum",
    )
    return rank_in_order(
        assigned, ["seed", "stratum"], ["car_benefit", "person_id"], "match_rank"
    )


def is_in_pool(config: BenefitCarAllocation = DEFAULT.draw) -> str:
    """Return the SQL predicate for vehicles eligible for allocation: active, recent company cars, leased or not."""
    return f"{IS_ACTIVE} AND {IS_CAR} AND {IS_COMPANY_OWNED} AND model_year >= {config.first_model_year}"


def shuffle_company_pool(pool: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Assign pool cars a random ``match_rank`` within each seed and ``stratum``."""
    seeded = add_columns(
        pool, stratum=f"if({IS_PLUGIN}, powertrain, 'OTHER')", seed=explode_ints(seeds)
    )
    return rank_at_random(
        seeded, ["seed", "stratum"], "vehicle_id", "seed || ':vehicle'", "match_rank"
    )


def match_benefit_cars(
    ranked_recipients: DataFrame, ranked_cars: DataFrame
) -> DataFrame:
    """Join recipients to cars one-to-one. If a stratum has too few cars, the highest-benefit recipients get none."""
    return ranked_cars.join(ranked_recipients, ["seed", "stratum", "match_rank"])
