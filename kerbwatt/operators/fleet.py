"""The household fleet: privately owned vehicles and benefit cars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.codes import IS_ACTIVE, IS_PRIVATE
from kerbwatt.functions.numeric import explode_ints
from kerbwatt.functions.text import extract_municipality_code
from kerbwatt.operators.relational import add_columns, alias_exprs, window_clause
from kerbwatt.operators.vehicles import count_powertrains

COHORT = ("area_id", "vehicle_class", "model_year")
# Columns that identify each fleet vehicle's owner and user.
USER_COLUMNS = (
    "vehicle_id",
    "owner_id",
    "owner_org_id",
    "benefit_user_id",
    "is_benefit_car",
    "driver_id",
)


def household_fleet(
    register: DataFrame, matches: DataFrame, seeds: Sequence[int] = ()
) -> DataFrame:
    """Union active private vehicles of every class with the matched benefit cars, adding ``driver_id``.

    ``register`` has the home columns of each vehicle's owner. ``matches`` has the same columns, populated
    from the matched person, so no join is needed. If ``seeds`` is given, there is one fleet per ``seed``.
    """
    common_columns = [
        column for column in register.columns if column in matches.columns
    ]
    private_exprs = alias_exprs(
        benefit_user_id="bigint(NULL)", is_benefit_car="0", driver_id="owner_id"
    )
    benefit_exprs = alias_exprs(
        benefit_user_id="person_id", is_benefit_car="1", driver_id="person_id"
    )
    if seeds:
        private_exprs = [*private_exprs, f"{explode_ints(seeds)} AS seed"]
        benefit_exprs = [*benefit_exprs, "seed"]
    private_vehicles = register.filter(f"{IS_ACTIVE} AND {IS_PRIVATE}")
    return private_vehicles.selectExpr(*common_columns, *private_exprs).unionByName(
        matches.selectExpr(*common_columns, *benefit_exprs)
    )


def area_fleet_counts(cohorts: DataFrame) -> DataFrame:
    """Return powertrain counts by home area, class and model year, including vehicles with a null area."""
    return cohorts.selectExpr(
        *COHORT, "n_bev", "n_phev", "n - n_bev - n_phev AS n_other", "n"
    )


def with_age_share(counts: DataFrame) -> DataFrame:
    """Add each cohort's share of its area's vehicles across all classes."""
    return add_columns(counts, age_share=f"n / sum(n) {window_clause('area_id')}")


def fleet_age_distribution(
    counts: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each area's class and age distribution, which the forecast holds constant."""
    return with_age_share(counts).selectExpr(
        "area_id",
        "vehicle_class",
        f"{assumptions.next_year} - model_year AS age",
        "n",
        "age_share",
    )


def benefit_car_relocation(matches: DataFrame) -> DataFrame:
    """Count benefit cars by the company's municipality and the user's home municipality."""
    return count_powertrains(
        matches,
        alias_exprs(
            registered_in="municipality_id", driven_in=extract_municipality_code()
        ),
    )
