"""Powertrain classification of the vehicle register, and aggregates by model year and area."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from kerbwatt import codes
from kerbwatt.codes import (
    IS_ACTIVE,
    IS_BEV,
    IS_CAR,
    IS_COMPANY_OWNED,
    IS_LEASED,
    IS_PHEV,
    IS_PRIVATE,
    PLUGINS,
)
from kerbwatt.functions.numeric import observed_to_expected
from kerbwatt.functions.text import clean_label
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.relational import add_columns, replace_columns, aggregate_by
from kerbwatt.sources.schemas import VEHICLES

IS_PRIVATE_CAR = f"{IS_ACTIVE} AND {IS_CAR} AND {IS_PRIVATE}"
CLASSIFIED_COLUMNS = ("vehicle_id", "vehicle_class", "model_year", "powertrain")
POWERTRAIN_COUNTS = {
    "n": "count(*)",
    "n_bev": f"count_if({IS_BEV})",
    "n_phev": f"count_if({IS_PHEV})",
}
POWERTRAIN_SHARES = {
    "bev_share": f"avg(int({IS_BEV}))",
    "phev_share": f"avg(int({IS_PHEV}))",
}


def classify_powertrain(vehicles: DataFrame) -> DataFrame:
    """Clean the labels and add ``powertrain``: BEV, PHEV, ICEV or OTHER.

    Older plug-ins often lack a label, so the fuel codes are checked too. Only the plug-in hybrid label
    takes precedence over them. Other columns pass through.
    """
    is_electric = f"fuel1 = {codes.FUEL_ELECTRIC}"
    rules = {
        "PHEV": f"ev_label = '{codes.LABEL_PLUGIN_HYBRID}'",
        "ICEV": f"NOT {is_electric} OR ev_label = '{codes.LABEL_HYBRID}'",
        "BEV": f"({is_electric} AND fuel2 = {codes.FUEL_NONE}) OR ev_label = '{codes.LABEL_ELECTRIC}'",
    }
    when_clauses = " ".join(
        f"WHEN {rule} THEN '{powertrain}'" for powertrain, rule in rules.items()
    )
    cleaned = replace_columns(
        vehicles, **{label: clean_label(label) for label in VEHICLES.labels}
    )
    return add_columns(cleaned, powertrain=f"CASE {when_clauses} ELSE 'OTHER' END")


def deduplicate_vehicles(
    vehicles: DataFrame, columns: Iterable[str], where: str = "true"
) -> DataFrame:
    """Classify and deduplicate the raw register, returning ``vehicle_id`` and the given columns.

    Rows are filtered and columns pruned before deduplication to reduce the shuffle size.
    """
    output_columns = dict.fromkeys(["vehicle_id", *columns])
    return (
        classify_powertrain(vehicles)
        .filter(where)
        .selectExpr(*output_columns)
        .distinct()
    )


def count_powertrains(vehicles: DataFrame, by: Iterable[str]) -> DataFrame:
    """Count all vehicles (``n``) and the plug-ins (``n_bev``, ``n_phev``) in each group."""
    return aggregate_by(vehicles, by, **POWERTRAIN_COUNTS)


def model_year_mix(vehicles: DataFrame) -> DataFrame:
    """Compute national plug-in shares among all active vehicles, by class and model year."""
    return aggregate_by(
        vehicles.filter(IS_ACTIVE),
        ["vehicle_class", "model_year"],
        n="count(*)",
        **POWERTRAIN_SHARES,
    )


def leased_fleet_mix(vehicles: DataFrame) -> DataFrame:
    """Return one row with the plug-in shares among leased company cars, a proxy for benefit cars."""
    leased = vehicles.filter(
        f"{IS_ACTIVE} AND {IS_CAR} AND {IS_COMPANY_OWNED} AND {IS_LEASED}"
    )
    share_exprs = {
        f"leased_{name}": f"coalesce({share}, 0)"
        for name, share in POWERTRAIN_SHARES.items()
    }
    return aggregate_by(leased, [], **share_exprs)


def with_owner(vehicles: DataFrame, people: DataFrame) -> DataFrame:
    """Join each vehicle to its owner in ``people``, which must be unique on ``person_id``."""
    owners = people.withColumnRenamed("person_id", "owner_id")
    return lookup(vehicles, owners, ["owner_id"], spread_by="vehicle_id")


def standardized_ratio_exprs(window: str = "") -> dict[str, str]:
    """Build aggregate expressions comparing observed plug-in counts with those expected from national shares.

    They read ``n``, ``n_bev``, ``n_phev`` and the shares for each row's model year, and skip rows
    with null shares. Pass a ``window`` clause to evaluate them as window functions.
    """
    agg_exprs = {}
    for plugin in PLUGINS:
        observed = f"sum(if({plugin}_share IS NULL, NULL, n_{plugin})) {window}"
        expected = f"sum(n * {plugin}_share) {window}"
        agg_exprs[f"{plugin}_observed"] = observed
        agg_exprs[f"{plugin}_expected"] = expected
        agg_exprs[f"{plugin}_ratio"] = observed_to_expected(observed, expected)
    return agg_exprs


def standardized_adoption_ratio(
    car_counts: DataFrame, national_mix: DataFrame
) -> DataFrame:
    """Compute each area's ratio of observed to expected plug-in cars, standardized by model year.

    ``car_counts`` holds powertrain counts by area and model year; ``national_mix`` comes from ``model_year_mix``.
    """
    car_shares = national_mix.filter(IS_CAR).selectExpr(
        "model_year", *POWERTRAIN_SHARES
    )
    return aggregate_by(
        car_counts.join(car_shares, "model_year"),
        ["area_id"],
        n="sum(n)",
        **standardized_ratio_exprs(),
    )
