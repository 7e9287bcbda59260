"""Expected vehicles, charging energy and charging sessions.

Every measure is a sum over vehicles of a product of two kinds of factors: static vehicle attributes
(distance, dwelling and parking) and yearly cohort factors (shares, growth, consumption and session size).
Vehicles are therefore pre-aggregated into cohorts once, and only the cohorts are expanded to one row per
year. Terms with a null factor are skipped, and a sum with no remaining terms is null rather than 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions, ChargingAssumptions
from kerbwatt.codes import PLUGINS
from kerbwatt.functions import formulas
from kerbwatt.functions.numeric import double, round_to_bigint
from kerbwatt.operators.adoption import project_shares, with_local_ratios
from kerbwatt.operators.energy import is_in_consumption_sample, with_climate
from kerbwatt.operators.fleet import COHORT
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.relational import (
    add_columns,
    alias_exprs,
    window_clause,
    aggregate_by,
)
from kerbwatt.operators.vehicles import POWERTRAIN_COUNTS

# Fleet segments reported in the forecast: column suffix -> per-vehicle weight column.
PARTS = {"_mud": "is_mud", "_pp": "p_public"}
# The vehicle columns that this module reads.
VEHICLE_COLUMNS = (
    "vehicle_id",
    *COHORT,
    "powertrain",
    "wh_per_km",
    "km",
    "electric_share",
    *PARTS.values(),
)
LOCAL_FACTORS = ("bev_ratio", "phev_ratio", "base_kwh_per_km", "climate")


def with_usage(fleet: DataFrame, assumptions: Assumptions = DEFAULT) -> DataFrame:
    """Add each vehicle's annual ``km`` and the ``electric_share`` it would have as a plug-in hybrid."""
    return add_columns(
        fleet,
        km=formulas.annual_distance_km(assumptions),
        electric_share=formulas.electric_share(assumptions.usage),
    )


def vehicle_features(
    vehicles: DataFrame,
    consumption: DataFrame,
    climate: DataFrame,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Build the per-vehicle demand features from a fleet with usage and parking columns."""
    local_consumption = consumption.selectExpr(
        "area_id", "wh_per_km AS local_wh_per_km"
    )
    enriched = lookup(vehicles, local_consumption, ["area_id"], spread_by="vehicle_id")
    return with_climate(enriched, climate, "annual_multiplier AS climate").selectExpr(
        "vehicle_id",
        "area_id",
        "vehicle_class",
        "is_mud",
        f"{assumptions.next_year} - model_year AS age",
        "km",
        f"coalesce(local_wh_per_km, {double(assumptions.usage.national_wh_per_km)}) / 1000 AS base_kwh_per_km",
        "climate",
        "p_public",
        "electric_share",
    )


def distance_sums(parts: Mapping[str, str]) -> dict[str, str]:
    """Return aggregate expressions for the electric kilometres each fleet segment would drive as BEVs or PHEVs."""
    sums = {}
    for part, weight in parts.items():
        sums[f"bev_km{part}"] = f"sum({weight} * km)"
        sums[f"phev_km{part}"] = f"sum({weight} * km * electric_share)"
    return sums


def sum_cohorts(
    vehicles: DataFrame,
    assumptions: Assumptions = DEFAULT,
    parts: Mapping[str, str] = PARTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a fleet with usage and parking columns to one row per area, class and model year."""
    in_sample = is_in_consumption_sample(assumptions.usage)
    return aggregate_by(
        vehicles,
        [*by, *COHORT],
        **POWERTRAIN_COUNTS,
        sample_size=f"count_if({in_sample})",
        sample_wh=f"sum(if({in_sample}, wh_per_km, 0))",
        **{f"n{part}": f"sum({weight})" for part, weight in parts.items()},
        **distance_sums({"": "1", **parts}),
    )


def with_local_factors(
    cohorts: DataFrame,
    curve: DataFrame,
    climate: DataFrame,
    assumptions: Assumptions = DEFAULT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the area- and class-specific ``LOCAL_FACTORS`` to the output of ``sum_cohorts``."""
    area_window = window_clause(*by, "area_id")
    wh_per_km = formulas.local_wh_per_km(
        f"sum(sample_wh) {area_window}",
        f"sum(if(has_climate, sample_size, 0)) {area_window}",
        assumptions.usage,
    )
    enriched = with_climate(
        cohorts, climate, "annual_multiplier AS climate", "true AS has_climate"
    )
    return with_local_ratios(
        add_columns(enriched, base_kwh_per_km=f"{wh_per_km} / 1000"), curve, by
    )


def join_local_factors(rows: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Join the local factors from ``cohorts`` to ``rows`` on area and class, using null-safe key matching."""
    join_key_expr = "struct(area_id, vehicle_class) AS _group"
    factors = aggregate_by(
        cohorts,
        ["area_id", "vehicle_class"],
        **{name: f"max({name})" for name in LOCAL_FACTORS},
    )
    return lookup(
        rows.selectExpr("*", join_key_expr),
        factors.selectExpr(join_key_expr, *LOCAL_FACTORS),
        ["_group"],
    ).drop("_group")


def project(
    rows: DataFrame,
    curve: DataFrame,
    population: DataFrame,
    years: Iterable[int],
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Expand cohorts or vehicles with local factors to one row per year, adding shares, consumption and range.

    The input rows are not shuffled. Rows with a null age have no model year, so their shares are null.
    """
    projected = project_shares(rows, curve, population, years, assumptions).selectExpr(
        "* EXCEPT (bev_share, phev_share)",
        *(
            f"if(age IS NULL, NULL, {plugin}_share) AS {plugin}_share"
            for plugin in PLUGINS
        ),
        *alias_exprs(
            kwh_per_km=f"base_kwh_per_km * {formulas.efficiency_trend('model_year', assumptions)}",
            range_km=formulas.range_km("model_year", assumptions.charging),
            battery_kwh="range_km * kwh_per_km",
        ),
    )
    return session_energy(projected, assumptions.charging)


def session_energy(
    projected: DataFrame, charging: ChargingAssumptions = DEFAULT.charging
) -> DataFrame:
    """Add the kWh per session for BEVs and PHEVs. Climate affects the session count, not the session size."""
    return add_columns(
        projected,
        bev_session_kwh=f"{formulas.bev_session_km('range_km', charging)} * kwh_per_km",
        phev_session_kwh=f"{formulas.phev_session_km('range_km', charging)} * kwh_per_km",
    )


def project_vehicle_years(projected: DataFrame) -> DataFrame:
    """Return each vehicle's yearly projection, holding its age constant and ignoring its current powertrain."""
    return projected.selectExpr(
        "vehicle_id",
        "calendar_year",
        "area_id",
        "model_year",
        "kwh_per_km",
        "range_km",
        "battery_kwh",
        "km * kwh_per_km * climate AS kwh",
        "bev_session_kwh",
        "phev_session_kwh",
        "bev_share",
        "phev_share",
        "pop_index",
    )


def plugin_energy(part: str) -> str:
    """Return a SQL expression for the combined yearly BEV and PHEV kWh in one segment of a projected cohort."""
    return f"pop_index * ({_energy('bev', part)} + {_energy('phev', part)})"


def public_sessions(plugin: str, part: str, grow_sessions: bool) -> str:
    """Return a SQL expression for one plug-in type's yearly charging sessions in a projected cohort segment."""
    return f"{'pop_index * ' if grow_sessions else ''}try_divide({_energy(plugin, part)}, {plugin}_session_kwh)"


def _energy(plugin: str, part: str) -> str:
    """Return a SQL expression for one plug-in type's yearly kWh in a cohort segment, before population growth."""
    return f"{plugin}_share * {plugin}_km{part} * kwh_per_km * climate"


def _measures(grow_sessions: bool = False) -> dict[str, str]:
    parts = ("", *PARTS)
    measures = {f"vehicles{part}": f"sum(pop_index * n{part})" for part in parts}
    for plugin in PLUGINS:
        public_vehicles = f"{plugin}_share * n_pp"
        session_kwh = f"{plugin}_session_kwh"
        measures |= {
            f"{plugin}{part}": f"sum(pop_index * {plugin}_share * n{part})"
            for part in parts
        }
        measures |= {
            f"{plugin}_kwh{part}": f"sum(pop_index * {_energy(plugin, part)})"
            for part in parts
        }
        measures[f"{plugin}_kwh_per_session"] = (
            f"try_divide(sum({public_vehicles} * {session_kwh}), sum({public_vehicles}))"
        )
        measures[f"{plugin}_sessions"] = (
            f"sum({public_sessions(plugin, '_pp', grow_sessions)})"
        )
    return measures


MEASURES = tuple(_measures())


def aggregate_demand(
    projected: DataFrame, assumptions: Assumptions = DEFAULT, by: Sequence[str] = ()
) -> DataFrame:
    """Sum projected cohorts per area and year, unrounded. Sessions cover publicly parked vehicles only."""
    return aggregate_by(
        projected,
        [*by, "area_id", "calendar_year"],
        **_measures(assumptions.charging.grow_sessions),
    )


def round_demand(demand: DataFrame) -> DataFrame:
    """Round the output of ``aggregate_demand`` to integers and add the combined BEV and PHEV session measures."""
    rounded = demand.selectExpr(
        "area_id",
        "calendar_year",
        *(f"{round_to_bigint(name)} AS {name}" for name in MEASURES),
    )
    return combine_ev_sessions(rounded)


def combine_ev_sessions(rounded: DataFrame) -> DataFrame:
    """Add ``ev_kwh_per_session`` and ``ev_sessions`` from rounded figures, so that users can reproduce them."""
    sessions = " + ".join(f"{plugin}_sessions" for plugin in PLUGINS)
    energy = " + ".join(
        f"double({plugin}_sessions) * {plugin}_kwh_per_session" for plugin in PLUGINS
    )
    return add_columns(
        rounded,
        ev_kwh_per_session=round_to_bigint(f"try_divide({energy}, {sessions})"),
        ev_sessions=sessions,
    )
