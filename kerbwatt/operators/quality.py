"""Data quality checks and audits for the inputs and the forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.codes import FUEL_ELECTRIC, LABEL_ELECTRIC
from kerbwatt.errors import DataError
from kerbwatt.functions.formulas import days_in_service
from kerbwatt.functions.numeric import double
from kerbwatt.functions.text import (
    clean_label,
    is_plain_number,
    extract_municipality_code,
)
from kerbwatt.operators.energy import with_climate
from kerbwatt.operators.joins import broadcast_join_if_small
from kerbwatt.operators.relational import (
    add_columns,
    alias_exprs,
    window_clause,
    aggregate_by,
)
from kerbwatt.sources.schemas import Table

# Tolerance for floating-point rounding when checking share bounds.
SHARE_TOLERANCE = 1e-9


def require_unique(
    df: DataFrame, key_columns: Sequence[str], dataset_name: str
) -> None:
    """Raise ``DataError`` with an example if any key is null or duplicated."""
    is_invalid = " OR ".join(
        ["rows > 1", *(f"{column} IS NULL" for column in key_columns)]
    )
    if (
        example := aggregate_by(df, key_columns, rows="count(*)")
        .filter(is_invalid)
        .first()
    ):
        raise DataError(
            f"{dataset_name} must have one row per {', '.join(key_columns)}, but has {example.asDict()}"
        )


def duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return each duplicate key in a table with its total and distinct row counts.

    Counting uses only the key columns. Rows are hashed to 128 bits before the join to avoid shuffling wide columns.
    """
    # Wrapping the key in a struct makes the join null-safe.
    key_expr = f"struct({', '.join(table.key)}) AS key"
    duplicates = (
        aggregate_by(df, table.key, row_count="count(*)")
        .filter("row_count > 1")
        .selectExpr(key_expr, "row_count")
    )
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in df.columns)
    row_hashes = df.selectExpr(
        key_expr,
        f"xxhash64(1, {hash_inputs}) AS high",
        f"xxhash64(2, {hash_inputs}) AS low",
    )
    variant_counts = aggregate_by(
        row_hashes.join(duplicates, "key"),
        duplicates.columns,
        variants="count(DISTINCT high, low)",
    )
    key_id, key_detail, *_ = (*(f"key.{column}" for column in table.key), "int(NULL)")
    return variant_counts.selectExpr(
        *alias_exprs(
            table_name=f"'{table.name}'", key_id=key_id, key_detail=key_detail
        ),
        "row_count",
        "variants",
    )


def add_defect_reasons(
    vehicles: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Add ``reasons``, an array of the validation rules a raw vehicle record fails. It is empty for valid records."""
    defect_conditions = {
        "no_model_year": "model_year IS NULL",
        "negative_age": f"model_year > {assumptions.next_year}",
        "no_service_days": f"model_year >= {assumptions.snapshot_year} "
        f"AND coalesce({days_in_service(assumptions)}, 0) <= 0",
        "negative_distance": "distance_10km < 0",
        "label_conflict": f"{clean_label('ev_label')} = '{LABEL_ELECTRIC}' AND fuel1 != {FUEL_ELECTRIC}",
        "unreadable_wltp": f"NOT {is_plain_number('wh_per_km_wltp')}",
    }
    reason_exprs = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in defect_conditions.items()
    )
    return add_columns(vehicles, reasons=f"array_compact(array({reason_exprs}))")


def audit_linkage(
    fleet: DataFrame, population: DataFrame, climate: DataFrame
) -> DataFrame:
    """Count vehicles by municipality of registration and the first failed lookup that the forecast needs."""
    populated_municipalities = population.selectExpr(
        "municipality_id AS home", "true AS has_population"
    ).distinct()
    enriched_fleet = with_climate(
        add_columns(fleet, home=extract_municipality_code()),
        climate,
        "annual_multiplier",
    )
    required_columns = {
        "no_residence": "has_residence",
        "no_area": "area_id",
        "no_population": "has_population",
        "no_climate": "annual_multiplier",
        "no_housing": "has_housing",
        "no_property": "property_id",
    }
    outcome_cases = " ".join(
        f"WHEN {column} IS NULL THEN '{outcome}'"
        for outcome, column in required_columns.items()
    )
    counts = aggregate_by(
        broadcast_join_if_small(enriched_fleet, populated_municipalities, ["home"]),
        ["municipality_id", f"CASE {outcome_cases} ELSE 'linked' END AS outcome"],
        n="count(*)",
    )
    return add_columns(
        counts, fleet_share=f"n / sum(n) {window_clause('municipality_id')}"
    )


def audit_shares(adoption: DataFrame) -> DataFrame:
    """Count the cohorts of ``adoption_forecast`` whose shares are negative or sum to more than 1."""
    has_negative_share = f"least(bev_share, phev_share) < {double(-SHARE_TOLERANCE)}"
    sum_exceeds_one = f"bev_share + phev_share > {double(1 + SHARE_TOLERANCE)}"
    return aggregate_by(
        adoption,
        [f"{extract_municipality_code()} AS municipality_id", "calendar_year"],
        cohorts="count(*)",
        negative_cohorts=f"count_if({has_negative_share})",
        overfull_cohorts=f"count_if({sum_exceeds_one})",
        affected_vehicles=f"sum(if({has_negative_share} OR {sum_exceeds_one}, total, 0))",
    )
