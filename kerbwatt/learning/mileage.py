"""Impute annual distance for vehicles without a valid mileage reading.

The model is a table of medians over a hierarchy of vehicle groups, with small groups shrunk towards their
parent group. Medians minimise absolute error and are robust to outliers. They are computed from
histograms, which are bounded in size and, unlike quantile sketches, independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.codes import IS_COMPANY_OWNED, IS_LEASED
from kerbwatt.functions.formulas import annual_distance_km
from kerbwatt.functions.numeric import clamp
from kerbwatt.learning.validation import IS_HELD_OUT, report_metrics
from kerbwatt.operators.joins import broadcast_join_if_small
from kerbwatt.operators.relational import (
    add_columns,
    alias_exprs,
    window_clause,
    aggregate_by,
)
from kerbwatt.sources.store import TableStore, materialize

INPUT_COLUMNS = (
    "vehicle_class",
    "model_year",
    "owner_id",
    "leased",
    "powertrain",
    "fuel1",
    "first_registered",
    "distance_10km",
)
# The feature added to the grouping key at each depth of the hierarchy. Depth 0 contains all vehicles.
FEATURES = {
    "vehicle_class": "vehicle_class",
    "age_band": f"if(age IS NULL, NULL, {clamp('age', '0', '40')} DIV 2)",
    "ownership": f"concat(if({IS_COMPANY_OWNED}, 'company', 'private'), if({IS_LEASED}, ' leased', ''))",
    "drive": "concat_ws(' ', powertrain, fuel1)",
}
# Histogram bins per unit of ln(distance), so each bin is 0.2% wide.
BINS_PER_LOG_UNIT = 500
# Shrinkage strength: the parent group's estimate is weighted as this many readings.
PRIOR_READINGS = 10


def examples(vehicles: DataFrame, assumptions: Assumptions = DEFAULT) -> DataFrame:
    """Return each classified vehicle's ``observed_km`` (null unless positive) and ``traits`` (string feature array)."""
    enriched = add_columns(
        vehicles,
        age=f"{assumptions.next_year} - model_year",
        km=annual_distance_km(assumptions),
    )
    feature_array = (
        f"array({', '.join(f'string({feature})' for feature in FEATURES.values())})"
    )
    return enriched.selectExpr(
        "vehicle_id",
        *alias_exprs(
            held_out=IS_HELD_OUT,
            observed_km="if(km > 0, km, NULL)",
            traits=feature_array,
        ),
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Fit the model: compute the ``readings`` count and ``log_median`` for each ``group``, a prefix of ``traits``."""
    bins = aggregate_by(
        train_df.filter("observed_km IS NOT NULL"),
        ["traits", f"floor(ln(observed_km) * {BINS_PER_LOG_UNIT}) AS bin"],
        readings="count(*)",
        lowest="min(observed_km)",
    )
    group_expr = f"explode(transform(sequence(0, {len(FEATURES)}), depth -> slice(traits, 1, depth)))"
    histograms = aggregate_by(
        add_columns(bins, group=group_expr),
        ["group", "bin"],
        lowest="min(lowest)",
        so_far=f"sum(sum(readings)) {window_clause('group', order='bin')}",
        readings=f"sum(sum(readings)) {window_clause('group')}",
    )
    return aggregate_by(
        histograms.filter("2 * so_far >= readings"),
        ["group"],
        readings="max(readings)",
        log_median="ln(min(lowest))",
    )


def predict(model: DataFrame, df: DataFrame) -> DataFrame:
    """Score the output of ``examples`` with a fitted or loaded model, returning ``predicted_km`` and ``filled_km``."""
    estimate = "log_median_0"
    for depth in range(len(FEATURES) + 1):
        join_key = f"group_{depth}"
        level_df = model.selectExpr(
            *(f"{column} AS {column}_{depth}" for column in model.columns)
        )
        df = broadcast_join_if_small(
            add_columns(df, **{join_key: f"slice(traits, 1, {depth})"}),
            level_df,
            [join_key],
        )
        if depth:
            weighted_median = f"coalesce(readings_{depth} * log_median_{depth}, 0)"
            n = f"coalesce(readings_{depth}, 0)"
            estimate = f"({weighted_median} + {PRIOR_READINGS} * {estimate}) / ({n} + {PRIOR_READINGS})"
    return df.selectExpr(
        "vehicle_id",
        "held_out",
        "observed_km",
        *alias_exprs(
            predicted_km=f"exp({estimate})",
            filled_km="coalesce(observed_km, predicted_km)",
        ),
    )


def impute_mileage(df: DataFrame, store: TableStore) -> DataFrame:
    """Fit on the training split of ``examples``, save the model and its holdout error, and score all rows."""
    df = materialize(df, "examples")
    predictions = predict(store.replace("model", fit(df.filter("held_out = 0"))), df)
    holdout_df = predictions.filter("held_out = 1 AND observed_km IS NOT NULL")
    report_metrics(
        store, holdout_df, mean_absolute_error_km="avg(abs(predicted_km - observed_km))"
    )
    return predictions
