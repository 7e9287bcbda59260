"""Predict the probability that a private car is a plug-in from its age and its owner's attributes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.codes import IS_PLUGIN
from kerbwatt.functions.numeric import clamp
from kerbwatt.learning.validation import IS_HELD_OUT, report_metrics
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.people import get_person_dwellings
from kerbwatt.operators.relational import alias_exprs
from kerbwatt.operators.vehicles import with_owner
from kerbwatt.sources.store import TableStore, materialize

# Missing values are imputed with typical values. Very low earnings are a poor proxy for a household's finances,
# so income is floored and having no earnings is a separate indicator feature.
FEATURES = {
    "age": f"{clamp('coalesce(age, 10)', '0', '30')} - 10",
    "no_model_year": "age IS NULL",
    "in_flat": "in_flat IS TRUE",
    "in_special_housing": "(in_multi_unit AND NOT in_flat) IS TRUE",
    "in_house": "in_house IS TRUE",
    "build_year": f"{clamp('coalesce(build_year, 1975)', '1850', '2100')} - 1975",
    "log_income": "if(earned_income > 0, ln(greatest(earned_income, 100000) / 300000), 0)",
    "no_earnings": "(earned_income <= 0) IS TRUE",
    "no_tax_record": "earned_income IS NULL",
    "log_density": "ln(greatest(coalesce(pop_density, 500), 1) / 500)",
}
# The ridge penalty, as the precision of a prior on each standardised coefficient. Its effect shrinks with more data.
PRIOR_PRECISION = 3.0
# Probabilities are clipped this far from 0 and 1 in the reported log loss.
LOG_LOSS_EPSILON = 1e-15


def build_owner_features(
    residence: DataFrame, housing: DataFrame, income: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return one row per person in any of the three registers, with dwelling, earnings and local population density."""
    density = lookup(
        residence, areas.selectExpr("area_id", "pop_density"), ["area_id"], "inner"
    )
    earnings = income.selectExpr("person_id", "earned_income")
    people = density.selectExpr("person_id", "pop_density").join(
        get_person_dwellings(housing), "person_id", "full"
    )
    return people.join(earnings, "person_id", "full")


def examples(
    cars: DataFrame, owners: DataFrame, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Return each classified car's label and ``inputs``, a feature array in the order of ``FEATURES``."""
    cars_with_age = cars.selectExpr("*", f"{assumptions.next_year} - model_year AS age")
    feature_array = (
        f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
    )
    return with_owner(cars_with_age, owners).selectExpr(
        "vehicle_id",
        *alias_exprs(
            is_plugin=f"int({IS_PLUGIN})", held_out=IS_HELD_OUT, inputs=feature_array
        ),
    )


def fit(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression, adding one pseudo-observation per class so the coefficients are always finite."""
    prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS is_plugin", f"array_repeat(0D, {len(FEATURES)}) AS inputs"
    )
    augmented_df = train_df.select(*prior_df.columns).unionByName(prior_df)
    estimator = LogisticRegression(
        labelCol="is_plugin", regParam=PRIOR_PRECISION / augmented_df.count(), tol=1e-5
    )
    return estimator.fit(_with_feature_vector(augmented_df))


def predict(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Score the output of ``examples`` with a fitted or loaded model, returning the plug-in ``probability``."""
    probability = F.get(vector_to_array(F.col("probability")), 1).alias("probability")
    return model.transform(_with_feature_vector(df)).select(
        "vehicle_id", "is_plugin", "held_out", probability
    )


def plugin_propensity(df: DataFrame, store: TableStore) -> DataFrame:
    """Fit on the training split of ``examples``, save the model and its holdout log loss, and score all rows."""
    df = materialize(df, "examples")
    model = fit(df.filter("held_out = 0"))
    model.write().overwrite().save((store.folder / "model").path)
    predictions = predict(model, df)
    likelihood = (
        f"greatest({LOG_LOSS_EPSILON}, if(is_plugin = 1, probability, 1 - probability))"
    )
    report_metrics(
        store, predictions.filter("held_out = 1"), log_loss=f"-avg(ln({likelihood}))"
    )
    return predictions


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("inputs")))
