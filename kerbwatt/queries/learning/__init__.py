"""Fitted models that validate or refine the forecast's assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.codes import IS_ACTIVE
from kerbwatt.functions.geometry import POSITION
from kerbwatt.learning import charger_effect, mileage, propensity, segments, trends
from kerbwatt.operators.energy import range_sample
from kerbwatt.operators.vehicles import IS_PRIVATE_CAR, deduplicate_vehicles
from kerbwatt.plans.model import FleetModel, ParkingModel
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.store import TableStore


def fit_range_trend(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Fit a linear trend to the range of battery-electric cars, for comparison with the assumed trend."""
    cars_df = range_sample(Inputs(spark, input_dir)["vehicles"], assumptions)
    return trends.fit_range_trend(cars_df, assumptions.charging)


def fit_sales_curve(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Fit sales curve midpoints per municipality, for comparison with the assumed midpoints."""
    return trends.fit_sales_curve(
        FleetModel(Inputs(spark, input_dir), assumptions).fleet, assumptions
    )


def plugin_propensity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Predict each private car's probability of being a plug-in. Saves the ``model`` and its holdout ``metrics``."""
    inputs = Inputs(spark, input_dir)
    cars_df = deduplicate_vehicles(
        inputs["vehicles"],
        ["owner_id", "model_year", "powertrain"],
        where=IS_PRIVATE_CAR,
    )
    owners_df = propensity.build_owner_features(
        inputs["residence"], inputs["housing"], inputs["income"], inputs["areas"]
    )
    return propensity.plugin_propensity(
        propensity.examples(cars_df, owners_df, assumptions),
        TableStore(spark, output_dir),
    )


def impute_mileage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULT,
) -> DataFrame:
    """Return observed or imputed annual distance per active vehicle. Saves the ``model`` and holdout ``metrics``."""
    active_df = deduplicate_vehicles(
        Inputs(spark, input_dir)["vehicles"], mileage.INPUT_COLUMNS, where=IS_ACTIVE
    )
    return mileage.impute_mileage(
        mileage.examples(active_df, assumptions), TableStore(spark, output_dir)
    )


def area_segments(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Cluster similar areas into five planning segments by housing, parking and plug-in ownership."""
    return segments.segment_areas(
        segments.area_profiles(
            ParkingModel(Inputs(spark, input_dir), assumptions).parked
        )
    )


def charger_effect_on_adoption(
    spark: SparkSession, input_dir: str, assumptions: Assumptions = DEFAULT
) -> DataFrame:
    """Estimate the effect of a charger opening on later plug-in ownership at nearby homes without private parking."""
    inputs = Inputs(spark, input_dir)
    parked_df = ParkingModel(
        inputs, assumptions, carry=[*POSITION, "first_registered"]
    ).parked
    openings_df = charger_effect.get_charger_openings(
        inputs["outlet_records"], assumptions
    )
    return charger_effect.estimate_effect(
        charger_effect.get_exposed_cars(parked_df, openings_df, assumptions)
    )
