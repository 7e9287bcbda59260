"""Tests for the fitted models: accuracy on holdout or synthetic data, and absence of label leakage."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from kerbwatt.learning import charger_effect, propensity, segments, trends
from kerbwatt.queries import learning
from kerbwatt.queries.statements import resolve_sql_dependencies, load_statement
from kerbwatt.session import run_concurrently
from kerbwatt.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    sample_dir,
    collect_sorted,
    write_tables,
)

AREA_PROFILES_SQL = """
-- uses: household_fleet, vehicle_features
SELECT area_id, avg(is_mud) AS mud_share, avg(p_public) AS public_share,
    avg((powertrain IN ('BEV', 'PHEV'))::INT) AS plugin_share
FROM household_fleet JOIN vehicle_features USING (vehicle_id, area_id)
WHERE p_public IS NOT NULL
GROUP BY area_id
"""


def join_vehicle_register(df, data_dir):
    return df.toPandas().merge(
        run_sql(load_statement("classified_vehicles"), data_dir).to_pandas(),
        on="vehicle_id",
    )


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def predict_model_year_baseline(train, holdout):
    """Fit a logistic regression on model year using Newton's method and return holdout probabilities."""
    mean = train.model_year.mean()
    x, x_holdout = (
        np.c_[np.ones(len(pdf)), pdf.model_year.fillna(mean) - mean]
        for pdf in (train, holdout)
    )
    weights = np.zeros(2)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x, x.T @ (train.is_plugin - probs)
        )
    return 1 / (1 + np.exp(-x_holdout @ weights))


def test_propensity_model_beats_model_year_baseline_and_is_saved(spark, tmp_path):
    data_dir = sample_dir("sf0.1")
    cars = join_vehicle_register(
        learning.plugin_propensity(spark, data_dir, str(tmp_path)), data_dir
    )
    train = cars[cars.held_out == 0]
    holdout = cars[cars.held_out == 1]
    loss = log_loss(holdout.is_plugin, holdout.probability)
    assert loss < log_loss(
        holdout.is_plugin, predict_model_year_baseline(train, holdout)
    )
    assert collect_sorted(TableStore(spark, tmp_path).read("metrics")) == [
        (len(holdout), pytest.approx(loss))
    ]
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numFeatures == len(
        propensity.FEATURES
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_mileage_model_beats_class_median_baseline_and_saves_metrics(
    spark, tmp_path, scale
):
    data_dir = sample_dir(scale)
    vehicles = join_vehicle_register(
        learning.impute_mileage(spark, data_dir, str(tmp_path)), data_dir
    )
    assert (vehicles.predicted_km > 0).all()
    assert vehicles.filled_km.equals(vehicles.observed_km.fillna(vehicles.predicted_km))
    observed = vehicles.dropna(subset="observed_km")
    train = observed[observed.held_out == 0]
    holdout = observed[observed.held_out == 1]
    medians = train.groupby("vehicle_class").observed_km.median()
    baseline = holdout.vehicle_class.map(medians).fillna(train.observed_km.median())
    mae = (holdout.predicted_km - holdout.observed_km).abs().mean()
    assert mae < (baseline - holdout.observed_km).abs().mean()
    assert collect_sorted(TableStore(spark, tmp_path).read("metrics")) == [
        (len(holdout), pytest.approx(mae))
    ]


@pytest.mark.parametrize(
    ("query", "prediction", "population", "tampering"),
    [
        (
            learning.plugin_propensity,
            "probability",
            "status = 2 AND vehicle_class = 'PB' AND owner_id IS NOT NULL",
            {"ev_label": "LADDHYBRID"},
        ),
        (
            learning.impute_mileage,
            "predicted_km",
            "status = 2",
            {"distance_10km": 99_999.0},
        ),
    ],
)
def test_scores_every_vehicle_without_leaking_holdout_labels(
    spark, odd_dir, tmp_path, query, prediction, population, tampering
):
    register = pq.read_table(f"{odd_dir}/vehicles.parquet").to_pylist()
    modified_rows = [
        row | tampering if row["vehicle_id"] % 5 == 0 else row for row in register
    ]
    data_dirs = [
        odd_dir,
        write_tables(
            shutil.copytree(odd_dir, tmp_path / "changed"), vehicles=modified_rows
        ),
    ]
    original_df, modified_df = run_concurrently(
        spark, lambda data_dir: query(spark, data_dir), data_dirs
    )
    assert_same_rows(
        modified_df.select("vehicle_id", prediction),
        original_df.select("vehicle_id", prediction),
    )
    expected_sql = f"SELECT vehicle_id, (vehicle_id % 5 = 0)::INT AS held_out FROM classified_vehicles WHERE {population}"
    assert_same_rows(
        original_df.where(f"{prediction} > 0").select("vehicle_id", "held_out"),
        run_sql(
            resolve_sql_dependencies(f"-- uses: classified_vehicles\n{expected_sql}"),
            odd_dir,
        ),
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    holdout_row = {
        "vehicle_id": 5,
        "owner_id": 1,
        "status": 2,
        "vehicle_class": "PB",
        "model_year": 2020,
    }
    empty_tables = dict.fromkeys(["residence", "income", "housing", "areas"], ())
    data_dir = write_tables(
        tmp_path, vehicles=[holdout_row | {"distance_10km": 100}], **empty_tables
    )
    assert collect_sorted(learning.impute_mileage(spark, data_dir)) == [
        (5, 1, 1000, None, 1000)
    ]
    assert collect_sorted(learning.plugin_propensity(spark, data_dir)) == [
        (5, 0, 1, 0.5)
    ]


@pytest.mark.parametrize(
    ("cars", "expected"),
    [
        ([], (0, None, None, None, None)),
        ([(2020, 300), (2020, 500)], (2, None, None, None, None)),
        ([(2019, 300.1), (2020, 300.1), (2023, 300.1)], (3, 0, 300.1, 300.1, None)),
        ([(2018, 360), (2021, 420)], (2, 20, 400, 1000, 1)),
    ],
)
def test_range_trend_handles_small_samples(spark, cars, expected):
    trend_df = trends.fit_range_trend(
        create_df(spark, "model_year INT, range_km_wltp DOUBLE", cars)
    )
    assert collect_sorted(trend_df) == [pytest.approx(expected)]


@pytest.mark.parametrize("data", ["odd", "sample"])
def test_every_area_is_assigned_to_nearest_centroid(spark, odd_dir, data):
    data_dir = odd_dir if data == "odd" else sample_dir("sf0.01")
    segmented_df = learning.area_segments(spark, data_dir)
    assert_same_rows(
        segmented_df.drop("segment"),
        run_sql(resolve_sql_dependencies(AREA_PROFILES_SQL), data_dir),
    )
    areas = segmented_df.toPandas()
    centroids = areas.groupby("segment")[list(segments.PROFILE_FEATURES)].mean()
    distances = np.linalg.norm(
        areas[list(segments.PROFILE_FEATURES)].to_numpy()[:, None]
        - centroids.to_numpy()[None],
        axis=2,
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == areas.segment).all()


@pytest.mark.parametrize("different", [0, 1, 3, 20])
def test_segmentation_handles_mostly_duplicate_profiles(spark, different):
    points = [(i / 1000, 0, 1) for i in range(different)]
    profiles_df = create_df(
        spark,
        ", ".join(f"{name} DOUBLE" for name in segments.PROFILE_FEATURES),
        points + points[:1] * 500,
    )
    distinct_rows = set(collect_sorted(segments.segment_areas(profiles_df)))
    assert len(distinct_rows) == different
    assert {row[-1] for row in distinct_rows} == set(range(min(different, 5)))


@pytest.mark.parametrize("true_effect", [0, 0.15])
def test_recovers_charger_effect_despite_confounded_placement(spark, true_effect):
    rng, n = np.random.default_rng(8), 200_000
    area = rng.integers(0, 150, n)
    registered = rng.integers(2012, 2024, n)
    area_propensity = rng.uniform(0, 1, 150)[area]
    is_treated = rng.uniform(0, 1, n) < 0.1 + 0.6 * area_propensity
    opened = np.where(is_treated, rng.integers(2016, 2024, n), np.nan)
    parks_in_public = rng.uniform(0, 1, n) < 0.5
    baseline_rate = (
        0.05 + 0.04 * area_propensity * (registered - 2012) + 0.1 * is_treated
    )
    cars = pd.DataFrame(
        {
            "parking": np.where(parks_in_public, "public", "private"),
            "area_id": area,
            "registered": registered,
            "opened": pd.array(opened).astype("Int32"),
            "is_plugin": rng.binomial(
                1, baseline_rate + true_effect * (registered > opened) * parks_in_public
            ),
        }
    )
    ddl = "parking STRING, area_id INT, registered INT, opened INT, is_plugin INT"
    estimates_df = charger_effect.estimate_effect(
        create_df(spark, ddl, cars.to_dict("records"))
    )
    estimates = {(row.parking, row.period): row for row in estimates_df.collect()}
    expected_effects = {
        ("public", "all_years_after"): true_effect,
        ("public", "year_before"): 0,
        ("private", "all_years_after"): 0,
    }
    for key, expected in expected_effects.items():
        assert 0.003 < estimates[key].std_error < 0.02
        assert abs(estimates[key].effect - expected) < 3 * estimates[key].std_error
        assert estimates[key].baseline_gap == pytest.approx(0.1, abs=0.02)
