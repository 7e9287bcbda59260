import shutil

import pyarrow.parquet as pq
import pytest

from kerbwatt import DataError
from kerbwatt.assumptions import DEFAULT
from kerbwatt.plans.refresh import RevisableForecast
from kerbwatt.queries.statements import load_statement
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import POPULATION
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    collect_sorted,
    write_tables,
)

# Updates one value, sets one to null, and inserts the missing base year for municipality 0300.
REVISION = [("0200", 2040, 5003), ("0200", 2045, None), ("0300", 2022, 907)]


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    forecast_dir = tmp_path_factory.mktemp("revisable")
    RevisableForecast(spark, forecast_dir).start(Inputs(spark, odd_dir))
    return forecast_dir


def stop(*_):
    raise InterruptedError


def test_interrupted_and_retried_revisions_match_full_recompute(
    spark, folder, odd_dir, tmp_path, monkeypatch
):
    interrupted = RevisableForecast(spark, folder)
    monkeypatch.setattr(interrupted.forecast, "upsert", stop)
    abandoned_df, retried_df = (
        create_df(spark, POPULATION.ddl, rows) for rows in (REVISION[:2], REVISION[2:])
    )
    for revision_df in (abandoned_df, retried_df):
        with pytest.raises(InterruptedError):
            interrupted.revise(revision_df)
    resumed = RevisableForecast(spark, folder)
    for _ in range(2):
        resumed.revise(retried_df)

    original_rows = [
        tuple(row.values())
        for row in pq.read_table(f"{odd_dir}/population.parquet").to_pylist()
    ]
    merged_rows = list({row[:2]: row for row in original_rows + REVISION}.values())
    revised_dir = write_tables(
        shutil.copytree(odd_dir, tmp_path / "revised"), population=merged_rows
    )
    forecast_df = resumed.forecast.read()
    assert_same_rows(
        resumed.population.read(), create_df(spark, POPULATION.ddl, merged_rows)
    )
    assert_same_rows(
        forecast_df.drop("revised"),
        run_sql(load_statement("charging_demand_forecast"), revised_dir),
    )
    assert set(
        collect_sorted(forecast_df, "revised", "left(area_id, 4) IN ('0200', '0300')")
    ) == {(0, False), (1, True)}
    rewritten_area_ids = pq.read_table(folder / "forecast" / "version=3")[
        "area_id"
    ].to_pylist()
    assert {area_id[:4] for area_id in rewritten_area_ids} == {"0200", "0300"}


def test_rejects_revision_with_conflicting_values_for_a_year(spark, folder):
    with pytest.raises(DataError, match="0100"):
        RevisableForecast(spark, folder).revise(
            create_df(spark, POPULATION.ddl, [("0100", 2030, 1), ("0100", 2030, 2)])
        )


def test_rejects_revision_with_different_assumptions(spark, folder):
    mismatched_forecast = RevisableForecast(
        spark, folder, DEFAULT.changed(sales={"bev_midpoint": 2030})
    )
    with pytest.raises(ValueError, match="assumptions"):
        mismatched_forecast.revise(create_df(spark, POPULATION.ddl, REVISION))
