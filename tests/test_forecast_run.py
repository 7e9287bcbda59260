"""Test the production forecast pipeline: persisted outputs, resuming and input validation."""

import csv
import shutil
import threading
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbwatt import DataError
from kerbwatt.assumptions import DEFAULT
from kerbwatt.operators import demand
from kerbwatt.plans import forecast
from kerbwatt.plans.model import FLEET_ORDER, FleetModel
from kerbwatt.plans.views import VIEWS, publish_stage_views
from kerbwatt.queries.adoption import register_stage_views
from kerbwatt.queries.benefit import match_benefit_cars
from kerbwatt.queries.demand import charging_demand_forecast
from kerbwatt.queries.fleet import household_fleet
from kerbwatt.queries.statements import load_statement
from kerbwatt.session import run_concurrently
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import VEHICLES
from kerbwatt.sources.store import TableStore
from tests.support import assert_same_rows, run_sql, sample_dir, write_tables


def files_by_table(folder):
    return {
        table.stem: sorted(table.glob("part-*"))
        for table in Path(folder).glob("*.parquet")
    }


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def run(spark, odd_dir, tmp_path_factory):
    """Run the forecast, interrupt it just before its last stage, then resume it."""
    output_dir = str(tmp_path_factory.mktemp("forecast"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(demand, "round_demand", stop)
        charging_demand_forecast(spark, odd_dir, output_dir)
    before = files_by_table(output_dir)
    result = charging_demand_forecast(spark, odd_dir, output_dir).toArrow()
    return {
        "output": output_dir,
        "before": before,
        "after": files_by_table(output_dir),
        "rows": result,
    }


def test_resumed_run_skips_completed_stages(run, odd_dir):
    assert run["after"] == {**run["before"], "forecast": run["after"]["forecast"]}
    assert_same_rows(
        run["rows"], run_sql(load_statement("charging_demand_forecast"), odd_dir)
    )


@pytest.mark.parametrize(
    ("table", "query", "kept"),
    [
        ("matches", "match_benefit_cars", "true"),
        ("household_fleet", "household_vehicles", "true"),
        ("area_counts", "area_fleet_counts", "true"),
        ("sales_curve", "sales_share_curve", "true"),
        ("parked", "public_parking_probability", "p_public IS NOT NULL"),
        ("forecast", "charging_demand_forecast", "area_id IS NOT NULL"),
    ],
)
def test_stage_outputs_are_persisted(spark, run, odd_dir, table, query, kept):
    expected = run_sql(load_statement(query), odd_dir)
    assert_same_rows(
        TableStore(spark, run["output"])
        .read(table)
        .filter(kept)
        .select(*expected.column_names),
        expected,
    )


def test_persisted_forecast_retains_null_area_rows(spark, run):
    assert (
        TableStore(spark, run["output"])
        .read("forecast")
        .filter("area_id IS NULL")
        .count()
        == 17
    )


def test_persisted_fleet_is_sorted_by_owner(run):
    rows = [
        row
        for part in run["after"]["household_fleet"]
        for row in pq.read_table(part).to_pylist()
    ]
    sort_keys = [
        [(row[column] is not None, row[column]) for column in FLEET_ORDER]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_csv_export_matches_returned_rows_in_order(run):
    exported = []
    for part in sorted(Path(run["output"], "forecast.csv").glob("part-*")):
        exported += csv.DictReader(part.read_text(encoding="utf-8").splitlines())
    returned = run["rows"].to_pylist()
    assert returned == sorted(
        returned, key=lambda row: (row["area_id"], row["calendar_year"])
    )
    assert exported == [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in returned
    ]


def test_assumption_change_recomputes_only_dependent_stages(
    spark, run, odd_dir, tmp_path
):
    output_dir = shutil.copytree(run["output"], tmp_path / "copy")
    before = files_by_table(output_dir)
    assumptions = DEFAULT.changed(charging={"phev_battery_fraction": 0.3})
    forecast_df = charging_demand_forecast(spark, odd_dir, str(output_dir), assumptions)
    assert [
        name
        for name, files in files_by_table(output_dir).items()
        if files != before[name]
    ] == ["forecast"]
    assert_same_rows(
        forecast_df,
        run_sql(load_statement("charging_demand_forecast", phev_fill="0.27"), odd_dir),
    )


def test_temperature_change_recomputes_two_stages_and_failed_export_keeps_previous_csv(
    spark, odd_dir, tmp_path
):
    input_dir = shutil.copytree(odd_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    charging_demand_forecast(spark, str(input_dir), str(output_dir))
    before = files_by_table(output_dir)
    exported_files = sorted((output_dir / "forecast.csv").iterdir())
    write_tables(input_dir, county_temperatures=[("Norr", "3", "-9", "15")])

    def failing_write_csv(df, path):
        df.selectExpr("string(raise_error('disk full'))").write.csv(path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="disk full"
    ):
        patch.setattr(forecast, "write_csv", failing_write_csv)
        charging_demand_forecast(spark, str(input_dir), str(output_dir))
    assert {
        name
        for name, files in files_by_table(output_dir).items()
        if files != before[name]
    } == {"climate", "forecast"}
    assert sorted((output_dir / "forecast.csv").iterdir()) == exported_files


def test_conflicting_vehicle_owners_fail_run_and_keep_previous_forecast(
    spark, run, odd_dir, tmp_path
):
    output_dir = shutil.copytree(run["output"], tmp_path / "out")
    input_dir = shutil.copytree(odd_dir, tmp_path / "in")
    before = files_by_table(output_dir)
    write_tables(
        input_dir,
        vehicles=[
            {"vehicle_id": 77, "status": 2, "owner_id": owner_id} for owner_id in (1, 2)
        ],
    )
    with pytest.raises(DataError, match="77"):
        charging_demand_forecast(spark, str(input_dir), str(output_dir))
    with pytest.raises(DataError, match=VEHICLES.key[0]):
        household_fleet(spark, str(input_dir), str(output_dir))
    after = files_by_table(output_dir)
    assert [
        after[name] == before[name]
        for name in ("forecast", "household_fleet", "register")
    ] == [True, True, False]


def test_rewriting_an_input_changes_its_signature(spark, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path, income=[(1, 0, 0)]))
    original_signatures = inputs.signatures(["income"])
    assert inputs.signatures(["income"]) == original_signatures
    write_tables(tmp_path, income=[(1, 0, 9)])
    assert inputs.signatures(["income"]) != original_signatures


def test_different_seed_produces_different_matches(spark, odd_dir):
    matches = match_benefit_cars(spark, odd_dir, seed=7).toArrow()
    assert_same_rows(
        matches, run_sql(load_statement("match_benefit_cars", seed="7"), odd_dir)
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            matches, run_sql(load_statement("match_benefit_cars"), odd_dir)
        )


def test_stage_views_replace_existing_views_and_match_reference_sql(spark, odd_dir):
    session = spark.newSession()
    session.range(1).createTempView("model_year_mix")
    view_names = publish_stage_views(Inputs(session, odd_dir))
    assert len(view_names) == 8
    run_concurrently(
        session,
        lambda name: assert_same_rows(
            session.table(name), run_sql(load_statement(name), odd_dir)
        ),
        view_names,
    )


def test_concurrent_calls_in_one_session_read_their_own_views(
    spark, odd_dir, monkeypatch
):
    session = spark.newSession()
    build_barrier = threading.Barrier(2)
    publish_barrier = threading.Barrier(2)
    original_together = FleetModel.together
    original_sql = session.sql

    def build_stages_and_wait(model, *names):
        stages = original_together(model, *names)
        if names == tuple(VIEWS.values()):
            build_barrier.wait(timeout=600)
        return stages

    def run_sql_after_publish_barrier(query):
        with suppress(threading.BrokenBarrierError):
            publish_barrier.wait(timeout=5)
        return original_sql(query)

    monkeypatch.setattr(FleetModel, "together", build_stages_and_wait)
    monkeypatch.setattr(session, "sql", run_sql_after_publish_barrier)
    input_dirs = [odd_dir, sample_dir("sf0.001")]
    for input_dir, df in zip(
        input_dirs,
        run_concurrently(
            session, lambda path: register_stage_views(session, path), input_dirs
        ),
    ):
        assert_same_rows(df, run_sql(load_statement("register_stage_views"), input_dir))
