"""Tests for end-to-end model invariants."""

import shutil
from dataclasses import fields

import pyarrow.parquet as pq
import pytest

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.operators.relational import replace_columns
from kerbwatt.plans.model import DemandModel, PlanningModel
from kerbwatt.queries.statements import load_statement
from kerbwatt.sources.inputs import Inputs
from tests.support import assert_same_rows, run_sql


def copy_with_overrides(source_dir, target_dir, **overrides):
    """Copy a data directory, replacing the given tables with the results of SQL run against the source."""
    shutil.copytree(source_dir, target_dir)
    for name, sql in overrides.items():
        pq.write_table(
            run_sql(sql, source_dir), target_dir / f"{name}.parquet", row_group_size=100
        )
    return target_dir


def test_every_stage_declares_its_assumption_dependencies(spark, odd_dir):
    """An undeclared dependency would let a scenario or resumed run reuse stale stage output."""
    groups = {field.name for field in fields(Assumptions)}
    stage_stack = []

    class AccessCheckedAssumptions(Assumptions):
        def __getattribute__(self, group):
            value = super().__getattribute__(group)
            for name, settings in stage_stack if group in groups else ():
                assert value in settings, f"{name} depends on {group}"
            return value

    class TracedModel(PlanningModel):
        KEEP = frozenset({"matches"})

        def together(self, *names):
            return [getattr(self, name) for name in names]

        def _once(self, name, settings, build):
            stage_stack.append((name, settings))
            result = super()._once(name, settings, build)
            stage_stack.pop()
            return result

    stages = [
        name
        for name in dir(TracedModel)
        if isinstance(getattr(TracedModel, name), property)
    ]
    assert "forecast" in stages
    TracedModel(
        Inputs(spark, odd_dir), AccessCheckedAssumptions(), carry=["owner_org_id"]
    ).together(*stages)


def test_forecast_has_no_hardcoded_years(spark, odd_dir, tmp_path):
    shifted_dir = copy_with_overrides(
        odd_dir,
        tmp_path / "later",
        vehicles="SELECT * REPLACE (model_year + 4 AS model_year, first_registered + 1461 AS first_registered) "
        "FROM vehicles",
        persons="SELECT * REPLACE (register_year + 4 AS register_year) FROM persons",
        population="SELECT * REPLACE (calendar_year + 4 AS calendar_year) FROM population",
    )
    assumptions = DEFAULT.changed(
        snapshot_year=2027,
        output_years=[year + 4 for year in DEFAULT.output_years],
        draw={"first_model_year": 2024},
        sales={"bev_midpoint": 2030, "plugin_midpoint": 2028, "last_model_year": 2074},
        adoption={
            "first_year": 2026,
            "last_year": 2054,
            "convergence_year": 2054,
            "population_base_year": 2026,
        },
        usage={"sample_first_model_year": 2023},
        charging={"range_start_year": 2024, "range_end_year": 2054},
    )
    forecast_df = DemandModel(Inputs(spark, shifted_dir), assumptions).area_forecast
    expected = run_sql(load_statement("charging_demand_forecast"), odd_dir)
    assert_same_rows(
        replace_columns(forecast_df, calendar_year="calendar_year - 4"), expected
    )


def test_forecast_is_invariant_to_row_order_duplicates_formatting_and_partitioning(
    spark, odd_dir, tmp_path
):
    perturbed_dir = copy_with_overrides(
        odd_dir,
        tmp_path / "scrambled",
        vehicles="SELECT * REPLACE (lower(vehicle_class) || '  ' AS vehicle_class, ' ' || lower(ev_label) AS ev_label) "
        "FROM (FROM vehicles UNION ALL FROM vehicles) ORDER BY distance_10km",
        housing="SELECT * REPLACE (' ' || lower(dwelling_type) AS dwelling_type) "
        "FROM (FROM housing UNION ALL FROM housing)",
        income="FROM income ORDER BY person_id DESC",
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.adaptive.enabled", False)
    forecast_df = DemandModel(Inputs(session, perturbed_dir)).area_forecast
    assert_same_rows(
        forecast_df, run_sql(load_statement("charging_demand_forecast"), odd_dir)
    )


@pytest.mark.parametrize("option", ["carry", "keep"])
def test_rejects_unknown_column_or_stage(spark, odd_dir, option):
    with pytest.raises(ValueError, match="colour"):
        DemandModel(Inputs(spark, odd_dir), **{option: ["colour"]})
