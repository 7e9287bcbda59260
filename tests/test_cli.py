import json
import re
from pathlib import Path

import pytest

from kerbwatt.cli import main
from kerbwatt.queries import get_query_catalog
from kerbwatt.queries.statements import load_statement
from kerbwatt.sources.store import TableStore
from tests.support import assert_same_rows, run_sql, collect_sorted


def test_forecast_end_to_end_from_extracts_and_lookup_files(
    spark, odd_dir, tmp_path, capsys
):
    lookup_dir, tables_dir, output_dir = (
        str(tmp_path / name) for name in ("files", "tables", "output")
    )
    for command in (
        ["export-lookups", odd_dir, lookup_dir],
        ["import-lookups", lookup_dir, tables_dir],
        ["ingest", odd_dir, tables_dir],
        ["forecast", tables_dir, output_dir],
    ):
        assert main(command, spark) == 0
    assert "ev_sessions" in capsys.readouterr().out
    stored_df = (
        TableStore(spark, output_dir).read("forecast").filter("area_id IS NOT NULL")
    )
    assert_same_rows(
        stored_df, run_sql(load_statement("charging_demand_forecast"), odd_dir)
    )


def test_query_loads_assumptions_from_file(spark, odd_dir, tmp_path):
    overrides_path = tmp_path / "changes.json"
    overrides_path.write_text(json.dumps({"adoption": {"population_base_year": 2031}}))
    assert (
        main(
            [
                "query",
                "population_index",
                odd_dir,
                str(tmp_path),
                "--assumptions",
                str(overrides_path),
            ],
            spark,
        )
        == 0
    )
    stored_df = TableStore(spark, tmp_path / "results").read("population_index")
    assert set(
        collect_sorted(stored_df.filter("calendar_year = 2031"), "pop_index")
    ) == {(1,)}


def test_query_accepts_only_supported_options(spark, odd_dir, tmp_path, capsys):
    command = ["query", "station_summary", odd_dir, str(tmp_path), "--option"]
    assert main([*command, "snapshot_date=2019-12-31"], spark) == 0
    reference_sql = load_statement("station_summary").replace(
        "2025-08-20", "2020-01-01"
    )
    assert_same_rows(
        TableStore(spark, tmp_path / "results").read("station_summary"),
        run_sql(reference_sql, odd_dir),
    )
    assert main([*command, "year=2030"], spark) == 1
    assert "no option named year" in capsys.readouterr().err


def test_listing_queries_and_assumptions_needs_no_session(capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_query_catalog()
    )
    main(["assumptions"])
    assert json.loads(capsys.readouterr().out)["draw"]["seed"] == 42


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^### `(\w+)`", guide, re.MULTILINE)) == list(
        get_query_catalog()
    )


def test_missing_input_is_reported_on_stderr(spark, tmp_path, capsys):
    assert (
        main(["ingest", str(tmp_path / "nowhere"), str(tmp_path / "out")], spark) == 1
    )
    assert "nowhere" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["query", "nonsense", "in", "out"],
        ["stream", "road-load", "in", "out"],
        ["forecast", "in", "out", "--assumptions", "missing.json"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
