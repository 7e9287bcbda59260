"""Tests for loading register extracts and lookup files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from kerbwatt import DataError
from kerbwatt.plans.extracts import load_extracts
from kerbwatt.queries.registers import (
    duplicate_keys,
    ingest_registers,
    quarantine_vehicles,
)
from kerbwatt.sources.csv_files import export_lookups, import_lookups, read_csv
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import (
    INCOME,
    LOOKUP_TABLES,
    MUNICIPALITIES,
    POPULATION,
    VEHICLES,
)
from kerbwatt.sources.store import TableStore
from tests.support import arrow, assert_same_rows, run_sql, collect_sorted, write_tables

REGISTERS = {
    "vehicles": [{"vehicle_id": 1, "vehicle_class": " släp", "ev_label": ""}] * 2
    + [{"vehicle_id": 2}],
    "persons": [(1, 2022, "0100"), (1, 2023, None)],
    "residence": [(1, "0100A1", 0, None)],
    "income": [],
    "housing": [(1, 5, None, "Småhus\t ", 1970)],
}
# Synthetic names that exercise CSV quoting.
QUOTED_TEXTS = ('"', '""', 'a "b", c', 'a\\"')
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    *QUOTED_TEXTS,
    "x\ny",
    "x\r\ny\r",
    "\\",
    "\\N",
    "#1",
    "null",
    " Å⚡😀\t",
)


def test_ingestion_cleans_registers_and_is_idempotent(spark, tmp_path):
    extracts_dir = write_tables(tmp_path / "in", **REGISTERS)
    store = TableStore(spark, tmp_path / "out")
    for _ in range(2):
        assert collect_sorted(
            ingest_registers(spark, extracts_dir, store.folder.path)
        ) == [
            ("housing", 1, 1, 0, 1),
            ("income", 0, 0, 0, 0),
            ("persons", 2, 2, 0, 0),
            ("residence", 1, 1, 0, 0),
            ("vehicles", 3, 2, 1, 1),
        ]
    assert collect_sorted(store.read("vehicles"), "vehicle_class", "ev_label") == [
        (None, None),
        ("SLÄP", ""),
    ]
    assert collect_sorted(store.read("housing"), "dwelling_type") == [("SMÅHUS\t",)]
    partition_df = spark.read.parquet(
        (store.location("persons") / "register_year=2022").path
    )
    assert collect_sorted(partition_df) == [(1, "0100")]
    Inputs(spark, store.folder.path).checked("persons")


@pytest.mark.parametrize(
    ("income", "complaint"),
    [
        ({"person_id": [1], "car_benefit": [0]}, "earned_income is missing"),
        (
            {"person_id": [1], "car_benefit": ["0"], "earned_income": [0]},
            "car_benefit is string, not bigint",
        ),
        (
            {"person_id": [1, None], "car_benefit": [0, 0], "earned_income": [0, 0]},
            "1 rows have a null key",
        ),
        (
            {"person_id": [7, 7], "car_benefit": [5, None], "earned_income": [None, 5]},
            "such as person_id 7",
        ),
    ],
)
def test_invalid_register_fails_ingestion_before_any_write(
    spark, tmp_path, income, complaint
):
    extracts_dir = write_tables(tmp_path / "in", **REGISTERS)
    pq.write_table(pa.table(income), f"{extracts_dir}/income.parquet")
    with pytest.raises(DataError, match=complaint):
        ingest_registers(spark, extracts_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("odd_one", "complaint"),
    [
        (
            {"person_id": [5], "car_benefit": [0]},
            "earned_income is missing in .*b.parquet",
        ),
        (
            {"person_id": [5], "car_benefit": ["0"], "earned_income": [0]},
            "under different types",
        ),
        (
            {
                "person_id": [5],
                "car_benefit": pa.array([0], pa.int32()),
                "earned_income": [0],
            },
            "under different types",
        ),
    ],
)
def test_schema_mismatch_in_one_file_fails_ingestion(
    spark, tmp_path, odd_one, complaint
):
    extracts_dir = write_tables(
        tmp_path / "in",
        **{name: rows for name, rows in REGISTERS.items() if name != "income"},
    )
    (income_dir := tmp_path / "in" / "income.parquet").mkdir()
    for person_id, name in enumerate("abc"):
        valid_data = {
            "person_id": [person_id],
            "car_benefit": [0],
            "earned_income": [0],
        }
        pq.write_table(
            pa.table(odd_one if name == "b" else valid_data),
            income_dir / f"{name}.parquet",
        )
    with pytest.raises(DataError, match=complaint):
        ingest_registers(spark, extracts_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_all_null_or_sentinel_columns_are_not_reported_missing(spark, tmp_path):
    (tmp_path / "income.parquet").mkdir()
    for person_id, value in enumerate([None, 1 - 2**63]):
        table = arrow(INCOME.ddl, [(person_id, value, value)])
        column_order = table.column_names[::-1] if person_id else table.column_names
        pq.write_table(
            table.select(column_order),
            tmp_path / "income.parquet" / f"{person_id}.parquet",
        )
    assert collect_sorted(Inputs(spark, tmp_path).checked("income")) == [
        (0, None, None),
        (1, 1 - 2**63, 1 - 2**63),
    ]


def test_load_extracts_maps_source_names_and_passes_extra_columns_to_fleet(
    spark, tmp_path
):
    car = {"status": 2, "vehicle_class": "PB", "model_year": 2022}
    cars = [{"vehicle_id": 1, "owner_id": 1, **car}, {"vehicle_id": 2, **car}]
    extracts_dir = write_tables(
        tmp_path / "in", **REGISTERS | {"income": [(1, 100, 0)]}
    )
    source_names = {"vehicle_id": "Löp.nr", "owner_id": "Ägare", "status": "STATUS"}
    vehicles = arrow(VEHICLES.ddl, cars).rename_columns(source_names)
    vehicles = vehicles.add_column(0, "Färg (kod)", [["red", None]]).append_column(
        "area_id", [[7, 8]]
    )
    pq.write_table(vehicles, f"{extracts_dir}/vehicles.parquet")

    column_mapping = {"vehicles": {"LÖP.NR": "vehicle_id", "ägare": "owner_id"}}
    fleet_df = load_extracts(spark, extracts_dir, column_mapping, tmp_path / "out")
    columns = (
        "vehicle_id",
        "is_benefit_car",
        "`Färg (kod)`",
        "vehicle_area_id",
        "area_id",
    )
    assert collect_sorted(fleet_df, *columns) == [
        (1, 0, "red", 7, "0100A1"),
        (2, 1, None, 8, "0100A1"),
    ]
    assert TableStore(spark, tmp_path / "out").read("vehicles").columns == [
        *VEHICLES.columns,
        "Färg (kod)",
        "area_id",
    ]


def test_ingestion_refuses_to_overwrite_its_input(spark, tmp_path):
    extracts_dir = write_tables(tmp_path, **REGISTERS)
    with pytest.raises(ValueError, match="own input"):
        ingest_registers(spark, extracts_dir, f"file:{extracts_dir}/")
    assert pq.read_table(tmp_path / "vehicles.parquet").num_rows == 3


def test_conflicting_rows_are_reported_as_variants(spark, tmp_path):
    tables = {**REGISTERS, "income": [(7, 5, None), (7, None, 5), (7, None, 5)]}
    data_dir = write_tables(tmp_path, **tables, outlet_records=[], traversals=[])
    assert collect_sorted(duplicate_keys(spark, data_dir)) == [
        ("income", 7, None, 3, 2),
        ("vehicles", 1, None, 2, 1),
    ]


def test_every_vehicle_is_either_accepted_or_quarantined_unchanged(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        reasons_df = quarantine_vehicles(spark, odd_dir, str(tmp_path))
    accepted_df, quarantined_df = (
        TableStore(spark, tmp_path).read(name) for name in ("accepted", "quarantined")
    )
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reasons")),
        run_sql("SELECT DISTINCT * FROM vehicles", odd_dir),
    )
    assert collect_sorted(quarantined_df, "vehicle_id") == collect_sorted(
        reasons_df.select("vehicle_id").distinct()
    )


def test_lookup_csv_round_trip_is_lossless(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        areas=[
            ("0100A", 0.1 + 0.2, -1e-300, None),
            ("", None, 1.7976931348623157e308, 5e-324),
        ],
        population=[("0007", 2022, 2**62), ("#7", 2023, None)],
        municipalities=[
            (f"{i:04}", text, text)
            for i, text in enumerate((*EDGE_CASE_TEXTS, "long " * 20_000))
        ],
        county_temperatures=[
            (text, " +1.0", "1,5", "007") for text in EDGE_CASE_TEXTS[1:]
        ],
    )
    store = TableStore(spark, tmp_path / "out")
    export_lookups(Inputs(spark, data_dir), tmp_path / "csv")
    summary_df = import_lookups(tmp_path / "csv", store)
    for table in LOOKUP_TABLES:
        assert collect_sorted(store.read(table.name)) == collect_sorted(
            Inputs(spark, data_dir)[table.name]
        )
    assert ("population", "0007", 2022) in collect_sorted(
        summary_df, "table_name", "lookup_key", "calendar_year"
    )

    with pytest.raises(AnalysisException, match="already exists"):
        export_lookups(Inputs(spark, data_dir), tmp_path / "csv")

    # Add a synthetic malformed file alongside the valid ones.
    (tmp_path / "csv" / "population.csv" / "more.csv").write_text(
        "municipality_id,År,population\n1,x,1\n", "utf-8"
    )
    with pytest.raises(DataError, match="population"):
        import_lookups(tmp_path / "csv", store)
    assert store.read("population").count() == 2


# Synthetic malformed CSV files.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "municipality_id,year,population\n0100,2022,5\n",
        "municipality_id,population,År\n0100,5,2022\n",
        "municipality_id,År,population\n0100,2022\n",
        "municipality_id,År,population\n0100,2022,5,6\n",
        'municipality_id,År,population\n"01"00,2022,5\n',
        'municipality_id,År,population\n"0100,2022,5\n',
    ],
)
def test_read_csv_rejects_invalid_header_or_malformed_row(spark, tmp_path, text):
    (tmp_path / "population.csv").write_text(text, encoding="utf-8")
    with pytest.raises(DataError, match="population.csv"):
        read_csv(spark, str(tmp_path / "population.csv"), POPULATION)


def test_read_csv_handles_bom_and_crlf_line_endings(spark, tmp_path):
    text = '\ufeffmunicipality_id,municipality_name,Län\r\n0100,"two\nlines",Norr\r\n'
    (tmp_path / "names.csv").write_bytes(text.encode())
    assert collect_sorted(read_csv(spark, str(tmp_path), MUNICIPALITIES)) == [
        ("0100", "two\nlines", "Norr")
    ]
