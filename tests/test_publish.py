import pytest

from kerbwatt.plans.publish import ReleaseStore
from kerbwatt.queries.demand import publish_map_layers
from kerbwatt.queries.statements import load_statement
from tests.support import assert_same_rows, run_sql

LAYER_SQL = {
    "demand": load_statement("demand_comparison"),
    "stations": load_statement("station_summary"),
    "walk_zones": load_statement("charger_walk_zones"),
    "traffic": load_statement("electric_road_coverage"),
    "electric_roads": f"{load_statement('electric_road_links')} WHERE is_electric = 1",
}


def test_release_contains_all_five_layers(spark, odd_dir, tmp_path):
    manifest = publish_map_layers(spark, odd_dir, str(tmp_path)).collect()
    assert sorted(row.layer for row in manifest) == sorted(LAYER_SQL)
    for layer, row_count, layer_dir in manifest:
        expected = run_sql(LAYER_SQL[layer], odd_dir)
        assert row_count == expected.num_rows
        assert_same_rows(spark.read.parquet(layer_dir), expected)
        assert not {"person_id", "vehicle_id", "property_id"}.intersection(
            expected.column_names
        )


def test_publish_replaces_previous_release_atomically(spark, tmp_path):
    def make_layers(num_rows):
        return {"full": lambda: spark.range(num_rows), "empty": lambda: spark.range(0)}

    def get_published_counts():
        manifest = ReleaseStore(spark, tmp_path).manifest().collect()
        return {
            row.layer: (row.row_count, spark.read.parquet(row.folder).count())
            for row in manifest
        }

    with pytest.raises(FileNotFoundError):
        get_published_counts()
    for num_rows in (1, 2):
        ReleaseStore(spark, tmp_path).publish(make_layers(num_rows))
    with pytest.raises(ZeroDivisionError):
        ReleaseStore(spark, tmp_path).publish(
            {**make_layers(3), "broken": lambda: 1 / 0}
        )
    assert get_published_counts() == {"full": (2, 2), "empty": (0, 0)}
    ReleaseStore(spark, tmp_path).publish(make_layers(4))
    assert get_published_counts() == {"full": (4, 4), "empty": (0, 0)}
    assert len(list(tmp_path.iterdir())) == 2
