"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from kerbwatt.operators import benefit, joins
from kerbwatt.operators.joins import broadcast_join_if_small, lookup
from kerbwatt.operators.relational import aggregate_by
from kerbwatt.operators.served_demand import top_underserved
from kerbwatt.plans.forecast import ForecastRun
from kerbwatt.plans.model import DemandModel
from kerbwatt.queries import energy, registers, roads
from kerbwatt.queries.statements import load_statement
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import TABLES
from kerbwatt.sources.store import TableStore
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large inputs: auto-broadcast is off and the skew threshold is 10 KB."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(name, value)
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_applies_between_aggregations_on_join_key(cluster):
    df = cluster.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS value", "if(id % 3 = 0, 0, id % 1000) AS k"
    )
    sizes_df = aggregate_by(df, ["k"], size="count(*)")
    totals_df = aggregate_by(
        lookup(df, sizes_df, ["k"]),
        ["k"],
        n="count(*)",
        size="max(size)",
        top="max(value)",
    )
    assert all(row.n == row.size for row in totals_df.collect())
    assert "skew=true" in get_executed_plan(totals_df)


def test_null_join_keys_are_spread_evenly_across_partitions(cluster):
    cluster.conf.set("spark.sql.adaptive.enabled", False)
    df = cluster.range(8000).selectExpr("id", "if(id = 0, 0, NULL) AS k")
    joined_df = lookup(
        df,
        cluster.range(1).selectExpr("int(id) AS k", "1 AS found"),
        ["k"],
        spread_by="id",
    )
    partition_counts = aggregate_by(
        joined_df, ["spark_partition_id()"], n="count(*)", found="count(found)"
    ).collect()
    assert max(row.n for row in partition_counts) < 1300
    assert sum(row.found for row in partition_counts) == 1


def test_join_keys_match_across_integer_types(spark):
    df = spark.range(3).selectExpr("int(id) AS k")
    lookup_df = spark.range(3).selectExpr("id AS k")
    assert lookup(df, lookup_df, ["k"], "inner").count() == 3


def test_table_is_broadcast_only_within_file_size_limit(cluster, tmp_path, monkeypatch):
    lookup_df = TableStore(cluster, tmp_path / "a b%20å").replace(
        "years", cluster.range(100)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast_join_if_small(cluster.range(5), lookup_df, ["id"])
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    shuffled_df = broadcast_join_if_small(cluster.range(5), lookup_df, ["id"], "inner")
    assert "Broadcast" not in get_executed_plan(shuffled_df)
    assert shuffled_df.count() == 5


def test_forecast_avoids_unbounded_broadcasts_and_single_partition_bottlenecks(
    cluster, odd_dir, monkeypatch
):
    plans, original_replace = [], TableStore.replace

    def replace_spy(store, name, df):
        plans.append(get_executed_plan(df))
        return original_replace(store, name, df)

    monkeypatch.setattr(TableStore, "replace", replace_spy)
    forecast_df = DemandModel(Inputs(cluster, odd_dir)).area_forecast
    plan_text = "\n".join([*plans, get_executed_plan(forecast_df)])
    for join_keys in re.findall(r"BroadcastHashJoin \[(.*?)]", plan_text):
        assert set(re.findall(r"(\w+)#", join_keys)) <= {
            "_home",
            "municipality_id",
            "calendar_year",
            "model_year",
        }
    assert not re.search(
        r"CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan_text
    )
    # The only single-partition exchange merges the partial aggregates for the one-row leased mix.
    assert all(
        "partial_avg" in source
        for source in re.findall(r"Exchange SinglePartition.*\n(.*)", plan_text)
    )
    for window_spec in re.findall(
        r"row_number\(\) windowspecdefinition\(([^(]*)", plan_text
    ):
        assert "_bucket" in window_spec
    assert_same_rows(
        forecast_df, run_sql(load_statement("charging_demand_forecast"), odd_dir)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    roads.electric_road_coverage(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(is_mud,1)" in plan and "entered_at" not in plan
    energy.range_by_model_year(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(model_year,2014)" in plan and "distance_10km" not in plan


def test_top_underserved_applies_group_limit_before_shuffle(cluster):
    areas_df = cluster.range(100).selectExpr(
        "'0100A' || id AS area_id", "double(id) AS kwh_uncovered"
    )
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(top_underserved(areas_df, 5))
    )


def shuffled_columns(df, capsys):
    """Return the set of input columns for each exchange in the physical plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+]: \[(.*)]", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_duplicate_key_check_does_not_shuffle_non_key_columns(cluster, odd_dir, capsys):
    shuffled = set.union(
        *shuffled_columns(registers.duplicate_keys(cluster, odd_dir), capsys)
    )
    key_columns = {column for table in TABLES.values() for column in table.key}
    non_key_columns = {
        column for table in TABLES.values() for column in table.columns
    } - key_columns
    assert shuffled & key_columns and not shuffled & non_key_columns


def test_shuffle_recipients_uses_sixteen_buckets_per_area(spark):
    recipients_df = spark.range(100).selectExpr(
        "id AS person_id", "string(id % 2) AS area_id"
    )
    plan = get_executed_plan(benefit.shuffle_recipients(recipients_df, [1]))
    assert set(re.findall(r"substring\(.*?, 1, (\d)\) AS _bucket", plan)) == {"1"}


def test_forecast_reads_fleet_counts_from_materialized_cohorts(spark, odd_dir):
    counts_df = ForecastRun(Inputs(spark, odd_dir), TableStore(spark)).area_counts
    assert not re.search("Exchange|Aggregate", get_executed_plan(counts_df))


def test_corridors_filter_traffic_by_link_before_deduplicating(spark, odd_dir):
    plan = get_executed_plan(roads.electric_road_corridors(spark, odd_dir))
    assert re.search(
        r"HashAggregate\(keys=\[[^]]*step_no.*\n(.*Project.*\n)?.*Join.*LeftSemi", plan
    )
