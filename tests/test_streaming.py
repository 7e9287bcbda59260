"""Tests for the streaming jobs, using one synthetic file per micro-batch and restarts between runs."""

import os
import re
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from kerbwatt.operators import joins
from kerbwatt.sources.schemas import OUTLET_RECORDS, TRAVERSALS, VEHICLES
from kerbwatt.streaming import deliveries, jobs
from kerbwatt.streaming.deliveries import Deliveries
from tests.support import arrow, create_df, collect_sorted

SECONDS_PER_DAY = 86_400


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Deliveries(spark, tmp_path / "inbox", files_per_batch=1, state_partitions=2)


@pytest.fixture
def links(spark):
    rows = [(1, 2000, 2001), (2, 500, 2000), (3, 0, 4000)]
    return create_df(spark, "link_id BIGINT, length_m DOUBLE, capacity INT", rows)


def write_stream_file(source, table, rows, day):
    """Write a Parquet file with its modification time set to the given epoch day; files are processed oldest first."""
    path = source.folder / f"{day}.parquet"
    pq.write_table(arrow(table.ddl, rows), path)
    os.utime(path, (day * SECONDS_PER_DAY, day * SECONDS_PER_DAY))


def at(hour, minute=0):
    return datetime(2023, 10, 11, hour, minute, tzinfo=UTC)


def record(record_id, outlet_id, hour, in_service=1, kw=22):
    state = {"in_service": in_service, "power_kw": kw}
    return {
        "record_id": record_id,
        "outlet_id": outlet_id,
        "updated_at": at(hour),
        **state,
    }


def test_stale_records_do_not_overwrite_or_reactivate_outlets(inbox, tmp_path):
    def run_current_outlets():
        return collect_sorted(
            jobs.current_outlets(inbox, tmp_path / "out"),
            "outlet_id",
            "record_id",
            "power_kw",
        )

    assert run_current_outlets() == []
    first_batch = [
        record(1, 1, 5),
        record(2, 2, 5, in_service=0),
        record(3, 3, 5),
        record(4, 4, 5, in_service=0),
    ]
    write_stream_file(inbox, OUTLET_RECORDS, first_batch, day=100)
    assert run_current_outlets() == [(1, 1, 22), (3, 3, 22)]

    correction = record(9, 1, 5, kw=None)
    stale = record(8, 2, 4)
    write_stream_file(
        inbox,
        OUTLET_RECORDS,
        [correction, stale, record(7, 3, 6, in_service=None), record(6, 4, 6)],
        day=101,
    )
    write_stream_file(inbox, OUTLET_RECORDS, first_batch, day=102)
    assert run_current_outlets() == [(1, 9, None), (4, 6, 22)]


@pytest.mark.parametrize("stored_before_the_stop", [False, True])
def test_interrupted_batch_is_counted_exactly_once(
    inbox, tmp_path, monkeypatch, stored_before_the_stop
):
    def make_vehicle(vehicle_id, label=None, registered=date(2023, 5, 31)):
        return {
            "vehicle_id": vehicle_id,
            "ev_label": label,
            "first_registered": registered,
        }

    write_stream_file(
        inbox,
        VEHICLES,
        [make_vehicle(1, "EL"), make_vehicle(2, registered=None)],
        day=1,
    )
    write_stream_file(
        inbox,
        VEHICLES,
        [make_vehicle(1, "EL"), make_vehicle(3), make_vehicle(4, "laddhybrid", None)],
        day=2,
    )
    store_batch = deliveries.store_batch

    def fail_on_second_batch(table, batch_df, batch_id):
        if batch_id == 0 or stored_before_the_stop:
            store_batch(table, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(deliveries, "store_batch", fail_on_second_batch)
        jobs.monthly_registrations(inbox, tmp_path / "out")
    write_stream_file(
        inbox, VEHICLES, [make_vehicle(3), make_vehicle(5), make_vehicle(6)], day=3
    )
    assert collect_sorted(jobs.monthly_registrations(inbox, tmp_path / "out")) == [
        (None, None, 2, 0, 1, 0.5),
        (None, date(2023, 5, 1), 4, 1, 0, 0.25),
    ]


def test_late_row_in_backdated_file_updates_hourly_aggregate(inbox, links, tmp_path):
    def run_hourly_load():
        load_df = jobs.electric_road_load(inbox, links, tmp_path / "out")
        return collect_sorted(
            load_df,
            "unix_seconds(hour_start)",
            "passages",
            "mud_passages",
            "vehicle_km",
        )

    morning_row = (1, 1, 1, at(7, 59), None, None, 1)
    night_rows = [
        (1, step, link_id, at(23), None, None, 1)
        for step, link_id in enumerate((1, 2, 3, 99), 2)
    ]
    write_stream_file(inbox, TRAVERSALS, [morning_row, *night_rows], day=400)
    assert run_hourly_load() == [
        (at(7).timestamp(), 1, 1, 2),
        (at(23).timestamp(), 1, 1, 2),
    ]
    write_stream_file(
        inbox, TRAVERSALS, [morning_row, (2, 1, 1, at(7), None, None, None)], day=1
    )
    assert run_hourly_load() == [
        (at(7).timestamp(), 2, 1, 4),
        (at(23).timestamp(), 1, 1, 2),
    ]


def test_batch_writes_only_updated_grid_cells(inbox, links, tmp_path):
    hot_cell_rows = [
        (agent_id, 1, 2, at(8), -0.5, 999, 1) for agent_id in range(1000, 3000)
    ]
    write_stream_file(
        inbox,
        TRAVERSALS,
        [
            *hot_cell_rows,
            (500, 1, 1, at(8), 1000, 0, None),
            (501, 1, 1, at(8), None, 0, 1),
        ],
        day=1,
    )
    write_stream_file(
        inbox, TRAVERSALS, [*hot_cell_rows, (500, 2, 2, at(1), 1000, 0, None)], day=2
    )
    cells_df = jobs.grid_traffic(inbox, links, tmp_path / "out")
    assert collect_sorted(cells_df) == [
        (-1, 0, 1, 2000, 1000, 0),
        (1, 0, None, 2, 2.5, 2),
    ]
    assert (
        pq.read_table(
            tmp_path / "out" / "grid_traffic" / "table" / "version=1"
        ).num_rows
        == 1
    )


def test_file_with_wrong_schema_fails_the_stream(inbox, tmp_path):
    write_stream_file(inbox, OUTLET_RECORDS, [record(1, 1, 5)], day=1)
    with pytest.raises(StreamingQueryException, match="lacks the key of vehicles"):
        jobs.monthly_registrations(inbox, tmp_path / "out")


def test_heavily_duplicated_row_is_counted_once(inbox, links, tmp_path):
    def run_hourly_passages():
        return collect_sorted(
            jobs.electric_road_load(inbox, links, tmp_path / "out"),
            "unix_seconds(hour_start)",
            "passages",
        )

    write_stream_file(inbox, TRAVERSALS, [(1, 1, 1, at(7), None, None, 1)], day=1)
    assert run_hourly_passages() == [(at(7).timestamp(), 1)]

    duplicates = [(2, 1, 1, at(7, 59), 0.5, None, None)] * 25_000
    write_stream_file(
        inbox,
        TRAVERSALS,
        [*duplicates, (1, 1, 1, at(7), None, None, 1), (3, 1, 1, at(7), 0, 0, 0)],
        day=2,
    )
    assert run_hourly_passages() == [(at(7).timestamp(), 3)]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_link_join_is_broadcast_or_salted_when_only_first_batch_is_skewed(
    inbox, links, tmp_path, monkeypatch, broadcast_bytes
):
    plans = []
    await_termination = StreamingQuery.awaitTermination

    def capture_plan(query):
        await_termination(query)
        plans.append(query._jsq.explainInternal(False))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", capture_plan)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setitem(
        deliveries.STATE_STORE_CONF, "spark.sql.autoBroadcastJoinThreshold", "-1"
    )
    skewed_rows = [(agent_id, 1, 1, at(7), 0, 0, 1) for agent_id in range(5000)]
    write_stream_file(inbox, TRAVERSALS, skewed_rows, day=1)
    write_stream_file(
        inbox, TRAVERSALS, [skewed_rows[0], (-1, 1, 2, at(0), 0, 0, 1)], day=2
    )
    assert collect_sorted(jobs.grid_traffic(inbox, links, tmp_path / "out")) == [
        (0, 0, 1, 5001, 10_000.5, 10_000)
    ]
    (plan,) = plans
    link_shuffles = re.findall(r"Exchange hashpartitioning\(link_id[^)]*", plan)
    assert len(link_shuffles) == (0 if broadcast_bytes else 2) and all(
        "salt" in keys for keys in link_shuffles
    )
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("job", [jobs.grid_traffic, jobs.electric_road_load])
def test_salted_network_above_broadcast_threshold_is_not_auto_broadcast(
    inbox, links, monkeypatch, job
):
    plans = []
    await_termination = StreamingQuery.awaitTermination

    def capture_plan(query):
        await_termination(query)
        plans.append(query._jsq.explainInternal(False))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", capture_plan)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    write_stream_file(inbox, TRAVERSALS, [(1, 1, 1, at(7), 0, 0, 1)], day=1)
    assert collect_sorted(job(inbox, links), "passages", "vehicle_km") == [(1, 2)]
    (plan,) = plans
    assert "Join" in plan and "Broadcast" not in plan
