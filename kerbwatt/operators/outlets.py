"""The change feed of public charging outlets, in which each record holds an outlet's full state.

Records are ordered by event time, not arrival time. A correction has the same ``updated_at`` and a
higher ``record_id``, and supersedes the original record.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from kerbwatt.functions.instants import end_of_day, utc_hour, utc_year
from kerbwatt.operators.relational import add_columns, window_clause, aggregate_by

STATE_COLUMNS = ("station_id", "area_id", "x_m", "y_m", "power_kw", "in_service")
IS_OPEN = "in_service = 1"

# Limits of the middle power band in kW, both inclusive.
MIDDLE_BAND_KW = (22, 100)


def latest_records(
    records: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Return the given columns of each outlet's latest record. Also supports streaming DataFrames."""
    return _select_record_by_max(records, "updated_at, record_id", columns)


def first_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns of each outlet's earliest record."""
    return _select_record_by_max(
        records, "-unix_micros(updated_at), record_id", columns
    )


def _select_record_by_max(
    records: DataFrame, order_by: str, columns: Sequence[str]
) -> DataFrame:
    selected = aggregate_by(
        records,
        ["outlet_id"],
        record=f"max_by(struct({', '.join(columns)}), struct({order_by}))",
    )
    return selected.selectExpr("outlet_id", "record.*")


def station_summary(records: DataFrame, snapshot_date: date) -> DataFrame:
    """Summarise the stations open at the end of a UTC day, locating each at its open outlet with the lowest id."""
    outlets = latest_records(
        records.filter(f"updated_at < {end_of_day(snapshot_date)}")
    ).filter(IS_OPEN)
    low, high = MIDDLE_BAND_KW
    kw = "round(avg_kw, 6)"
    band = f"CASE WHEN {kw} < {low} THEN 'low' WHEN {kw} <= {high} THEN 'middle' WHEN {kw} > {high} THEN 'high' END"
    return add_columns(_aggregate_stations(outlets), power_band=band)


def _aggregate_stations(outlets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    measures = {
        "outlets": "count(*)",
        "total_kw": "sum(power_kw)",
        "avg_kw": "avg(power_kw)",
    }
    stations = aggregate_by(
        outlets,
        [*by, "station_id"],
        site="min_by(struct(area_id, x_m, y_m), outlet_id)",
        **measures,
    )
    return stations.selectExpr(*by, "station_id", "site.*", *measures)


def area_supply(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the station count, outlet count and total power per area."""
    return aggregate_by(
        stations,
        ["area_id", *by],
        stations="count(*)",
        outlets="sum(outlets)",
        total_kw="sum(total_kw)",
    )


def outlet_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of outlet states. Each outlet's current period has a null ``valid_to``.

    A faulty outlet can flood the feed, so its records are partitioned by hour to bound each sort. Periods are
    detected within each hour, and only the first and last of each hour are merged across hours.
    """
    states = aggregate_by(
        records,
        ["outlet_id", "updated_at", f"{utc_hour('updated_at')} AS hour"],
        state=f"max_by(struct({', '.join(STATE_COLUMNS)}), record_id)",
    )
    hour_window = window_clause("outlet_id", "hour", order="updated_at")
    changes = add_columns(states, previous=f"lag(state) {hour_window}").filter(
        "state IS DISTINCT FROM previous"
    )
    hourly_periods = add_columns(changes, ends_at=f"lead(updated_at) {hour_window}")

    # Each hour's first and last periods share the null ``lane`` partition. The rest are complete and stay partitioned by hour.
    lane_window = window_clause("outlet_id", "lane", order="updated_at")
    linked_periods = add_columns(
        add_columns(
            hourly_periods, lane="if(previous IS NULL OR ends_at IS NULL, NULL, hour)"
        ),
        continues=f"previous IS NULL AND state <=> lag(state) {lane_window}",
        until=f"coalesce(ends_at, lead(updated_at) {lane_window})",
    )
    periods = aggregate_by(
        add_columns(
            linked_periods,
            valid_from=f"max(if(continues, NULL, updated_at)) {lane_window}",
        ),
        ["outlet_id", "lane", "valid_from"],
        valid_to="max_by(until, updated_at)",
        state="min_by(state, updated_at)",
    )
    return periods.selectExpr("outlet_id", "valid_from", "valid_to", "state.*")


def stations_by_year(history: DataFrame, last_year: int) -> DataFrame:
    """Snapshot the stations at the end of each UTC ``calendar_year``, from the first in ``outlet_history`` to ``last_year``."""
    periods = add_columns(
        history.filter(IS_OPEN),
        first_year=utc_year("valid_from"),
        last_year=f"least({last_year}, {utc_year('valid_to')} - 1)",
    )
    outlet_years = add_columns(
        periods.filter("first_year <= last_year"),
        calendar_year="explode(sequence(first_year, last_year))",
    )
    return _aggregate_stations(outlet_years, ["calendar_year"])
