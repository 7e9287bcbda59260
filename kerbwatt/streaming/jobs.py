"""Streaming jobs. Each processes all available input, stops, and returns its stored table.

Rerun a job with the same ``output_dir``, on a schedule or after a failure, to resume from its checkpoint.
Rows are deduplicated across all batches and runs, and late data is never dropped. The road network and
its assumptions must not change between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.assumptions import DEFAULT, RoadAssumptions
from kerbwatt.functions.instants import utc_hour
from kerbwatt.operators.joins import is_broadcastable
from kerbwatt.operators.outlets import IS_OPEN, STATE_COLUMNS, latest_records
from kerbwatt.operators.relational import add_columns, alias_exprs, aggregate_by
from kerbwatt.operators.roads import (
    DISTANCE_AGGREGATES,
    HAS_HOME_COORDINATES,
    PASSAGE_AGGREGATES,
    home_cell_exprs,
    filter_measured_links,
    build_road_network,
)
from kerbwatt.operators.vehicles import classify_powertrain, count_powertrains
from kerbwatt.sources.schemas import OUTLET_RECORDS, TRAVERSALS, VEHICLES
from kerbwatt.sources.store import materialize
from kerbwatt.streaming.deliveries import Deliveries, run_incremental_upsert

# Salt buckets per link, used when the road network is too large for a broadcast join.
NUM_SALT_BUCKETS = 32


def current_outlets(
    deliveries: Deliveries, output_dir: str | os.PathLike | None = None
) -> DataFrame:
    """Upsert the latest record for each outlet and return the outlets that are in service.

    Withdrawn outlets remain in the state and table as tombstones, so a late, older record cannot reactivate them.
    """
    latest_df = latest_records(
        deliveries.stream(OUTLET_RECORDS),
        ["record_id", *STATE_COLUMNS, "updated_at", "remarks"],
    )
    stored_df = run_incremental_upsert(
        deliveries.spark, "outlets", latest_df, ["outlet_id"], output_dir
    )
    return stored_df.filter(IS_OPEN).drop("in_service")


def monthly_registrations(
    deliveries: Deliveries, output_dir: str | os.PathLike | None = None
) -> DataFrame:
    """Incrementally aggregate new vehicle counts and plug-in share by municipality and month."""
    key = ["municipality_id", "registered_month"]
    vehicles_df = classify_powertrain(deliveries.stream(VEHICLES)).selectExpr(
        "vehicle_id",
        "municipality_id",
        "trunc(first_registered, 'month') AS registered_month",
        "powertrain",
    )
    counts_df = count_powertrains(vehicles_df.dropDuplicates(list(VEHICLES.key)), key)
    monthly_df = add_columns(counts_df, plugin_share="(n_bev + n_phev) / n")
    return run_incremental_upsert(
        deliveries.spark, "registrations", monthly_df, key, output_dir
    )


def grid_traffic(
    deliveries: Deliveries,
    road_links: DataFrame,
    output_dir: str | os.PathLike | None = None,
    roads: RoadAssumptions = DEFAULT.roads,
) -> DataFrame:
    """Incrementally aggregate distance driven by home grid cell and household type."""
    key = ["cell_x", "cell_y", "is_mud"]
    traversals_df = _join_traversals_to_links(
        deliveries, filter_measured_links(build_road_network(road_links, roads))
    ).filter(HAS_HOME_COORDINATES)
    deduped_df = _once(
        traversals_df,
        *alias_exprs(**home_cell_exprs("home_x_m", "home_y_m", roads)),
        "is_mud",
        "km",
        "is_electric",
    )
    cell_totals_df = aggregate_by(
        deduped_df, key, passages="count(*)", **DISTANCE_AGGREGATES
    )
    return run_incremental_upsert(
        deliveries.spark, "grid_traffic", cell_totals_df, key, output_dir
    )


def electric_road_load(
    deliveries: Deliveries,
    road_links: DataFrame,
    output_dir: str | os.PathLike | None = None,
    roads: RoadAssumptions = DEFAULT.roads,
) -> DataFrame:
    """Incrementally aggregate traffic by electric road link and event-time hour (UTC)."""
    key = ["link_id", "hour_start"]
    traversals_df = _join_traversals_to_links(
        deliveries,
        filter_measured_links(build_road_network(road_links, roads)).filter(
            "is_electric = 1"
        ),
    )
    deduped_df = _once(
        traversals_df,
        "link_id",
        f"{utc_hour('entered_at')} AS hour_start",
        "is_mud",
        "km",
    )
    hourly_df = aggregate_by(
        deduped_df, key, **PASSAGE_AGGREGATES, vehicle_km="count(*) * max(km)"
    )
    return run_incremental_upsert(
        deliveries.spark, "road_load", hourly_df, key, output_dir
    )


def _once(traversals_df: DataFrame, *columns: str) -> DataFrame:
    return traversals_df.selectExpr(*TRAVERSALS.key, *columns).dropDuplicates(
        list(TRAVERSALS.key)
    )


def _join_traversals_to_links(deliveries: Deliveries, links_df: DataFrame) -> DataFrame:
    """Join the traversal stream to ``links_df``, which is materialized once for all micro-batches.

    Spark does not split skewed partitions in a stateful stream. To avoid skew from high-traffic links,
    broadcast the links if they are small enough and salt the join key otherwise.
    """
    traversals_df = deliveries.stream(TRAVERSALS)
    links_df = materialize(links_df.hint("rebalance"), "links")
    if is_broadcastable(links_df):
        return traversals_df.join(F.broadcast(links_df), "link_id")
    salted_df = add_columns(
        traversals_df, salt=f"pmod(hash(agent_id, step_no), {NUM_SALT_BUCKETS})"
    )
    replicated_links_df = add_columns(
        links_df, salt=f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast the replicated links.
    return salted_df.join(replicated_links_df.hint("merge"), ["link_id", "salt"])
