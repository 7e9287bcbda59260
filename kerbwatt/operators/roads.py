"""Daily car traffic on the road network and the share that electric roads could power."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbwatt.assumptions import DEFAULT, RoadAssumptions
from kerbwatt.functions.geometry import cell
from kerbwatt.functions.numeric import double
from kerbwatt.operators.graphs import connected_components, shortest_distances_to
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.relational import (
    add_columns,
    alias_exprs,
    window_clause,
    aggregate_by,
)
from kerbwatt.sources.schemas import TRAVERSALS
from kerbwatt.sources.store import materialize

HAS_HOME_COORDINATES = "home_x_m IS NOT NULL AND home_y_m IS NOT NULL"
HAS_JUNCTIONS = "from_node IS NOT NULL AND to_node IS NOT NULL"
IS_DRIVABLE = f"{HAS_JUNCTIONS} AND length_m > 0"
PASSAGE_AGGREGATES = {"passages": "count(*)", "mud_passages": "count_if(is_mud = 1)"}
DISTANCE_AGGREGATES = {"vehicle_km": "sum(km)", "electric_km": "sum(km * is_electric)"}
LINK_LAYER_COLUMNS = (
    "link_id",
    "from_x_m",
    "from_y_m",
    "to_x_m",
    "to_y_m",
    "is_electric",
    *PASSAGE_AGGREGATES,
    "vehicle_km",
)

# Minimum share of driving on electric roads for each map colour; anything lower is pink.
COVERAGE_BANDS = {"green": 0.5, "yellow": 0.3, "white": 0.2}
# An agent's steps are collected in chunks of 2**12. Step numbers are 32-bit, which also bounds the chunk count.
STEP_BITS = 12
# Grid cell size used to group nearby links into the same block of a shortest-path search.
REGION_M = 50_000


def build_road_network(
    road_links: DataFrame, roads: RoadAssumptions = DEFAULT.roads
) -> DataFrame:
    """Add ``is_electric`` and the link's length as ``km``, which is null unless the length is positive."""
    return add_columns(
        road_links,
        is_electric=f"int((capacity > {roads.capacity_above}) IS TRUE)",
        km="if(length_m > 0, length_m / 1000, NULL)",
    )


def filter_measured_links(network: DataFrame) -> DataFrame:
    """Return the links with a positive length, which count towards distance driven."""
    return network.filter("length_m > 0").selectExpr("link_id", "km", "is_electric")


def home_cell_exprs(
    x: str, y: str, roads: RoadAssumptions = DEFAULT.roads
) -> dict[str, str]:
    """Build the expressions that map home coordinates to a traffic grid cell."""
    return {"cell_x": cell(x, roads.cell_m), "cell_y": cell(y, roads.cell_m)}


def deduplicate_traversals(traversals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate traversals, selecting only the key, link and given columns before the shuffle."""
    return traversals.selectExpr(*TRAVERSALS.key, "link_id", *columns).distinct()


def link_traffic(traversals: DataFrame, network: DataFrame) -> DataFrame:
    """Add ``passages``, ``mud_passages`` and ``vehicle_km`` to every link, including those with no traffic."""
    counts = aggregate_by(
        deduplicate_traversals(traversals, ["is_mud"]),
        ["link_id"],
        **PASSAGE_AGGREGATES,
    )
    return add_columns(
        network.join(counts, "link_id", "left").fillna(0, list(PASSAGE_AGGREGATES)),
        vehicle_km="passages * km",
    )


def grid_traffic(
    traversals: DataFrame,
    network: DataFrame,
    roads: RoadAssumptions = DEFAULT.roads,
    mud_only: bool = True,
) -> DataFrame:
    """Aggregate agent counts and daily distance by home grid cell."""
    filtered_traversals = traversals.filter(
        f"{HAS_HOME_COORDINATES} AND is_mud = 1" if mud_only else HAS_HOME_COORDINATES
    )
    steps = deduplicate_traversals(
        filtered_traversals,
        alias_exprs(**home_cell_exprs("home_x_m", "home_y_m", roads)),
    )
    step_distances = lookup(steps, filter_measured_links(network), ["link_id"], "inner")
    return aggregate_by(
        step_distances,
        ["cell_x", "cell_y"],
        agents="count(DISTINCT agent_id)",
        **DISTANCE_AGGREGATES,
    )


def electric_road_share(traffic: DataFrame) -> DataFrame:
    """Add the share of distance driven on electric roads."""
    return add_columns(traffic, electric_share="electric_km / vehicle_km")


def electric_road_coverage(
    traffic: DataFrame, roads: RoadAssumptions = DEFAULT.roads
) -> DataFrame:
    """Add the share of distance on electric roads, the share of energy they would supply, and the map colour."""
    band_cases = " ".join(
        f"WHEN round(electric_share, 9) >= {double(threshold)} THEN '{name}'"
        for name, threshold in COVERAGE_BANDS.items()
    )
    return add_columns(
        electric_road_share(traffic),
        energy_coverage=f"least(1, {double(roads.power_ratio)} * electric_share)",
        band=f"CASE {band_cases} ELSE 'pink' END",
    )


def threshold_sweep(traffic: DataFrame) -> DataFrame:
    """Compute network size and traffic at every capacity threshold, as running sums over ``link_traffic``.

    Capacities are 32-bit. Summing within bands of 2**16 and then across bands bounds the size of both windows.
    """
    agg_exprs = {
        "links": "count(*)",
        "network_km": "coalesce(sum(km), 0)",
        "vehicle_km": "coalesce(sum(vehicle_km), 0)",
        "mud_vehicle_km": "coalesce(sum(mud_passages * km), 0)",
    }
    capacity_totals = add_columns(
        aggregate_by(traffic, ["capacity"], **agg_exprs),
        band="shiftright(capacity, 16)",
    )
    capacity_totals = materialize(capacity_totals, "capacities")
    higher_bands_window = "OVER (ORDER BY band DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offset_exprs = {
        f"higher_{name}": f"coalesce(sum(sum({name})) {higher_bands_window}, 0)"
        for name in agg_exprs
    }
    band_offsets = aggregate_by(
        capacity_totals,
        ["band"],
        all_mud_km="sum(sum(mud_vehicle_km)) OVER ()",
        **offset_exprs,
    )
    running_sums = {
        name: f"higher_{name} + sum({name}) {window_clause('band', order='capacity DESC')}"
        for name in agg_exprs
    }
    share_expr = f"try_divide({running_sums['mud_vehicle_km']}, all_mud_km)"
    return capacity_totals.join(band_offsets, "band").selectExpr(
        *alias_exprs(min_capacity="capacity", **running_sums, mud_share=share_expr)
    )


def agent_gaps(
    traversals: DataFrame, network: DataFrame, roads: RoadAssumptions = DEFAULT.roads
) -> DataFrame:
    """Compute each agent's electric-road coverage and the count and maximum length of non-electric stretches.

    Each route segment has a six-field summary, and adjacent summaries can be merged. Steps are aggregated
    into chunks and then into days, so even a very long route is distributed across many tasks.
    """
    non_electric_km = "step.km * (1 - step.is_electric)"
    step_segment = _segment_struct(
        "step.km",
        "step.km * step.is_electric",
        "1L - step.is_electric",
        non_electric_km,
        non_electric_km,
        non_electric_km,
    )
    sorted_steps = "sort_array(collect_set(struct(step_no, km, is_electric)))"
    chunk_summaries = aggregate_by(
        lookup(traversals, filter_measured_links(network), ["link_id"], "inner"),
        ["agent_id", f"shiftright(step_no, {STEP_BITS}) AS run_no"],
        piece=_merge_segments(f"transform({sorted_steps}, step -> {step_segment})"),
    )
    daily_summaries = aggregate_by(
        chunk_summaries,
        ["agent_id"],
        day=_merge_segments("sort_array(collect_list(struct(run_no, piece))).piece"),
    )
    return electric_road_coverage(
        daily_summaries.selectExpr("agent_id", "day.*"), roads
    ).selectExpr(
        "agent_id",
        *DISTANCE_AGGREGATES,
        "energy_coverage",
        "stretches",
        "longest_stretch_km",
    )


def _segment_struct(
    km: str, electric_km: str, stretches: str, longest: str, leading: str, trailing: str
) -> str:
    """Build a segment summary struct. ``leading`` and ``trailing`` are the non-electric kilometres at each end."""
    fields = alias_exprs(
        vehicle_km=km,
        electric_km=electric_km,
        stretches=stretches,
        longest_stretch_km=longest,
        leading_km=leading,
        trailing_km=trailing,
    )
    return f"struct({', '.join(fields)})"


def _merge_segments(segments: str) -> str:
    merge_expr = _segment_struct(
        km="a.vehicle_km + b.vehicle_km",
        electric_km="a.electric_km + b.electric_km",
        stretches="a.stretches + b.stretches - int(a.trailing_km > 0 AND b.leading_km > 0)",
        longest="greatest(a.longest_stretch_km, b.longest_stretch_km, a.trailing_km + b.leading_km)",
        leading="a.leading_km + if(a.electric_km = 0, b.leading_km, 0)",
        trailing="b.trailing_km + if(b.electric_km = 0, a.trailing_km, 0)",
    )
    return f"aggregate({segments}, {_segment_struct('0D', '0D', '0L', '0D', '0D', '0D')}, (a, b) -> {merge_expr})"


def find_corridors(traversals: DataFrame, network: DataFrame) -> DataFrame:
    """Return the connected components of the electric network, with their size and traffic."""
    electric_links = network.filter(f"is_electric = 1 AND {HAS_JUNCTIONS}")
    node_components = connected_components(
        electric_links.selectExpr("from_node AS a", "to_node AS b")
    )
    electric_traversals = lookup(
        traversals, electric_links.select("link_id"), ["link_id"], "semi"
    )
    component_links = lookup(
        link_traffic(electric_traversals, electric_links),
        node_components.withColumnRenamed("node", "from_node"),
        ["from_node"],
    )
    totals = aggregate_by(
        component_links,
        ["component"],
        corridor_id="min(link_id)",
        links="count(*)",
        network_km="coalesce(sum(km), 0)",
        vehicle_km="coalesce(sum(vehicle_km), 0)",
    )
    return totals.join(
        aggregate_by(node_components, ["component"], nodes="count(*)"), "component"
    ).selectExpr("corridor_id", "links", "nodes", "network_km", "vehicle_km")


def driving_distances(targets: DataFrame, road_links: DataFrame) -> DataFrame:
    """Compute distances to the targets in metres along drivable links, using ``graphs.shortest_distances_to``."""
    region_exprs = {
        f"region_{axis}": cell(f"coalesce(to_{axis}_m, from_{axis}_m)", REGION_M)
        for axis in "xy"
    }
    columns = alias_exprs(
        tail="from_node", head="to_node", length="length_m", **region_exprs
    )
    arcs = road_links.filter(IS_DRIVABLE).selectExpr(*columns)
    return shortest_distances_to(targets, arcs, list(region_exprs))


def distance_to_network(network: DataFrame) -> DataFrame:
    """Compute each junction's shortest driving distance to the start of an electric link; null if unreachable."""
    entry_nodes = network.filter(
        "is_electric = 1 AND from_node IS NOT NULL"
    ).selectExpr("from_node AS node")
    junctions = network.selectExpr("explode(array(from_node, to_node)) AS node").filter(
        "node IS NOT NULL"
    )
    distances = junctions.distinct().join(
        driving_distances(entry_nodes, network), "node", "left"
    )
    return distances.selectExpr("node AS node_id", "distance AS distance_m")
