"""Connected components and shortest paths on high-diameter graphs, such as road networks.

Propagating one hop per Spark job would take as many jobs as the longest chain has edges. Instead, the edges
are range-partitioned into blocks of bounded size, each task solves its block locally, and Spark merges
the results. Each iteration is materialized, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kerbwatt.operators import graph_blocks
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.relational import add_columns, union_by_name, aggregate_by
from kerbwatt.sources.store import TableStore, materialize

# Approximate maximum number of edges per task, even when they all share one node.
BLOCK_EDGES = 100_000
# Small graphs are partitioned too, so that every graph takes the same code path.
MIN_BLOCKS = 4

# Schema of a block's nodes. A node's ``listeners`` are the other blocks that have an arc into it.
NODES_DDL = "block INT, node BIGINT, listeners ARRAY<INT>, distance DOUBLE"

# Pickle the block functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_blocks)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a ``component``, identified by a member's id.

    Each iteration contracts nodes into leaders and continues with the edges between leaders, until those fit
    in one block. When neighbours have similar ids, one iteration does nearly all the work. Leaders are chosen
    pseudo-randomly by hash, so otherwise an iteration is still expected to remove a fixed fraction of the nodes.
    """
    edges = _distinct_edges(edges)
    block_size = _block_size(edge_count := edges.count())
    leader_maps = []
    while edge_count > block_size:
        blocks = edges.repartitionByRange(math.ceil(edge_count / block_size), "a", "b")
        min_hash_leader = f"min_by(leader, xxhash64(leader, {len(leader_maps)}))"
        leader_maps.append(
            materialize(
                aggregate_by(
                    _elect_leaders(blocks, len(leader_maps)),
                    ["node"],
                    leader=min_hash_leader,
                ),
                "leaders",
            )
        )
        edges = _distinct_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leader_maps[-1]), "b", leader_maps[-1]
            ).filter("a != b")
        )
        edge_count = edges.count()
    leaders = _elect_leaders(edges.coalesce(1), len(leader_maps))
    for leader_map in reversed(leader_maps):
        leaders = _replace_with_leaders(leader_map, "leader", leaders)
    return materialize(leaders.selectExpr("node", "leader AS component"), "components")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "edges"
    )


def _elect_leaders(blocks: DataFrame, iteration: int) -> DataFrame:
    hash_exprs = {
        f"{endpoint}_lot": f"xxhash64({endpoint}, {iteration})" for endpoint in "ab"
    }
    return add_columns(blocks, **hash_exprs).mapInArrow(
        graph_blocks.find_leaders, "node BIGINT, leader BIGINT"
    )


def _replace_with_leaders(
    rows: DataFrame, column: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = lookup(
        rows, leaders.selectExpr(f"node AS {column}", "leader AS _next"), [column]
    )
    return joined.selectExpr(
        f"* EXCEPT ({column}, _next)", f"coalesce(_next, {column}) AS {column}"
    )


def shortest_distances_to(
    targets: DataFrame, arcs: DataFrame, locality_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the shortest ``distance`` to a target for every ``node`` that can reach one.

    If ``targets`` has a ``distance`` column, its value is added to the paths that end at that target.

    ``arcs`` are directed from ``tail`` to ``head`` and have a positive ``length``. Each block boundary that a
    shortest path crosses costs one iteration, so ``locality_columns`` should sort nearby arcs together. They
    affect only performance. An iteration reads and writes only the blocks that received a distance update.
    """
    spark = arcs.sparkSession
    store = TableStore(arcs.sparkSession)
    arc_count = max(1, arcs.count())
    partitioned_arcs = arcs.repartitionByRange(
        math.ceil(arc_count / _block_size(arc_count)), *locality_columns, "head", "tail"
    )
    arcs_with_block = partitioned_arcs.selectExpr(
        "tail", "head", "length", "spark_partition_id() AS block"
    )
    arcs, arc_folders = _store_blocks(store, "arcs", arcs_with_block)
    initial_distances = aggregate_by(
        targets,
        ["node"],
        distance="min(distance)" if "distance" in targets.columns else "0D",
    )

    node_state, active_blocks, node_folders = (
        _block_nodes(arcs, initial_distances),
        list(arc_folders),
        {},
    )
    for iteration in itertools.count():
        if not active_blocks:
            break
        block_arcs = spark.read.schema(arcs.schema).parquet(
            *map(arc_folders.get, active_blocks)
        )
        block_arcs, block_nodes = (
            df.repartition(len(active_blocks), "block").groupBy("block")
            for df in (block_arcs, node_state)
        )
        relaxed = block_arcs.cogroup(block_nodes).applyInArrow(
            graph_blocks.spread_distances, f"{NODES_DDL}, improved BOOLEAN"
        )
        relaxed, written_folders = _store_blocks(store, f"pass-{iteration}", relaxed)
        node_folders |= written_folders
        updates = relaxed.filter("improved").selectExpr(
            "explode(listeners) AS block", "node", "distance"
        )
        active_blocks = [
            row.block for row in updates.select("block").distinct().collect()
        ]
        node_state = union_by_name(
            [
                spark.read.schema(NODES_DDL).parquet(
                    *map(node_folders.get, active_blocks)
                ),
                updates,
            ]
        )
    reachable = (
        spark.read.schema(NODES_DDL)
        .parquet(*node_folders.values())
        .filter("distance < double('inf')")
    )
    return aggregate_by(
        union_by_name([initial_distances, reachable]),
        ["node"],
        distance="min(distance)",
    )


def _block_nodes(arcs: DataFrame, initial_distances: DataFrame) -> DataFrame:
    """Build each block's initial node state, with the ``NODES_DDL`` schema."""
    endpoints = arcs.selectExpr(
        "block", "stack(2, tail, false, head, true) AS (node, is_head)"
    )
    block_nodes = aggregate_by(endpoints, ["block", "node"], is_head="any(is_head)")
    incoming_blocks = aggregate_by(
        block_nodes, ["node"], led_to="collect_list(block) FILTER (WHERE is_head)"
    )
    return lookup(
        block_nodes, incoming_blocks.join(initial_distances, "node", "left"), ["node"]
    ).selectExpr(
        "block",
        "node",
        "array_remove(led_to, block) AS listeners",
        "coalesce(distance, double('inf')) AS distance",
    )


def _store_blocks(
    store: TableStore, name: str, rows: DataFrame
) -> tuple[DataFrame, dict[int, str]]:
    """Write ``rows`` partitioned by block, and return the stored DataFrame and each block's partition path."""
    stored = store.replace(name, add_columns(rows, folder="block"), ["folder"]).drop(
        "folder"
    )
    table_folder = store.location(name)
    partition_names = [
        entry for entry in table_folder.names() if entry.startswith("folder=")
    ]
    return stored, {
        int(entry.removeprefix("folder=")): (table_folder / entry).path
        for entry in partition_names
    }


def _block_size(edge_count: int) -> int:
    return min(BLOCK_EDGES, math.ceil(edge_count / MIN_BLOCKS))
