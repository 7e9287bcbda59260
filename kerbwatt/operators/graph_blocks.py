"""Per-task algorithms for a single graph block. ``graphs`` partitions the graph and merges the results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def find_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to its leader: the node with the lowest hash (``*_lot``) in its block-local component."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints, hashes = (
        np.concatenate([edges[side + suffix].to_numpy() for side in "ab"])
        for suffix in ("", "_lot")
    )
    nodes, first_index, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_index], kind="stable")
    a, b = np.argsort(hash_order)[inverse].reshape(2, -1)
    yield pa.record_batch(
        {
            "node": nodes[hash_order],
            "leader": nodes[hash_order][label_components(a, b, len(nodes))],
        }
    )


def label_components(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Label each node in ``range(count)`` with the lowest node in its component, given the edges (``a``, ``b``)."""
    root = np.arange(count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def spread_distances(arcs: pa.Table, known: pa.Table) -> pa.Table:
    """Relax the block's arcs one frontier at a time until the distances converge.

    ``known`` has one row per node in the block, with non-null ``listeners``, and one row with null
    ``listeners`` per distance update from another block. The result has one row per node, with its shortest
    distance so far and an ``improved`` flag that is set if one of the block's own arcs reduced it.
    """
    block_nodes = known.filter(known["listeners"].is_valid()).sort_by("node")
    nodes = block_nodes["node"].to_numpy()
    initial_distance = np.full(len(nodes), np.inf)
    np.minimum.at(
        initial_distance,
        np.searchsorted(nodes, known["node"].to_numpy()),
        known["distance"].to_numpy(),
    )

    arcs = arcs.sort_by("head")
    tail, head = (
        np.searchsorted(nodes, arcs[endpoint].to_numpy())
        for endpoint in ("tail", "head")
    )
    length = arcs["length"].to_numpy()
    arc_offsets = np.searchsorted(head, np.arange(len(nodes) + 1))
    distance = initial_distance.copy()
    frontier = np.flatnonzero(initial_distance < np.inf)
    while len(frontier):
        in_degrees = arc_offsets[frontier + 1] - arc_offsets[frontier]
        incoming_arcs = np.repeat(
            arc_offsets[frontier] - np.cumsum(in_degrees) + in_degrees, in_degrees
        ) + np.arange(in_degrees.sum())
        predecessors = tail[incoming_arcs]
        candidate_distance = distance[head[incoming_arcs]] + length[incoming_arcs]
        frontier = np.unique(predecessors[candidate_distance < distance[predecessors]])
        np.minimum.at(distance, predecessors, candidate_distance)
    passthrough_columns = {
        "block": block_nodes["block"],
        "node": nodes,
        "listeners": block_nodes["listeners"].cast(pa.list_(pa.int32())),
    }
    return pa.table(
        {
            **passthrough_columns,
            "distance": distance,
            "improved": distance < initial_distance,
        }
    )
