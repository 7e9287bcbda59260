"""Test the graph algorithms against brute force, using blocks small enough to require multiple passes."""

import math
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from kerbwatt.operators import graphs
from kerbwatt.queries.roads import distance_to_electric_road
from kerbwatt.queries.statements import load_statement
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    sample_dir,
    collect_sorted,
)

ARCS_SCHEMA = "tail BIGINT, head BIGINT, length DOUBLE"


def brute_force_components(edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return sorted(sorted(component) for component in components)


def brute_force_distances(targets, arcs):
    dist = dict.fromkeys(targets, 0.0)
    while updates := {
        u: dist[v] + w
        for u, v, w in arcs
        if v in dist and dist[v] + w < dist.get(u, math.inf)
    }:
        dist |= updates
    return sorted(dist.items())


@pytest.mark.parametrize("block_edges", [200, 100_000])
def test_connected_components_with_long_chain_hub_and_isolated_edges(
    spark, monkeypatch, block_edges
):
    monkeypatch.setattr(graphs, "BLOCK_EDGES", block_edges)
    ids = random.Random(5).sample(range(-(2**60), 2**60), 1600)
    chain = list(zip(ids[:999], ids[1:1000]))
    hub = [(leaf, ids[1000]) for leaf in ids[1001:1500]]
    edges = (
        chain
        + hub
        + list(zip(ids[1500:1590:2], ids[1501:1590:2]))
        + [(ids[-1], ids[-1])]
        + chain[:9]
    )

    nodes_by_component = {}
    for node, component in collect_sorted(
        graphs.connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == brute_force_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("block_edges", [300, 100_000])
def test_shortest_distances_on_long_directed_chain_with_alternative_paths(
    spark, monkeypatch, block_edges
):
    monkeypatch.setattr(graphs, "BLOCK_EDGES", block_edges)
    rng = random.Random(6)
    arcs = [(n + 1, n, rng.randint(1, 9)) for n in range(700)]
    arcs += [
        (n, n + rng.randint(-40, 40), rng.randint(1, 400))
        for n in rng.choices(range(700), k=300)
    ]
    # Add a direct arc that is longer than the chain, a self-loop, and a disconnected component.
    arcs += [(700, 0, 99_999), (5, 5, 1), (2000, 2001, 1)]
    targets = [0, 0, 3000]

    distances_df = graphs.shortest_distances_to(
        create_df(spark, "node BIGINT", zip(targets)),
        create_df(spark, ARCS_SCHEMA, arcs),
    )
    assert collect_sorted(distances_df) == brute_force_distances(targets, arcs)


def test_graphs_without_edges(spark):
    assert graphs.connected_components(
        create_df(spark, "a BIGINT, b BIGINT", [])
    ).isEmpty()
    assert collect_sorted(
        graphs.shortest_distances_to(
            create_df(spark, "node BIGINT", [(1,)]), create_df(spark, ARCS_SCHEMA, [])
        )
    ) == [(1, 0)]


def test_road_distances_use_multiple_tasks_and_fewer_blocks_in_later_passes(spark):
    session = spark.newSession()
    input_dir = sample_dir("sf0.01")
    distances_df = distance_to_electric_road(session, input_dir)
    assert_same_rows(
        distances_df, run_sql(load_statement("distance_to_electric_road"), input_dir)
    )
    store_dir = next(
        Path(urlparse(file).path)
        for file in distances_df.inputFiles()
        if "/pass-" in file
    ).parents[2]
    files_by_pass = [
        list(table.glob("folder=*/part-*"))
        for table in sorted(store_dir.glob("pass-?.parquet"))
    ]
    task_ids = {file.name.split("-")[1] for file in files_by_pass[0]}
    assert len(files_by_pass[0]) >= graphs.MIN_BLOCKS and len(task_ids) > 1
    assert len(files_by_pass[-1]) < len(files_by_pass[0])
