"""Group near-duplicates from LSH band keys without enumerating all pairs in a bucket.

1. Spans with identical shingle sets are deduplicated into one node.
2. Nodes that share a band key form a bucket. Each is compared only with its bucket's hub, using the full
   shingle sets. Nodes whose verified links lead to the same hub form a cluster (the ``clan`` column).
3. A bucket is then resolved unless its non-hub members span multiple clusters. Such members are pruned if
   they share too few shingles with all other clusters combined to have another link.
4. The remaining candidates are compared across clusters in bounded-size tiles that return only a spanning forest.
5. The final groups are the connected components of all these links.

Any two near-duplicate nodes that share a band therefore end up in the same group, regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbwatt.llm.arrays import iter_batch_slices, append_columns, to_list_array
from kerbwatt.llm.frames import KEY, KEY_DDL, IntermediateTables, frugally
from kerbwatt.llm.shingles import ShingleSets, SimilarityConfig, HashedWords
from kerbwatt.operators.graph_blocks import label_components
from kerbwatt.operators.graphs import connected_components
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.relational import (
    add_columns,
    replace_columns,
    union_by_name,
    aggregate_by,
)

# A span is the byte range [``start``, ``stop``) of a document, plus the fields from ``ShingleSets.summary``.
SPAN_DDL = f"{KEY_DDL}, start BIGINT, stop BIGINT, size BIGINT, digest BINARY, bands ARRAY<BIGINT>"
SPAN_LOCATION = "struct(doc, content, start, stop)"

# Nodes are built in this many slices so that shuffle files hold only one slice's band keys at a time.
NODE_SLICES = 2
# Target number of shingles per block; a tile holds two blocks. Each node counts as at least 1/1000 of a block.
BLOCK_SHINGLES = 500_000
# Number of shingle columns per matrix multiplication when computing intersection sizes.
PRODUCT_COLUMNS = 2048


def group_near_duplicates(
    spans: DataFrame,
    keyed_docs: DataFrame,
    similarity: SimilarityConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Annotate each span with its group's ``first`` span (a ``SPAN_LOCATION``) and number of ``members``.

    ``keyed_docs`` supplies the text of the spans. The result is readable only while ``tables`` is open.
    """
    # Band keys of short spans are as large as the text itself, so drop each table of them as early as possible.
    with IntermediateTables(spans.sparkSession) as band_tables:
        with IntermediateTables(spans.sparkSession) as sketch_tables:
            sketches = sketch_tables.keep(spans, "sketches")
            banded = union_by_name(
                [
                    band_tables.keep(_build_nodes(sketches, i), "bands")
                    for i in range(NODE_SLICES)
                ]
            )
            spans = tables.keep(sketches.drop("bands"), "spans")
        collisions = tables.keep(
            _find_bucket_collisions(banded, band_tables), "colliding"
        )
        nodes = tables.keep(banded.drop("bands"), "nodes")
    candidates = collisions.join(nodes.drop("digest"), "node")
    sets = tables.keep(_with_shingles(candidates, keyed_docs, similarity), "sets")

    components = _find_components(sets, similarity, tables)
    linked = sets.select("node", "place", "copies").join(components, "node")
    groups = aggregate_by(
        linked, ["component"], first="min(place)", members="sum(copies)"
    )
    grouped = nodes.join(lookup(components, groups, ["component"]), "node", "left")
    group_info = grouped.selectExpr(
        "digest",
        "coalesce(first, place) AS first",
        "coalesce(members, copies) AS members",
    )
    return spans.join(group_info, "digest").drop("digest")


def _build_nodes(spans: DataFrame, part: int) -> DataFrame:
    """Build one ``node`` per digest in a slice, with its first ``place``, number of ``copies`` and ``bands``."""
    span_slice = spans.filter(f"pmod(xxhash64(digest), {NODE_SLICES}) = {part}")
    nodes = aggregate_by(
        span_slice,
        ["digest"],
        place=f"min({SPAN_LOCATION})",
        copies="count(*)",
        bands="first(bands)",
    )
    return add_columns(
        nodes, node=f"monotonically_increasing_id() * {NODE_SLICES} + {part}"
    )


def _find_bucket_collisions(nodes: DataFrame, tables: IntermediateTables) -> DataFrame:
    """Return nodes that share a bucket, with those ``buckets`` and their combined size (``reach``)."""
    collisions = tables.sharing(
        nodes.selectExpr("node", "explode(bands) AS bucket"),
        ["bucket"],
        crowd="count(*)",
    )
    return aggregate_by(
        collisions, ["node"], buckets="collect_list(bucket)", reach="sum(crowd)"
    )


def _with_shingles(
    wanted: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add the ``shingles`` of the text at each node's ``place``, and the ``size`` of that set."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words = HashedWords(batch["text"])
            sets = ShingleSets(
                words, words.bounds[:-1], words.bounds[1:], similarity.shingle_words
            )
            shingles = to_list_array(sets.bounds, sets.values.view(np.int64))
            yield append_columns(
                batch.drop_columns("text"), size=sets.sizes, shingles=shingles
            )

    nodes_by_doc = aggregate_by(
        wanted, [f"place.{column}" for column in KEY], wanted="collect_list(struct(*))"
    )
    df = (
        docs.selectExpr(*KEY, "binary(text) AS bytes")
        .join(nodes_by_doc, KEY)
        .selectExpr("bytes", "inline(wanted)")
    )
    spans = df.selectExpr(
        "* EXCEPT (bytes)",
        "substring(bytes, place.start + 1, place.stop - place.start) AS text",
    )
    deduped = spans.dropDuplicates(["node"])
    return deduped.mapInArrow(
        compute_shingles,
        f"{wanted.schema.toDDL()}, size BIGINT, shingles ARRAY<BIGINT>",
    )


def _find_components(
    sets: DataFrame, similarity: SimilarityConfig, tables: IntermediateTables
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a verified link."""
    if sets.isEmpty():
        return sets.selectExpr("node", "node AS component")
    members = sets.selectExpr("node", "reach", "place", "explode(buckets) AS bucket")
    # The node with the largest combined bucket size is the most central, so as the hub it resolves the most members.
    hubs = aggregate_by(members, ["bucket"], hub="min_by(node, struct(-reach, place))")
    spokes = lookup(members.select("node", "bucket"), hubs, ["bucket"], "inner").filter(
        "node != hub"
    )
    spokes = tables.keep(spokes, "spokes")

    pairs = (
        spokes.select("node", "hub")
        .distinct()
        .join(sets.select("node", "size", "shingles"), "node")
    )
    pairs = pairs.join(
        sets.selectExpr(
            "node AS hub", "reach", "size AS hub_size", "shingles AS hub_shingles"
        ),
        "hub",
    )
    overlap_sql = "bigint(size(array_intersect(shingles, hub_shingles)))"
    links = pairs.filter(
        f"{100 + similarity.percent} * {overlap_sql} >= {similarity.percent} * (size + hub_size)"
    )
    links = tables.keep(links.select("node", "hub", "reach"), "links")

    clustered = replace_columns(
        spokes.join(_assign_hub_clusters(links), "node", "left"),
        clan="coalesce(clan, node)",
    )
    unresolved = tables.keep(
        _filter_cross_cluster_keys(clustered, "bucket").drop("bucket").distinct(),
        "unsettled",
    )
    edges = links.selectExpr("hub AS a", "node AS b")
    if not unresolved.isEmpty():
        candidates = tables.keep(
            unresolved.join(
                _filter_link_candidates(unresolved, sets, similarity), "node"
            ),
            "suspects",
        )
        edges = edges.union(_find_cross_cluster_edges(candidates, sets, similarity))
    with frugally(sets.sparkSession):
        return connected_components(edges)


def _assign_hub_clusters(links: DataFrame) -> DataFrame:
    """Assign each linked node a cluster id (``clan``): the most central hub within two hops."""
    best = aggregate_by(
        links, ["node"], best="max(struct(reach, hub))"
    ).withColumnRenamed("node", "hub")
    return aggregate_by(
        lookup(links, best, ["hub"]),
        ["node"],
        clan="max(coalesce(best, struct(reach, hub))).hub",
    )


def _filter_cross_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in more than one cluster."""
    cross_cluster_keys = aggregate_by(
        rows, [key], mixed="min(clan) < max(clan)"
    ).filter("mixed")
    return lookup(rows, cross_cluster_keys.drop("mixed"), [key], "inner")


def _filter_link_candidates(
    unresolved: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes, with their ``size``, that share enough shingles with other clusters for a possible link.

    This prunes the many documents that only share a passage, in time linear in their length.
    """
    nodes = aggregate_by(unresolved, ["node"], clan="min(clan)").join(sets, "node")
    shingles = nodes.selectExpr("node", "clan", "size", "explode(shingles) AS shingle")
    counts = aggregate_by(
        _filter_cross_cluster_keys(shingles, "shingle"),
        ["node"],
        size="min(size)",
        shared="count(*)",
    )
    return counts.filter(f"100 * shared >= {similarity.percent} * size").drop("shared")


def _find_cross_cluster_edges(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) between clusters, found by comparing candidates that share a hub.

    Candidates are hash-partitioned into blocks. The largest cluster gets dedicated blocks that need not be
    compared with each other, so a very large group with a few outliers takes linear time.
    """
    weight_sql = f"sum(greatest(size, {BLOCK_SHINGLES // 1000}))"
    block_layout = aggregate_by(
        aggregate_by(candidates, ["hub", "clan"], weight=weight_sql),
        ["hub"],
        largest="max_by(clan, struct(weight, clan))",
        mixed_blocks=f"ceil((sum(weight) - max(weight)) / {BLOCK_SHINGLES})",
        own_blocks=f"ceil(max(weight) / {BLOCK_SHINGLES})",
    )
    blocks = add_columns(
        lookup(candidates, block_layout.filter("mixed_blocks > 0"), ["hub"], "inner"),
        apart="clan = largest AND mixed_blocks + own_blocks > 2",
        block="if(apart, mixed_blocks + pmod(hash(node), own_blocks), pmod(hash(node), mixed_blocks))",
        partners="mixed_blocks + if(apart OR mixed_blocks + own_blocks = 2, 0, own_blocks)",
    )
    pairs = add_columns(
        blocks.join(sets.select("node", "shingles"), "node"),
        other="explode(sequence(0, partners - 1))",
    )
    tiles = pairs.selectExpr(
        "hub",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "clan",
        "shingles",
    )

    def link_clusters(tile: pa.Table) -> pa.Table:
        return _link_clusters_in_tile(
            tile["clan"].to_numpy(),
            tile["shingles"].combine_chunks(),
            similarity.percent,
        )

    return tiles.groupBy("hub", "low", "high").applyInArrow(
        link_clusters, "a BIGINT, b BIGINT"
    )


def _link_clusters_in_tile(
    clusters: np.ndarray, sets: pa.ListArray, percent: int
) -> pa.Table:
    """Compute exact Jaccard similarity across clusters and link each cluster to the lowest id in its component."""
    cluster_ids, labels = np.unique(clusters, return_inverse=True)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    row_idx = np.repeat(np.arange(len(sets)), sizes)
    _, first_idx, shingle_ids = np.unique(
        sets.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    is_shared = (
        np.bincount(
            shingle_ids, labels[row_idx] != labels[row_idx[first_idx]][shingle_ids]
        )
        > 0
    )
    row_idx = row_idx[is_shared[shingle_ids]]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    overlap = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, is_shared.sum(), PRODUCT_COLUMNS):
        in_chunk = (start <= col_idx) & (col_idx < start + PRODUCT_COLUMNS)
        incidence = np.zeros(
            (len(sets), col_idx[in_chunk].max() - start + 1), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)

    roots = np.arange(len(cluster_ids))
    for start in range(0, len(sets), 128):
        rows = slice(start, start + 128)
        a, b = np.nonzero(
            (100 + percent) * overlap[rows].astype(np.int64)
            >= percent * (sizes[rows, None] + sizes)
        )
        roots = label_components(
            roots[labels[start + a]], roots[labels[b]], len(cluster_ids)
        )[roots]
    is_merged = roots != np.arange(len(cluster_ids))
    return pa.table({"a": cluster_ids[roots[is_merged]], "b": cluster_ids[is_merged]})
