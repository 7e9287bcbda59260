"""Tests for Hilbert curve adjacency, shard balance and shard pruning."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest

from kerbwatt.llm import queries
from kerbwatt.llm.sharding import shard_bounds, with_hilbert_index, write_shards
from tests.llm.corpus import assert_preserved_and_collect, edge_case_documents
from tests.support import create_df, sample_dir, collect_sorted


def slots_by_shard(rows):
    slots = defaultdict(list)
    for shard, slot in sorted(rows):
        slots[shard].append(slot)
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return slots


@pytest.mark.parametrize(("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells_df = create_df(
        spark,
        ", ".join(f"{axis} BIGINT" for axis in axes),
        product(range(2**bits), repeat=len(axes)),
    )
    path = collect_sorted(
        with_hilbert_index(
            cells_df.selectExpr("*", "array(*) AS cell"), list(axes), bits
        ),
        "curve",
        "cell",
    )
    assert [index for index, _ in path] == list(range(2 ** (bits * len(axes))))
    assert all(
        sum(abs(p - q) for p, q in zip(a, b)) == 1 for (_, a), (_, b) in pairwise(path)
    )


def test_shards_of_a_full_grid_are_squares(spark, tmp_path):
    rows = [
        (n, "t", f"s{x:02}", 2.0**y)
        for n, (x, y) in enumerate(product(range(16), repeat=2))
    ]
    docs = create_df(
        spark, "doc_id BIGINT, text STRING, source STRING, score DOUBLE", rows
    )
    bounds = shard_bounds(
        write_shards(docs, tmp_path / "out", ["source", "score"]), ["source", "score"]
    ).collect()
    shapes = [
        (
            row_count,
            int(upper.source[1:]) - int(lower.source[1:]),
            upper.score / lower.score,
        )
        for _, row_count, lower, upper in bounds
    ]
    assert shapes == [(16, 3, 8)] * 16


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_balanced_despite_key_skew(spark, tmp_path, balance):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n, "é" * rng.randint(0, 99), rng.choice(["hot"] * 9 + ["a", "z", None]))
        for n in range(1003)
    ]
    docs = create_df(session, "doc_id BIGINT, text STRING, source STRING", rows)
    actual = write_shards(docs, tmp_path / "out", ["source"], balance=balance).collect()
    assert sorted(tuple(row)[:3] for row in actual) == rows
    slots = slots_by_shard((row.shard, row.slot) for row in actual)
    assert sorted(slots) == list(range(16))
    if balance == "rows":
        assert set(map(len, slots.values())) == {62, 63}
    else:
        sizes = [
            sum(2 * len(row.text) + 1 for row in actual if row.shard == shard)
            for shard in slots
        ]
        assert all(abs(size - sum(sizes) / 16) <= 199 for size in sizes)


def test_shards_cover_entire_sample_corpus(spark):
    result_df = queries.hilbert_shards(spark, sample_dir("sf0.001"))
    docs = queries.read_table(spark, sample_dir("sf0.001"))
    expected = collect_sorted(docs, "doc_id", "octet_length(text) + 1", "crc32(text)")
    assert collect_sorted(result_df, "doc_id", "size", "text_crc32") == expected
    assert set(
        map(len, slots_by_shard(collect_sorted(result_df, "shard", "slot")).values())
    ) == {12, 13}


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    slots = slots_by_shard(
        assert_preserved_and_collect(
            write_shards(edge_case_documents(spark), tmp_path / "odd"), "shard", "slot"
        )
    )
    assert list(slots.values()) == [[0]] * 12 and max(slots) < 16
    assert (
        write_shards(edge_case_documents(spark, []), tmp_path / "none").collect() == []
    )
