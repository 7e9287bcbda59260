import hashlib
import itertools
import random

import pytest

from kerbwatt.operators.ranking import rank_at_random, rank_in_order
from tests.support import create_df, collect_sorted

SCHEMA = "id BIGINT, team STRING, value BIGINT"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with one dominant group, one single-row group and mostly tied values."""
    rng = random.Random(3)
    ids = rng.sample(range(-(2**40), 2**40), 9000)
    return [
        (n, rng.choice("aaaaaaabc"), rng.choice([7] * 8 + [-1, 2**62])) for n in ids
    ] + [(2**63 - 1, "d", 0)]


def brute_force_ranks(rows, sort_key):
    sorted_rows = sorted(rows, key=lambda row: (row[1], sort_key(row)))
    groups = itertools.groupby(sorted_rows, key=lambda row: row[1])
    return sorted(
        (row[0], rank) for _, group in groups for rank, row in enumerate(group, 1)
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_ordered_ranks_match_global_sort(spark, rows, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    ranked_df = rank_in_order(
        create_df(session, SCHEMA, rows), ["team"], ["value", "id"], "rank"
    )
    assert collect_sorted(ranked_df, "id", "rank") == brute_force_ranks(
        rows, lambda row: (row[2], row[0])
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_random_ranks_follow_hash_order_regardless_of_partitioning(
    spark, rows, partitions
):
    ranked_df = rank_at_random(
        create_df(spark, SCHEMA, rows).repartition(partitions),
        ["team"],
        "id",
        "'9:x'",
        "rank",
    )
    expected = brute_force_ranks(
        rows, lambda row: hashlib.md5(f"9:x:{row[0]}".encode()).hexdigest()
    )
    assert collect_sorted(ranked_df, "id", "rank") == expected
