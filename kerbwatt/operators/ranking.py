"""Exact row numbers within groups of any size.

A plain ``row_number`` sorts each group in one task. Here each group is split into ordered buckets,
and row numbers within a bucket are offset by the total size of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbwatt.operators.relational import add_columns, window_clause, aggregate_by
from kerbwatt.sources.store import materialize


def rank_at_random(
    df: DataFrame,
    group_by: Sequence[str],
    id_column: str,
    salt: str,
    rank_column: str,
    bucket_digits: int = 3,
) -> DataFrame:
    """Number each group's rows from 1, ordered by the MD5 hash of ``<salt>:<id>``.

    The order depends only on the ``salt`` expression and the ids, so it is deterministic across task retries
    and clusters. Each group has ``16**bucket_digits`` equally likely buckets. Grouping columns must
    not be null.
    """
    hashed = add_columns(
        df,
        _lot=f"md5(concat({salt}, ':', {id_column}))",
        _bucket=f"left(_lot, {bucket_digits})",
    )
    return _rank_by_bucket(hashed, group_by, ["_lot", id_column], rank_column).drop(
        "_lot", "_bucket"
    )


def rank_in_order(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], rank_column: str
) -> DataFrame:
    """Number each group's rows from 1, sorted by ``order_by``, which must end in a unique column.

    The buckets are Spark's range partitions, which stay balanced even with many tied values. Their
    boundaries are sampled, so the bucket assignments are materialized before being read twice. Grouping
    columns must not be null.
    """
    partitioned = add_columns(
        df.repartitionByRange(*group_by, *order_by), _bucket="spark_partition_id()"
    )
    return _rank_by_bucket(
        materialize(partitioned, "ranges"), group_by, order_by, rank_column
    ).drop("_bucket")


def _rank_by_bucket(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], rank_column: str
) -> DataFrame:
    bucket_keys = [*group_by, "_bucket"]
    offsets = aggregate_by(
        df,
        bucket_keys,
        _before=f"sum(count(*)) {window_clause(*group_by, order='_bucket')} - count(*)",
    )
    numbered = add_columns(
        df,
        _within=f"row_number() {window_clause(*bucket_keys, order=', '.join(order_by))}",
    )
    return numbered.join(offsets, bucket_keys).selectExpr(
        "* EXCEPT (_before, _within)", f"_before + _within AS {rank_column}"
    )
