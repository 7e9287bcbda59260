"""Hilbert curve sharding, so that each file covers a narrow value range in several columns at once."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm.frames import (
    KEY,
    IntermediateTables,
    column,
    nested_literal,
    to_keyed_docs,
    restore_doc_columns,
    with_bucket_index,
)
from kerbwatt.operators.relational import (
    add_columns,
    window_clause,
    replace_columns,
    aggregate_by,
)

# Row weight expression for each shard balancing strategy.
WEIGHTS = {"rows": "1L", "bytes": "coalesce(octet_length(text), 0) + 1L"}


def write_shards(
    docs: DataFrame,
    output_dir: str | os.PathLike,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    num_shards: int = 16,
    balance: str = "rows",
    bits: int = 8,
) -> DataFrame:
    """Write the documents to a new directory in Hilbert order, then read them back and return them.

    Each string or numeric dimension is binned into ``2**bits`` equal-frequency buckets, with nulls in the first.
    The curve through that grid is split into ranges, giving each row a ``shard`` and a consecutive ``slot``
    within it. With ``balance="rows"``, shard row counts differ by at most one. With ``"bytes"``, each shard is
    within one document of the mean size, where a document's size is its text length in bytes plus 1.

    Rows in the same grid cell are ordered by id and text, so skewed values are split across shards like any
    other. Duplicate rows each get a slot. With fewer rows than shards, some shards are empty.
    """
    if balance not in WEIGHTS or num_shards < 1 or not 0 < bits * len(dimensions) <= 62:
        raise ValueError(
            "balance must be 'rows' or 'bytes', shards positive, and the curve of 1 to 62 bits"
        )
    path = os.fspath(output_dir)
    axes = [f"axis{i}" for i in range(len(dimensions))]
    with IntermediateTables(docs.sparkSession) as tables:
        df = to_keyed_docs(docs)
        for axis, name in zip(axes, dimensions):
            counts_df = (
                docs.groupBy(column(name).alias("value"))
                .agg(F.count("*").alias("weight"))
                .dropna()
            )
            buckets = _split_by_weight(
                _with_global_rank(counts_df, ["value"], tables), 2**bits, "value"
            )
            df = _assign_range(
                df, axis, F.col("others")[name], buckets, counts_df.dtypes[0][1]
            ).drop("origin")
        df = with_hilbert_index(df, axes, bits).selectExpr(
            "curve", *KEY, "text", "others"
        )
        df = _with_global_rank(
            add_columns(df, weight=WEIGHTS[balance]), ["curve", *KEY], tables
        )
        df = _assign_range(
            df.drop("before"),
            "shard",
            F.col("rank"),
            _split_by_weight(df, num_shards, "rank"),
            "bigint",
        )
        sharded_df = restore_doc_columns(
            df, docs, slot="rank - origin", shard="int(shard)"
        )
        sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
            path, partitionBy="shard"
        )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and per-dimension min (``low``) and max (``high``) for data skipping."""
    low, high = (
        F.struct(*(agg_fn(column(name)).alias(name) for name in dimensions))
        for agg_fn in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(
        F.count("*").alias("rows"), low.alias("low"), high.alias("high")
    )


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates with their Hilbert index, ``curve`` (Skilling, "Programming the Hilbert curve").

    Starting from the most significant bit, each level's axis reflection or swap is undone in the lower bits.
    Interleaving the resulting bits gives the Gray code of the index.
    """
    first_axis = axes[0]
    for level in reversed(range(1, bits)):
        low_mask = 2**level - 1
        for axis in axes:
            is_reflected = f"({axis} & {2**level}) != 0"
            diff_bits = f"({first_axis} ^ {axis}) & {low_mask}"
            updates = {axis: f"{axis} ^ if({is_reflected}, 0, {diff_bits})"}
            df = replace_columns(
                df,
                **updates
                | {
                    first_axis: f"{first_axis} ^ if({is_reflected}, {low_mask}, {diff_bits})"
                },
            )
    interleaved = [(axis, level) for level in range(bits) for axis in reversed(axes)]
    terms = (
        f"shiftleft(bigint(getbit({axis}, {level})), {shift})"
        for shift, (axis, level) in enumerate(interleaved)
    )
    df = add_columns(df, curve=" | ".join(terms))
    for exponent in range((len(interleaved) - 1).bit_length()):
        df = replace_columns(df, curve=f"curve ^ shiftright(curve, {2**exponent})")
    return df.drop(*axes)


def _with_global_rank(
    df: DataFrame, order_cols: Sequence[str], tables: IntermediateTables
) -> DataFrame:
    """Sort and materialize rows, adding a 0-based ``rank`` and the preceding (``before``) and ``total`` ``weight``.

    Only one summary row per range partition is collected. ``before`` is computed only if it is used downstream.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed_df = add_columns(
        sorted_df, part="spark_partition_id()", within="monotonically_increasing_id()"
    )
    indexed_df = tables.keep(indexed_df, "sorted")
    stats_df = aggregate_by(
        indexed_df, ["part"], rows="count(*)", weight="sum(weight)", first="min(within)"
    )
    stats = {partition: rest for partition, *rest in stats_df.collect()}
    counts, weights, first_ids = zip(
        *(
            stats.get(partition, (0, 0, 0))
            for partition in range(max(stats, default=0) + 1)
        )
    )

    def lookup_by_partition(values: Sequence[int]) -> Column:
        return nested_literal(list(values), "array<bigint>")[F.col("part")]

    running_weight = F.expr(
        f"sum(weight) {window_clause('part', order='within')} - weight"
    )
    return indexed_df.withColumns(
        {
            "rank": lookup_by_partition(accumulate(counts, initial=0))
            + F.col("within")
            - lookup_by_partition(first_ids),
            "before": lookup_by_partition(accumulate(weights, initial=0))
            + running_weight,
            "total": F.lit(sum(weights)),
        }
    )


def _split_by_weight(
    ranked_df: DataFrame, num_ranges: int, value_col: str
) -> list[tuple]:
    """Split ranked rows into equal-weight ranges and return the index and lower bound of each non-empty range."""
    range_expr = f"decimal(1) * before * {num_ranges} DIV greatest(total, 1) AS run"
    return sorted(
        map(
            tuple,
            aggregate_by(ranked_df, [range_expr], least=f"min({value_col})").collect(),
        )
    )


def _assign_range(
    df: DataFrame, output_col: str, value: Column, ranges: list[tuple], dtype: str
) -> DataFrame:
    """Add the index of the range containing ``value`` as ``output_col``, and its lower bound as ``origin``."""
    boundaries = nested_literal(
        [str(lower_bound) for _, lower_bound in ranges], "array<string>"
    ).cast(f"array<{dtype}>")
    df = with_bucket_index(df, output_col, value, boundaries, len(ranges))
    range_ids = nested_literal(
        [0, *(range_id for range_id, _ in ranges)], "array<bigint>"
    )
    return df.withColumns(
        {
            "origin": F.get(boundaries, F.col(output_col) - 1),
            output_col: range_ids[F.col(output_col)],
        }
    )
