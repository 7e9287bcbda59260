"""Skew-tolerant joins of a large DataFrame to a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.relational import add_columns
from kerbwatt.sources.folders import Folder

# A table is broadcast only if its input file count and total size are within these limits.
MAX_BROADCAST_FILES = 32
MAX_BROADCAST_BYTES = 4 * 2**20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join to a lookup table whose size scales with the data.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits a skewed
    partition across tasks, but only when the join has its own shuffle on both sides and nothing downstream
    relies on its partitioning. An adjacent aggregation or join on the same keys would silently prevent
    that, so a salt column gives this join a distinct partitioning.

    The salt is 0 for non-null keys, so the table is never replicated. Rows with a null join key never
    match, and are distributed across partitions by a hash of the ``spread_by`` columns, if given.
    """
    # A literal 0 would be optimised out of the join keys.
    zero_salt = f"pmod(hash({keys[-1]}), 1)"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = (
        f"if({has_null_key}, hash({spread_by}), {zero_salt})"
        if spread_by
        else zero_salt
    )
    return (
        add_columns(rows, _salt=salt)
        .join(add_columns(table, _salt=zero_salt), [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_join_if_small(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join a table that should be small at any scale, such as a table of years, without shuffling ``rows``.

    Falls back to ``lookup`` unless the table's input files are within the broadcast limits.
    """
    return (
        rows.join(F.broadcast(table), list(keys), how)
        if is_broadcastable(table)
        else lookup(rows, table, keys, how)
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table is file-backed and within the broadcast limits on file count and total size."""
    files = table.inputFiles()
    sizes = (Folder(table.sparkSession, unquote(file)).size() for file in files)
    return 0 < len(files) <= MAX_BROADCAST_FILES and sum(sizes) <= MAX_BROADCAST_BYTES
