"""Validation and ingestion of register extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from kerbwatt.errors import DataError
from kerbwatt.functions.text import clean_label
from kerbwatt.operators.relational import (
    alias_exprs,
    quoted,
    replace_columns,
    union_by_name,
    aggregate_by,
)
from kerbwatt.session import run_concurrently
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import REGISTER_TABLES, Table
from kerbwatt.sources.store import TableStore

# Partition the population register by year so that single-year reads benefit from partition pruning.
PARTITION_COLUMNS = {"persons": ["register_year"]}


def ingest_registers(extracts: Inputs, store: TableStore) -> DataFrame:
    """Deduplicate the five registers, normalize their labels, store them and return row counts per table.

    All five are validated before any is overwritten, so an invalid extract leaves the previous load intact. The
    stored registers can then be used in an input directory. Extra columns are passed through unchanged.
    """
    if store.folder.is_same(extracts.folder):
        raise ValueError(
            f"loading into {store.folder.path} would overwrite the load's own input"
        )
    table_stats = dict(
        zip(
            REGISTER_TABLES,
            run_concurrently(
                extracts.spark, lambda table: check(extracts, table), REGISTER_TABLES
            ),
        )
    )

    def load_table(table: Table) -> DataFrame:
        stats = table_stats[table]
        df = extracts.checked(table.name)
        df = df.distinct() if stats.has_repeats else df
        cleaned_df = replace_columns(
            df, **{label: clean_label(label) for label in table.labels}
        )
        stored_df = store.replace(
            table.name, cleaned_df, PARTITION_COLUMNS.get(table.name, ())
        )
        summary_exprs = alias_exprs(
            table_name=f"'{table.name}'",
            rows_read=f"{stats.rows_read}L",
            rows_written="count(*)",
            repeats_dropped=f"{stats.rows_read}L - count(*)",
            rows_relabelled=f"{stats.rows_relabelled}L",
        )
        return stored_df.selectExpr(*summary_exprs)

    return union_by_name(run_concurrently(extracts.spark, load_table, REGISTER_TABLES))


def check(extracts: Inputs, table: Table) -> Row:
    """Validate an extract and return its row counts.

    Raises ``DataError`` on a schema mismatch, a null key or conflicting rows for the same key.
    Rows are compared by a 64-bit hash, so only keys and hashes are shuffled.
    """
    df = extracts.checked(table.name)
    row_hash = f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in map(quoted, df.columns))})"
    is_relabelled = " OR ".join(
        ["false", *(f"{label} != {clean_label(label)}" for label in table.labels)]
    )
    key_stats_df = aggregate_by(
        df,
        table.key,
        copies="count(*)",
        conflicts=f"min({row_hash}) != max({row_hash})",
        relabelled=f"bool_or({is_relabelled})",
    )
    has_null_key = " OR ".join(f"{column} IS NULL" for column in table.key)
    stats = key_stats_df.selectExpr(
        *alias_exprs(
            rows_read="coalesce(sum(copies), 0)",
            rows_relabelled="count_if(relabelled)",
            has_repeats="bool_or(copies > 1)",
            null_keys=f"sum(if({has_null_key}, copies, 0))",
            conflicts="count_if(conflicts)",
            example=f"min(if(conflicts, {table.key[0]}, NULL))",
        )
    ).first()
    if stats.null_keys:
        raise DataError(f"{table.name}: {stats.null_keys} rows have a null key")
    if stats.conflicts:
        raise DataError(
            f"{table.name}: {stats.conflicts} keys have conflicting rows, such as {table.key[0]} {stats.example}"
        )
    return stats
