"""DataFrame helpers shared by the other operators.

Columns are passed as SQL strings. Spark parses a whole expression in one call, whereas a ``Column`` object
requires several JVM calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_exprs(**columns: str) -> list[str]:
    """Build ``expression AS name`` entries for a select list."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def add_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns. An expression may reference columns defined earlier in the same call."""
    return rows.selectExpr("*", *alias_exprs(**columns))


def replace_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Replace or add columns, preserving column order. All expressions use the original values."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def aggregate_by(rows: DataFrame, by: Iterable[str], /, **agg_exprs: str) -> DataFrame:
    """Group by columns or ``"expression AS name"`` entries, and compute the aggregates."""
    return rows.groupBy(*map(F.expr, by)).agg(*map(F.expr, alias_exprs(**agg_exprs)))


def window_clause(*partition_by: str, order: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    return f"OVER (PARTITION BY {', '.join(partition_by)}{f' ORDER BY {order}' if order else ''})"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate to every row using a scalar subquery."""
    combined = rows.withColumn("_totals", totals.selectExpr("struct(*)").scalar())
    return combined.selectExpr("* EXCEPT (_totals)", "_totals.*")
