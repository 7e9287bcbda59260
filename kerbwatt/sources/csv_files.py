"""CSV import and export for the manually edited lookup tables and the forecast output."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from kerbwatt.errors import DataError, root_cause
from kerbwatt.operators.relational import union_by_name
from kerbwatt.session import run_concurrently
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import LOOKUP_TABLES, Table
from kerbwatt.sources.store import TableStore

# RFC 4180 quoting in UTF-8, without whitespace trimming. A null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps column names to lookup CSV headers where the two differ.
HEADERS = {"calendar_year": "År", "county": "Län"}

OVERVIEW_COLUMNS = (
    "calendar_year",
    "population",
    "pop_density",
    "x_m",
    "y_m",
    "municipality_name",
    "county",
    "annual_text",
    "january_text",
    "july_text",
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV directory, preserving any sort order across part files."""
    df.write.options(**CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file or directory using the table's declared schema.

    The data is scanned eagerly so that a header mismatch or malformed record raises ``DataError`` here.
    """
    csv_schema = ", ".join(
        f"`{HEADERS.get(column, column)}` {dtype}"
        for column, dtype in table.types.items()
    )
    reader = spark.read.schema(csv_schema).options(
        **CSV_OPTIONS,
        multiLine=True,
        lineSep=_detect_line_separator(spark, path),
        # Spark reads "" as null by default, so set nullValue to a sentinel that won't appear in the data.
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )
    df = reader.csv(path).toDF(*table.columns)
    try:
        df.write.save(format="noop", mode="append")
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in error.java_exception.toString():
            raise
        raise DataError(
            f"{path} cannot be read as {table.name}: {root_cause(error)}"
        ) from error
    return df


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the header's line ending. Spark's auto-detection would rewrite carriage returns in quoted fields."""
    header = spark.read.text(path, lineSep="\n").first()
    if header is None:
        raise DataError(f"{path} has no header line")
    return "\r\n" if header.value.endswith("\r") else "\n"


def export_lookups(inputs: Inputs, csv_dir: str | os.PathLike) -> None:
    """Export the four lookup tables as ``<name>.csv`` for ``import_lookups``, never overwriting existing files."""

    def export_table(table: Table) -> None:
        write_csv(
            inputs[table.name].withColumnsRenamed(HEADERS),
            f"{csv_dir}/{table.name}.csv",
        )

    run_concurrently(inputs.spark, export_table, LOOKUP_TABLES)


def import_lookups(csv_dir: str | os.PathLike, store: TableStore) -> DataFrame:
    """Overwrite the four lookup tables from ``<name>.csv`` and return their union.

    All files are fully validated before any table is overwritten, so an invalid file leaves the store unchanged.
    """
    spark = store.spark

    def read_table(table: Table) -> DataFrame:
        return read_csv(spark, f"{csv_dir}/{table.name}.csv", table)

    csv_dfs = dict(
        zip(LOOKUP_TABLES, run_concurrently(spark, read_table, LOOKUP_TABLES))
    )

    def load_table(table: Table) -> DataFrame:
        stored_df = store.replace(table.name, csv_dfs[table])
        return stored_df.selectExpr(
            f"'{table.name}' AS table_name", f"{table.key[0]} AS lookup_key", "*"
        )

    return union_by_name(run_concurrently(spark, load_table, LOOKUP_TABLES)).selectExpr(
        "table_name", "lookup_key", *OVERVIEW_COLUMNS
    )
