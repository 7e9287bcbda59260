"""Input table loading and schema validation."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from kerbwatt.errors import DataError, root_cause
from kerbwatt.operators.relational import quoted
from kerbwatt.sources.schemas import TABLES
from kerbwatt.sources.store import TableStore

# Per-type sentinels that Spark substitutes when a file is missing a column. They may also occur in real data.
NULL_SENTINELS = {
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.7E308D",
    "string": "' (absent)'",
    "date": "DATE '1583-01-01'",
    "timestamp": "TIMESTAMP_LTZ '1583-01-01 00:00:00Z'",
}


class Inputs:
    """A reader for ``<table>.parquet`` files or directories, accessed by name: ``inputs["vehicles"]``.

    For each table, ``column_names`` optionally maps source column names to the declared ones. Column name
    matching is case-insensitive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        column_names: Mapping[str, Mapping[str, str]] | None = None,
    ) -> None:
        self.spark = spark
        self._store = TableStore(spark, folder)
        self.folder = self._store.folder
        self._column_names = column_names or {}
        if unknown_tables := set(self._column_names) - set(TABLES):
            raise ValueError(
                f"there is no table named {', '.join(sorted(unknown_tables))}"
            )
        self._tables: dict[str, DataFrame] = {}
        self._checked: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema. The file listing is cached, so a run sees a consistent snapshot."""
        if name not in self._tables:
            table = TABLES[name]
            to_source = {
                target.lower(): source
                for source, target in self._column_names.get(name, {}).items()
            }
            ddl = ", ".join(
                f"{quoted(to_source.get(column, column))} {dtype}"
                for column, dtype in table.types.items()
            )
            df = self.spark.read.schema(ddl).parquet(self._store.location(name).path)
            self._tables.setdefault(name, df.toDF(*table.columns) if to_source else df)
        return self._tables[name]

    def checked(self, name: str) -> DataFrame:
        """Validate a table's schema and return the table with declared columns first, then any extra columns.

        Raises ``DataError`` if a declared column has the wrong type or is missing from any file (Spark would
        silently read a missing column as nulls).
        """
        if name not in self._checked:
            df = self._checked.setdefault(name, self._check(name))
            self._tables.setdefault(name, df.selectExpr(*TABLES[name].columns))
        return self._checked[name]

    def further_columns(self, name: str) -> list[str]:
        """Return the columns of ``checked(name)`` that are not in the declared schema."""
        return self.checked(name).columns[len(TABLES[name].columns) :]

    def signatures(self, names: Iterable[str]) -> dict[str, int]:
        """Return a fingerprint per table that changes whenever one of its files is added, removed or rewritten."""
        paths = {name: self._store.location(name).path for name in names}
        files_df = self.spark.read.load(
            list(paths.values()), format="binaryFile", recursiveFileLookup=True
        )
        hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
        fingerprint_exprs = (
            f"{hash_expr} FILTER (WHERE contains(path, '/{name}.parquet')) AS {name}"
            for name in paths
        )
        return files_df.selectExpr(*fingerprint_exprs).first().asDict()

    def _check(self, name: str) -> DataFrame:
        df = self._merged(name)
        to_target = {
            source.lower(): target
            for source, target in self._column_names.get(name, {}).items()
        }
        renamed_columns = [
            to_target.get(source.lower(), source) for source in df.columns
        ]
        fields = dict(zip(map(str.lower, renamed_columns), df.schema))
        if len(fields) < len(renamed_columns):
            raise DataError(
                f"{name}: several columns have one name among {', '.join(renamed_columns)}"
            )
        expected_types = {
            column: dtype.lower().removesuffix("_ltz")
            for column, dtype in TABLES[name].types.items()
        }
        actual_types = {
            column: field.dataType.simpleString() for column, field in fields.items()
        }
        errors = [
            (
                f"{column} is {actual_types[column]}, not {dtype}"
                if column in actual_types
                else f"{column} is missing"
            )
            for column, dtype in expected_types.items()
            if actual_types.get(column) != dtype
        ]
        if errors:
            raise DataError(f"{name}: {'; '.join(errors)}")
        if len(df.inputFiles()) > 1:
            self._require_in_every_file(
                name, {column: fields[column] for column in expected_types}
            )
        column_order = [
            *expected_types,
            *(
                column
                for column in renamed_columns
                if column.lower() not in expected_types
            ),
        ]
        return df.selectExpr(
            *(
                f"{quoted(fields[column.lower()].name)} AS {quoted(column)}"
                for column in column_order
            )
        )

    def _merged(self, name: str) -> DataFrame:
        """Read a table with schema merging, which reads the Parquet footers on the executors."""
        try:
            return self.spark.read.parquet(
                self._store.location(name).path, mergeSchema=True
            )
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in error.java_exception.toString():
                raise
            raise DataError(
                f"{name}: its files hold a column under different types: {root_cause(error)}"
            ) from error

    def _require_in_every_file(
        self, name: str, fields: Mapping[str, StructField]
    ) -> None:
        """Raise ``DataError`` if any file is missing one of ``fields``.

        Executors find candidate files by scanning for sentinels, using Parquet statistics to skip most of the data.
        """
        sentinels = {
            field: NULL_SENTINELS[field.dataType.simpleString()]
            for field in fields.values()
        }
        schema = StructType(
            [
                StructField(
                    field.name, field.dataType, metadata={"EXISTS_DEFAULT": value}
                )
                for field, value in sentinels.items()
            ]
        )
        df = self.spark.read.schema(schema).parquet(self._store.location(name).path)
        candidates_df = df.filter(
            " OR ".join(
                f"{quoted(field.name)} = {value}" for field, value in sentinels.items()
            )
        )
        for (file_path,) in (
            candidates_df.select("_metadata.file_path").distinct().toLocalIterator()
        ):
            reader = self.spark.read.option("basePath", self._store.location(name).path)
            file_columns = {
                column.lower() for column in reader.parquet(unquote(file_path)).columns
            }
            if missing := [
                column
                for column, field in fields.items()
                if field.name.lower() not in file_columns
            ]:
                raise DataError(
                    f"{name}: {', '.join(missing)} is missing in {file_path}"
                )
