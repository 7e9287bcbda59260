"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.operators.relational import add_columns, window_clause
from kerbwatt.sources.folders import Folder


class _Version(NamedTuple):
    number: int
    is_snapshot: bool


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus versioned deltas.

    An upsert writes only its input rows. A version is committed by its marker file and is then immutable, so an
    interrupted write loses no data and readers always see a consistent state. After ``max_changes`` upserts, the
    next one also compacts the table into a snapshot to bound read cost. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        key: Sequence[str],
        max_changes: int = 10,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.key = list(key)
        self.max_changes = max_changes
        self._written: set[_Version] = set()
        self._schema = None

    def last_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self._versions()), default=-1)

    def read(self) -> DataFrame:
        """Return the latest row for each key, using null-safe key comparison."""
        if not (active_versions := self._current()):
            raise FileNotFoundError(f"no table is stored in {self.folder.path}")
        snapshot_df = self._read(active_versions[:1]).drop("snapshot")
        if len(active_versions) == 1:
            return snapshot_df
        changes_df = self._read(active_versions[1:])
        latest_df = add_columns(
            changes_df,
            _age=f"row_number() {window_clause(*self.key, order='version DESC')}",
        ).filter("_age = 1")
        changed_keys_df = changes_df.selectExpr(
            *(f"{column} AS _{column}" for column in self.key)
        )
        join_condition = F.expr(
            " AND ".join(f"{column} <=> _{column}" for column in self.key)
        )
        return snapshot_df.join(changed_keys_df, join_condition, "anti").unionByName(
            latest_df.drop("_age", "version")
        )

    def changes_since(self, number: int) -> DataFrame:
        """Return rows upserted after version ``number``, with a ``version`` column. A later delta must exist."""
        return self._read(
            [v for v in self._versions() if v.number > number and not v.is_snapshot]
        )

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with ``rows`` as version ``number`` (default: the next version)."""
        self._commit(rows, _Version(self._next(number), is_snapshot=True))

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, as version ``number`` (default: the next version)."""
        active_versions = self._current()
        number = self._next(number)
        self._commit(rows, _Version(number, is_snapshot=not active_versions))
        if len(active_versions) > self.max_changes:
            self._commit(self.read(), _Version(number, is_snapshot=True))
            self._remove_own_versions(before=active_versions[0])

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions so that callers can clean up after earlier runs."""
        return [
            self._data(version).path
            for version in self._versions()[: -len(self._current())]
        ]

    def _next(self, number: int | None) -> int:
        latest = self.last_version()
        if number is not None and number <= latest:
            raise ValueError(
                f"version {number} is not newer than the stored version {latest}"
            )
        return latest + 1 if number is None else number

    def _versions(self) -> list[_Version]:
        matches = (
            re.fullmatch(r"_(snapshot|changes)-(\d+)", name)
            for name in self.folder.names()
        )
        return sorted(
            _Version(int(match[2]), match[1] == "snapshot")
            for match in matches
            if match
        )

    def _current(self) -> list[_Version]:
        """Return the latest snapshot version and all subsequent delta versions."""
        versions = self._versions()
        snapshot_indices = [
            index for index, version in enumerate(versions) if version.is_snapshot
        ]
        return versions[snapshot_indices[-1] :] if snapshot_indices else []

    def _read(self, versions: Sequence[_Version]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.option("basePath", self.folder.path).parquet(
            *(self._data(version).path for version in versions)
        )

    def _commit(self, rows: DataFrame, version: _Version) -> None:
        rows.write.parquet(self._data(version).path, mode="overwrite")
        self._marker(version).touch()
        self._written.add(version)
        self._schema = rows.schema

    def _remove_own_versions(self, before: _Version) -> None:
        """Delete this writer's versions older than the previous snapshot. Readers may still be using the rest."""
        for version in [version for version in self._written if version < before]:
            self._marker(version).remove()
            self._data(version).remove()
            self._written.remove(version)

    def _data(self, version: _Version) -> Folder:
        return (
            self.folder
            / f"{'snapshot' if version.is_snapshot else 'version'}={version.number}"
        )

    def _marker(self, version: _Version) -> Folder:
        return (
            self.folder
            / f"_{'snapshot' if version.is_snapshot else 'changes'}-{version.number}"
        )
