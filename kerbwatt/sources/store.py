"""Directory-backed storage for named Parquet tables."""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.sources.folders import Folder, new_scratch_path

log = logging.getLogger(__name__)


class TableStore:
    """A directory that stores each table as ``<name>.parquet``, matching the input layout."""

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike | None = None
    ) -> None:
        """Use ``folder`` as the root, defaulting to a scratch directory that is deleted on process exit."""
        self.spark = spark
        self.folder = Folder(spark, folder or new_scratch_path(spark, "tables"))

    def location(self, name: str) -> Folder:
        """Return the table's storage location."""
        return self.folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the stored table."""
        return self.spark.read.parquet(self.location(name).path)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. A failed write leaves the existing table intact."""
        table_dir = self.location(name)
        table_dir.replace_with(
            lambda path: rows.write.parquet(
                path, partitionBy=list(partition_by) or None
            )
        )
        return self.spark.read.schema(rows.schema).parquet(table_dir.path)

    def mark_finished(self, name: str, cache_key: object) -> None:
        """Write a completion marker for ``cache_key``, whose ``repr`` identifies what the table was built from.

        The marker is stored in the table's directory and its hash includes the table's size, so it is
        invalidated when the table is replaced or a file is deleted.
        """
        self._marker(name, cache_key).touch()

    def is_finished(self, name: str, cache_key: object) -> bool:
        """Return whether the table has a valid completion marker for ``cache_key``."""
        return self.location(name).exists() and self._marker(name, cache_key).exists()

    def resume(
        self, name: str, cache_key: object, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the stored table if it is up to date for ``cache_key``; otherwise rebuild and overwrite it."""
        if self.is_finished(name, cache_key):
            log.info("%s is up to date", name)
            return self.read(name)
        stored_df = self.replace(name, build())
        self.mark_finished(name, cache_key)
        log.info("%s is stored", name)
        return stored_df

    def _marker(self, name: str, cache_key: object) -> Folder:
        table_dir = self.location(name)
        return (
            table_dir
            / f"_FINISHED-{hashlib.sha256(repr((cache_key, table_dir.size())).encode()).hexdigest()[:16]}"
        )


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, to truncate lineage and survive executor loss.

    Unlike an RDD checkpoint, Parquet allows downstream column pruning and row group skipping, and gives
    Spark accurate size statistics when planning broadcast joins.
    """
    return TableStore(rows.sparkSession).replace(name, rows)


def cluster_by_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort ``rows`` by ``keys`` so that output files cover consecutive key ranges.

    Use a unique column as the last key so that a skewed value can be split across several files.
    """
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
