"""Parquet file source and upsert sink for streaming queries."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.sources.folders import Folder, new_scratch_path
from kerbwatt.sources.keyed_table import KeyedTable
from kerbwatt.sources.schemas import Table

# There is no watermark, so state is never evicted. RocksDB keeps it on disk and checkpoints only the changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Deliveries:
    """A streaming source over a landing directory of Parquet files for one table.

    The number of state partitions is fixed when a stream first starts. It defaults to the session's shuffle
    partition count, but small state partitions are never coalesced, so about one per core is usually better.
    """

    spark: SparkSession
    folder: str | os.PathLike
    files_per_batch: int = 1000
    state_partitions: int | None = None

    def stream(self, table: Table) -> DataFrame:
        """Read the directory as a streaming DataFrame with the table's schema."""
        reader = (
            self._own_session()
            .readStream.schema(table.ddl)
            .option("maxFilesPerTrigger", self.files_per_batch)
        )
        # By default, Spark ignores late files that are more than a week older than the newest file.
        df = reader.option("maxFileAge", "36500d").parquet(os.fspath(self.folder))
        # Fail on null keys: a file from another table would be read as nulls and permanently corrupt the aggregates.
        has_key = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
        return df.filter(
            f"if({has_key}, true, raise_error('a delivered row lacks the key of {table.name}'))"
        )

    def _own_session(self) -> SparkSession:
        """Create a session with the caller's config plus state store settings, leaving the caller's unchanged."""
        session = self.spark.newSession()
        conf = {**self.spark.conf.getAll, **STATE_STORE_CONF}
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        for name, value in conf.items() - session.conf.getAll.items():
            session.conf.set(name, value)
        return session


def store_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Idempotently upsert a micro-batch, using ``batch_id`` as the table version."""
    if batch_id > table.last_version():
        table.upsert(batch, batch_id)
    else:
        # A replayed batch must still be computed, or Spark would not commit its state.
        batch.write.save(format="noop", mode="append")


def run_incremental_upsert(
    spark: SparkSession,
    name: str,
    updates: DataFrame,
    key: Sequence[str],
    output_dir: str | os.PathLike | None = None,
) -> DataFrame:
    """Run a streaming aggregation over all data received since the last run and return the stored table.

    Each micro-batch upserts the new aggregates for the affected keys. The table and the streaming checkpoint
    are both stored under ``<output_dir>/<name>`` and must be kept or moved together.
    """
    query_dir = Folder(spark, output_dir or new_scratch_path(spark, "stream")) / name
    table = KeyedTable(spark, (query_dir / "table").path, key)
    checkpoint_dir = query_dir / "checkpoint"
    if table.last_version() >= 0 and not checkpoint_dir.exists():
        raise FileNotFoundError(
            f"{checkpoint_dir.path} is gone, so the table cannot be continued"
        )
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: store_batch(table, batch, batch_id))
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return (
        table.read()
        if table.last_version() >= 0
        else spark.createDataFrame([], updates.schema)
    )
