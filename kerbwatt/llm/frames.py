"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.operators.relational import quoted, aggregate_by
from kerbwatt.sources.store import TableStore, materialize

# Non-null composite document key. Rows with the same ID and text have the same key.
KEY = ["doc", "content"]
KEY_DDL = "doc BIGINT, content BIGINT"
NULL_ID_SENTINEL = 2**63 - 1

# By default, each Arrow batch of texts sent to Python takes tens of megabytes of the executor's off-heap memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Delete shuffle files when their job ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Use a shuffled hash join to avoid sorting the large side when every build-side partition is this small at runtime.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def to_keyed_docs(docs: DataFrame) -> DataFrame:
    """Return ``KEY`` and ``text``, packing the remaining columns into an ``others`` struct to avoid name collisions."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    other_cols = F.struct(*map(column, docs.drop("text").columns))
    return docs.select(
        F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)),
        F.xxhash64(doc_id, text),
        text,
        other_cols,
    ).toDF(*KEY, "text", "others")


def restore_doc_columns(
    rows: DataFrame, docs: DataFrame, /, **results: str
) -> DataFrame:
    """Restore the columns of ``docs`` on rows derived from ``to_keyed_docs(docs)``, then append the result columns."""
    original_cols = [
        (F.col("text") if name.lower() == "text" else F.col("others")[name]).alias(name)
        for name in docs.drop(*results).columns
    ]
    return rows.select(
        *original_cols,
        *(F.expr(expression).alias(name) for name, expression in results.items()),
    )


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return F.col(quoted(name))


def nested_literal(value: object, ddl: str) -> Column:
    """Build a nested literal of the given type, passed to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def with_bucket_index(
    rows: DataFrame, name: str, value: Column, bounds: Column, num_bounds: int
) -> DataFrame:
    """Add the bucket index, the number of ascending ``bounds`` <= ``value``, using binary search. Null maps to 0."""
    rows = rows.withColumn(name, F.lit(0))
    for bit in reversed(range(num_bounds.bit_length())):
        candidate = F.col(name) + 2**bit
        rows = rows.withColumn(
            name,
            F.when(F.get(bounds, candidate - 1) <= value, candidate).otherwise(
                F.col(name)
            ),
        )
    return rows


def configure(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str]:
    """Apply session settings and return their previous values."""
    previous_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_conf


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce memory use, disk use and sorting. They do not affect results."""
    previous_conf = configure(
        spark, SMALL_BATCH_CONF | SHUFFLE_CLEANUP_CONF | HASH_JOIN_CONF
    )
    try:
        yield
    finally:
        configure(spark, previous_conf)


def materialize_result(rows: DataFrame, name: str) -> DataFrame:
    """Materialize rows that a result depends on to shared scratch storage, kept for the application's lifetime."""
    with frugally(rows.sparkSession):
        return materialize(rows, name)


class IntermediateTables:
    """Context manager that stores intermediate tables in shared scratch storage and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._store = TableStore(spark)
        self._count = 0

    def __enter__(self) -> IntermediateTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._store.folder.remove()

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Checkpoint the rows by writing and reading them back, so executor loss recomputes at most one step."""
        self._count += 1
        with frugally(rows.sparkSession):
            return self._store.replace(f"{self._count}-{name}", rows)

    def sharing(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        condition: str = "count(*) > 1",
        **aggs: str,
    ) -> DataFrame:
        """Return the rows whose group satisfies an aggregate condition, with any extra group aggregates added.

        Unlike a window function, this does not force a group into one partition: it is aggregated map-side,
        and adaptive query execution can split a skewed join.
        """
        groups = (
            aggregate_by(rows, keys, _passes=condition, **aggs)
            .filter("_passes")
            .drop("_passes")
        )
        return rows.join(self.keep(groups, "shared"), list(keys))
