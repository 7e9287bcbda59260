"""Order-independent, incrementally updatable fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph (a non-empty line) is hashed to a vector. A fingerprint is the lane-wise sum of those vectors modulo
2**32, so inserting or deleting a paragraph adds or subtracts its vector. Vector entries are only 16 bits wide, so
sums rarely overflow and the distance between fingerprints also estimates the overlap between two texts.
Accidental collisions are negligible, but the hash is not designed to resist deliberate ones.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm.arrays import matrix_to_list_array, slice_bounds, to_utf8_bytes

LANES = 128
# Number of paragraph vectors held in memory at a time.
SUM_BATCH_SIZE = 4096


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` to every row, including duplicates. Null or empty text yields all zeros."""
    return docs.drop("fingerprint").withColumn(
        "fingerprint", fingerprint(F.col("text"))
    )


def fingerprint(text: Column) -> Column:
    """Return the sum of a text's paragraph hash vectors as an array of ``LANES`` signed 32-bit integers."""

    # Avoid an iterator UDF here: Spark would start a separate Python worker for each use in a query.
    @F.arrow_udf("array<int>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        sums = [
            _sum_paragraph_hashes(text)
            for row_slice in slice_bounds(texts)
            for text in to_utf8_bytes(texts[row_slice])
        ]
        return matrix_to_list_array(np.array(sums, np.int32).reshape(-1, LANES))

    return fingerprint_udf(text.cast("string"))


def update_fingerprint(old: Column, deleted: Column, inserted: Column) -> Column:
    """Update a fingerprint by subtracting the paragraphs of ``deleted`` and adding those of ``inserted``."""
    deltas = F.zip_with(
        fingerprint(inserted), fingerprint(deleted), lambda x, y: x.cast("long") - y
    )
    return F.zip_with(
        old,
        deltas,
        lambda lane, delta: (F.pmod(lane + delta + 2**31, 2**32) - 2**31).cast("int"),
    )


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Estimate the fraction of paragraphs two fingerprints share, from 0 to 1. Equal fingerprints score 1."""

    def dot(u: Column, v: Column) -> Column:
        return F.aggregate(
            F.zip_with(u, v, lambda x, y: x.cast("double") * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return F.when(a == b, 1.0).otherwise(
        F.greatest(F.lit(0.0), 2 * dot(a, b) / (dot(a, a) + dot(b, b)))
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    return F.array_join(
        F.transform(lanes, lambda lane: F.substring(F.hex(lane + 2**33), 2, 8)), ""
    )


def _sum_paragraph_hashes(text: bytes) -> np.ndarray:
    paragraphs = list(filter(None, text.split(b"\n")))
    total = np.zeros(LANES, np.int32)
    for start in range(0, len(paragraphs), SUM_BATCH_SIZE):
        batch = paragraphs[start : start + SUM_BATCH_SIZE]
        vectors = b"".join(
            hashlib.shake_128(paragraph).digest(2 * LANES) for paragraph in batch
        )
        total += (
            np.frombuffer(vectors, "<i2").reshape(-1, LANES).sum(axis=0, dtype=np.int32)
        )
    return total
