"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram vector *binds* its letter vectors by rotating each
by its position and multiplying them element-wise. A profile *bundles* trigram vectors by summing them. A document
is assigned the language whose profile has the highest cosine similarity to its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.errors import DataError
from kerbwatt.llm.arrays import (
    GOLDEN_GAMMA,
    iter_batch_slices,
    mix64,
    run_starts,
    generate_seeds,
    slice_bounds,
)
from kerbwatt.operators.relational import aggregate_by

UNDETERMINED = "und"
# Every task receives all profiles, so cap the label count. More than this suggests the wrong column was used.
MAX_LANGUAGES = 2000
# Bits per code point when packing a trigram into a single integer.
CODE_POINT_BITS = 21
# Number of trigram vectors held in memory at a time.
VECTOR_BATCH_SIZE = 256


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """The learned ``languages`` in alphabetical order, each with an L2-normalised row in ``vectors``."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    @property
    def noise(self) -> float:
        """The standard deviation of the cosine similarity between two profiles that share no trigrams."""
        return 1 / math.sqrt(self.vectors.shape[1])


def learn_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Learn one profile per ``lang`` by bundling its trigrams. Rows with a null label or no letters are ignored."""
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def count_partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            labels = batch["lang"].dictionary_encode()
            label_ids, trigrams, counts = _count_trigrams(
                batch["text"], labels.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": labels.dictionary.take(label_ids),
                    "trigram": trigrams,
                    "n": counts,
                }
            )

    def bundle(counts: pa.Table) -> pa.Table:
        trigram_counts = (
            np.zeros(len(counts), np.int64),
            counts["trigram"].to_numpy(),
            counts["n"].to_numpy(),
        )
        (vector,) = _accumulate_profiles(*trigram_counts, np.zeros((1, dimensions)))
        return pa.table(
            {"lang": counts["lang"][:1], "vector": [vector.astype(np.int64)]}
        )

    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise DataError(f"lang has more than {MAX_LANGUAGES} values")
    counts = labelled.mapInArrow(
        count_partition_trigrams, "lang STRING, trigram BIGINT, n BIGINT"
    )
    counts = aggregate_by(counts, ["lang", "trigram"], n="sum(n)")
    # Two-stage aggregation: bundle each language's trigrams per hash bucket, then sum the partial profiles.
    buckets = counts.withColumn("share", F.pmod(F.hash("trigram"), 16)).groupBy(
        "lang", "share"
    )
    partials = buckets.applyInArrow(
        bundle, "lang STRING, vector ARRAY<BIGINT>"
    ).selectExpr("lang", "posexplode(vector)")
    sums = aggregate_by(partials, ["lang", "pos"], value="sum(col)").toArrow()
    sums = sums.sort_by([("lang", "ascending"), ("pos", "ascending")])
    vectors = sums["value"].to_numpy().astype(np.float64).reshape(-1, dimensions)
    return LanguageProfiles(
        tuple(sums["lang"].unique().to_pylist()),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity as ``score``, clipped at 0. Both depend only on the text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if no language was learned.
    Ties go to the first language in alphabetical order.
    """
    pred = _predict_language(profiles)
    return docs.drop("lang_pred", "score").withColumns(
        {"lang_pred": pred["lang_pred"], "score": pred["score"]}
    )


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Keep documents whose identified language scores at least ``min_score`` (default: ``3 * profiles.noise``)."""
    pred = _predict_language(profiles)
    threshold = 3 * profiles.noise if min_score is None else min_score
    return docs.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= threshold)
    )


def _predict_language(profiles: LanguageProfiles) -> Column:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    prototypes = profiles.vectors

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[row_slice] for batch in batches for row_slice in slice_bounds(batch)
        ):
            counts = _count_trigrams(texts, np.arange(len(texts)))
            vectors = _accumulate_profiles(
                *counts, np.zeros((len(texts), prototypes.shape[1]), np.float32)
            ).astype(np.float64)
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            # The last column represents "und" and scores highest only for texts without trigrams.
            cosines = np.hstack(
                [
                    vectors @ prototypes.T / np.maximum(norms, 1),
                    np.where(norms > 0, -2, 1e-12),
                ]
            )
            cosines[:, :-1] = cosines[:, :-1].round(9)
            scores = pa.array(cosines.max(axis=1).round(9).clip(0, 1))
            yield pa.StructArray.from_arrays(
                [labels.take(cosines.argmax(axis=1)), scores], ["lang_pred", "score"]
            )

    return predict_udf(F.col("text").cast("string"))


def _count_trigrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group IDs, trigrams and counts with equal trigrams adjacent. Folds case; non-letters act as separators."""
    casefolded = [(text or "").casefold() for text in texts.to_pylist()]
    code_points = np.frombuffer(
        " ".join(["", *casefolded, ""]).encode("utf-32-le"), "<i4"
    )
    alphabet = np.arange(code_points.max() + 1, dtype="<i4")
    letters = (
        (alphabet * np.char.isalpha(alphabet.view("<U1")))
        .astype(np.int64)
        .take(code_points)
    )
    # Count only trigrams centred on a letter, so none spans two words.
    is_letter = letters[1:-1] > 0
    trigrams = pa.array(
        (
            letters[:-2] << 2 * CODE_POINT_BITS
            | letters[1:-1] << CODE_POINT_BITS
            | letters[2:]
        )[is_letter]
    )
    trigrams = trigrams.dictionary_encode()
    trigram_group_ids = np.repeat(group_ids, [len(text) + 1 for text in casefolded])[
        :-1
    ][is_letter]
    pairs = np.sort(
        trigrams.indices.to_numpy().astype(np.int64) << 32 | trigram_group_ids
    )
    starts = run_starts(pairs)
    distinct = pairs[starts]
    return (
        distinct & 0xFFFFFFFF,
        trigrams.dictionary.to_numpy()[distinct >> 32],
        np.diff(starts, append=len(pairs)),
    )


def _accumulate_profiles(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    profiles: np.ndarray,
) -> np.ndarray:
    """Add weighted trigram vectors to each group's profile in place.

    Weights scale with the square root of the count so that a few frequent words do not dominate. They are
    rounded to integers, which makes the sums independent of summation order.
    """
    trigram_starts = run_starts(trigrams)
    offsets = np.append(trigram_starts, len(trigrams))
    idx_in_batch = np.repeat(
        np.arange(len(trigram_starts)) % VECTOR_BATCH_SIZE, np.diff(offsets)
    )
    weights = np.rint(4 * np.sqrt(counts))
    for start in range(0, len(trigram_starts), VECTOR_BATCH_SIZE):
        vectors = trigram_vectors(
            trigrams[trigram_starts[start : start + VECTOR_BATCH_SIZE]],
            profiles.shape[1],
        )
        row_slice = slice(offsets[start], offsets[start + len(vectors)])
        group_mask = np.bincount(group_ids[row_slice], minlength=len(profiles)) > 0
        weight_matrix = np.zeros((group_mask.sum(), len(vectors)), profiles.dtype)
        weight_matrix[
            (np.cumsum(group_mask) - 1)[group_ids[row_slice]], idx_in_batch[row_slice]
        ] = weights[row_slice]
        profiles[group_mask] += weight_matrix @ vectors.astype(profiles.dtype)
    return profiles


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute each trigram's vector. Letter vectors are hashed from code points and stay bit-packed until bound."""
    packed_bits = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for pos in range(3):
        code_points = (
            trigrams >> pos * CODE_POINT_BITS & 2**CODE_POINT_BITS - 1
        ).astype(np.uint64)
        letter_bits = (
            mix64(
                code_points[:, None] * GOLDEN_GAMMA + generate_seeds(dimensions // 64)
            )
            .astype("<u8")
            .view(np.uint8)
        )
        packed_bits ^= np.roll(letter_bits, pos, axis=1)
    return 1 - 2 * np.unpackbits(packed_bits, axis=1).view(np.int8)
