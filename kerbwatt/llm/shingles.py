"""Word hashing, word shingle sets, and two MinHash sketching algorithms."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kerbwatt.llm.arrays import (
    GOLDEN_GAMMA,
    JoinedTexts,
    chain,
    sliding_uint64_view,
    matrix_to_list_array,
    mix64,
    run_offsets,
    ragged_indices,
    run_starts,
    generate_seeds,
)

EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive
    words per shingle) is at least ``percent``. A pair exactly at the threshold shares no band with probability
    ``miss_rate``; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 75
    band_rows: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent < 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"no bands can be tuned for {self}")

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    @property
    def sketch_size(self) -> int:
        """The total number of hash values across all bands."""
        return self.bands * self.band_rows


class HashedWords:
    """Word hashes for a batch of texts, split on ASCII whitespace and with A-Z lowercased.

    The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts = JoinedTexts(texts)
        self.starts, self.stops, self.bounds = self.texts.words()
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks, each mixed with the remaining byte count."""
        chunks = sliding_uint64_view(self.texts.data.lower())
        lengths = self.stops - self.starts

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                (chunks[positions] << (64 - 8 * np.minimum(remaining, 8)))
                ^ (remaining * GOLDEN_GAMMA)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = ragged_indices((lengths[long_words] - 1) >> 3)
        word_idx = long_words[word_idx]
        offsets = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes


class ShingleSets:
    """Distinct 64-bit shingle hashes for each word range. A range shorter than ``width`` yields one shingle.

    Set ``i`` is the sorted slice ``values[bounds[i]:bounds[i + 1]]``. Ranges must be non-empty.
    """

    def __init__(
        self, words: HashedWords, first: np.ndarray, stop: np.ndarray, width: int
    ) -> None:
        counts = np.maximum(stop - first - width + 1, 1)
        set_idx, shingle_idx = ragged_indices(counts)
        padded = np.append(words.hashes, np.zeros(width, np.uint64))
        all_shingles = reduce(
            chain, (padded[offset : offset - width] for offset in range(width))
        )
        values = all_shingles[first[set_idx] + shingle_idx]
        short_ranges = np.flatnonzero(stop - first < width)
        positions = (first[short_ranges] + offset for offset in range(width))
        values[run_offsets(counts)[short_ranges]] = reduce(
            chain, (padded[pos] * (pos < stop[short_ranges]) for pos in positions)
        )
        for start, end in pairwise(run_offsets(counts).tolist()):
            values[start:end].sort()
        distinct_idx = run_starts(set_idx, values)
        self.owner = set_idx[distinct_idx]
        self.values = values[distinct_idx]
        self.sizes = np.bincount(self.owner, minlength=len(first))
        self.bounds = run_offsets(self.sizes)

    def summary(
        self, sketches: np.ndarray, config: SimilarityConfig
    ) -> dict[str, pa.Array]:
        """Return each set's ``size``, 128-bit ``digest``, and the LSH band keys of its sketch (``bands``)."""
        band_keys = generate_seeds(config.bands) + np.zeros(
            (len(sketches), 1), np.uint64
        )
        for row in range(config.band_rows):
            band_keys = chain(band_keys, sketches[:, row :: config.band_rows])
        digests = [
            hashlib.blake2b(self.values[a:b], digest_size=16).digest()
            for a, b in pairwise(self.bounds)
        ]
        bands = matrix_to_list_array(band_keys.view(np.int64))
        return {
            "size": pa.array(self.sizes),
            "digest": pa.array(digests, pa.binary()),
            "bands": bands,
        }


def minhash_sketches(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute each set's MinHash signature using ``size`` permutations of 32-bit hashes."""
    hashes = mix64(sets.values).astype(np.uint32)
    multipliers = generate_seeds(size).astype(np.uint32) | 1
    return np.stack(
        [
            np.minimum.reduceat(hashes * multiplier, sets.bounds[:-1])
            for multiplier in multipliers
        ],
        axis=1,
    )


def fast_similarity_sketches(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute sketches following Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).

    Each pass hashes every element to one of ``size`` bins with a random value, and a bin keeps the minimum
    value from the earliest pass that hit it. The first ``size`` passes choose bins at random; each later pass
    assigns all elements to one bin, so no bin stays empty. A set is skipped once its bins are full, which
    takes one pass for a large set. Two sets agree in a bin with probability equal to their Jaccard
    similarity, and the fraction of matching bins satisfies Chernoff bounds.
    """
    sketches = np.full((len(sets.sizes), size), EMPTY_BIN)
    has_empty_bins = np.ones(len(sketches), bool)
    set_idx, values = sets.owner, sets.values
    for pass_idx, seed in enumerate(generate_seeds(2 * size)):
        hashes = mix64(values + seed)
        bins = (
            ((hashes & 0xFFFFFFFF) * size >> 32).view(np.int64)
            if pass_idx < size
            else pass_idx - size
        )
        np.minimum.at(
            sketches.reshape(-1),
            set_idx * size + bins,
            (hashes >> 16) | (pass_idx << 48),
        )
        has_empty_bins[has_empty_bins] = (
            sketches[has_empty_bins].max(axis=1) == EMPTY_BIN
        )
        if not has_empty_bins.any():
            break
        is_active = has_empty_bins[set_idx]
        set_idx = set_idx[is_active]
        values = values[is_active]
    return sketches
