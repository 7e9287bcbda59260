"""Exact byte-level BPE encoding over overlapping chunks, and decoding, using ranks from a ``.tiktoken`` file."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm.arrays import to_list_array, run_offsets, slice_bounds, to_utf8_bytes
from kerbwatt.llm.frames import to_keyed_docs, restore_doc_columns, materialize_result
from kerbwatt.llm.pretokens import find_pretoken_boundaries, is_continuation
from kerbwatt.llm.vocabularies import PieceCache, cache_per_worker, read_vocabulary
from kerbwatt.operators.relational import add_columns, union_by_name, aggregate_by

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Number of trailing pre-tokens a chunk boundary can invalidate, e.g. by splitting "'ll" into "'" and "l".
UNSTABLE_TAIL_PIECES = 2


def encode(
    docs: DataFrame,
    ranks_path: str | os.PathLike | None = None,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Add the ``token_ids`` of each text, without special tokens. Null or empty text yields an empty array.

    Texts are split into overlapping chunks, which are distributed across the cluster and pre-tokenised
    independently. The pre-tokens are stitched where two chunks agree on a boundary, then encoded. Single-chunk
    texts need no stitching and are not shuffled. The IDs do not depend on the chunk or overlap size, and
    every row is encoded, including duplicates.
    """
    if not 0 <= overlap_chars < chunk_chars:
        raise ValueError("the overlap must be shorter than a chunk")
    get_cache = cache_per_worker(
        docs.sparkSession, _piece_cache, read_vocabulary(ranks_path, RANKS_FILE)
    )

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, chunks in batches:
            for row_slice in slice_bounds(texts):
                parts = to_utf8_bytes(texts[row_slice])
                bounds = _pretoken_boundaries(
                    parts, chunks[row_slice].to_pylist(), chunk_chars
                )
                ids, offsets = get_cache().encode(
                    b"".join(parts), bounds[:-1], bounds[1:]
                )
                yield to_list_array(
                    offsets[
                        np.searchsorted(
                            bounds, run_offsets([len(part) for part in parts])
                        )
                    ],
                    ids,
                )

    keyed_docs = to_keyed_docs(docs)
    is_long = f"octet_length(text) > {chunk_chars + overlap_chars}"
    long_docs = add_columns(keyed_docs.where(is_long), digest="unhex(sha2(text, 256))")
    scanned = materialize_result(
        _scan_chunks(long_docs, chunk_chars, overlap_chars), "chunks"
    )
    all_docs = union_by_name(
        [
            long_docs.join(scanned, "digest"),
            keyed_docs.where(f"({is_long}) IS NOT TRUE"),
        ]
    )
    return restore_doc_columns(
        all_docs.withColumn("ids", encode_udf("text", "chunks")), docs, token_ids="ids"
    )


def decode(
    token_ids: Column | str, ranks_path: str | os.PathLike | None = None
) -> Column:
    """Decode an array of token IDs to bytes, which may not be valid UTF-8. Null input returns null."""
    ranks = _ranks(read_vocabulary(ranks_path, RANKS_FILE))
    # Latin-1 maps each byte to one character, so the first code point above that range is a safe delimiter.
    decoder = {rank: token.decode("latin-1") for token, rank in ranks.items()}
    tokens = F.split(
        F.lit("Ā".join(decoder.get(rank, "") for rank in range(max(decoder) + 1))), "Ā"
    )
    pieces = F.transform(
        token_ids,
        lambda rank: F.coalesce(F.get(tokens, rank), F.raise_error("unknown token id")),
    )
    return F.encode(F.array_join(pieces, ""), "ISO-8859-1")


def _scan_chunks(docs: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Pre-tokenise each chunk independently and collect the pre-token lengths as ``chunks``, one row per ``digest``."""

    @F.arrow_udf("binary")
    def scan_lengths_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in batches:
            for row_slice in slice_bounds(chunks):
                yield pa.array(
                    scan_lengths(to_utf8_bytes(chunks[row_slice])), pa.binary()
                )

    parts = docs.selectExpr(
        "digest", f"regexp_extract_all(text, '(?s).{{1,{chunk_chars}}}+', 0) AS parts"
    )
    overlapping = f"transform(parts, (part, i) -> concat_ws('', part, left(get(parts, i + 1), {overlap_chars})))"
    chunks = parts.selectExpr(
        "digest", f"posexplode({overlapping}) AS (chunk_no, chunk)"
    ).distinct()
    scanned = chunks.withColumn("lengths", scan_lengths_udf("chunk"))
    return aggregate_by(
        scanned,
        ["digest"],
        chunks="sort_array(collect_list(struct(chunk_no, lengths))).lengths",
    )


def _pretoken_boundaries(
    texts: list[bytes], chunk_scans: list[list[bytes] | None], chunk_chars: int
) -> np.ndarray:
    """Return the pre-token boundaries in the concatenated texts. Texts without scanned chunks are scanned whole."""
    lengths = scan_lengths(
        [b"" if chunks else text for text, chunks in zip(texts, chunk_scans)]
    )
    for row, chunks in enumerate(chunk_scans):
        if chunks:
            lengths[row] = (
                np.diff(stitch_chunk_boundaries(texts[row], chunks, chunk_chars))
                .astype("<i4")
                .tobytes()
            )
    return run_offsets(np.frombuffer(b"".join(lengths), "<i4"))


def scan_lengths(chunks: Sequence[bytes]) -> list[bytes]:
    """Pre-tokenise each chunk independently and return its pre-token byte lengths, packed as 32-bit integers."""
    chunk_offsets = run_offsets([len(chunk) for chunk in chunks])
    bounds = find_pretoken_boundaries(b"".join(chunks), chunk_offsets)
    lengths = np.diff(bounds).astype("<i4")
    return [
        lengths[start:stop].tobytes()
        for start, stop in pairwise(np.searchsorted(bounds, chunk_offsets))
    ]


def stitch_chunk_boundaries(
    text: bytes, chunks: Sequence[bytes], chunk_chars: int
) -> np.ndarray:
    """Reconstruct a text's pre-token boundaries from the ``scan_lengths`` output for its chunks.

    The pattern has no lookbehind, so a chunk's scan is correct from any true boundary it shares, normally the
    previous chunk's last boundary. If a pre-token extends past the overlap, the text is rescanned from there.
    """
    chunk_starts = np.flatnonzero(~is_continuation(np.frombuffer(text, np.uint8)))[
        ::chunk_chars
    ]
    stitched, cursor = [], 0
    for chunk_start, lengths in zip(chunk_starts, chunks):
        bounds = chunk_start + run_offsets(np.frombuffer(lengths, "<i4"))
        stable_bounds = bounds[:-UNSTABLE_TAIL_PIECES]
        if len(stable_bounds) > 1 and cursor not in stable_bounds:
            stable_bounds = (
                cursor
                + find_pretoken_boundaries(text[cursor : bounds[-1]])[
                    :-UNSTABLE_TAIL_PIECES
                ]
            )
        if len(stable_bounds := stable_bounds[stable_bounds >= cursor]) > 1:
            stitched.append(stable_bounds[:-1])
            cursor = stable_bounds[-1]
    return np.concatenate([*stitched, cursor + find_pretoken_boundaries(text[cursor:])])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token by merging adjacent pairs until no merge applies, lowest rank first and leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # The parts form a doubly linked list indexed by start offset. An end of 0 marks a part removed by a merge.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := ranks.get(piece[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != stop:
            continue
        ends[start], ends[middle], previous[stop] = stop, 0, start
        if start and (rank := ranks.get(piece[previous[start] : stop])) is not None:
            heapq.heappush(heap, (rank, previous[start], stop))
        if stop < size and (rank := ranks.get(piece[start : ends[stop]])) is not None:
            heapq.heappush(heap, (rank, start, ends[stop]))
    return [ranks[piece[start:stop]] for start, stop in enumerate(ends) if stop]


class BatchBpeMerger:
    """Vectorised ``merge_pairs`` for a batch of pre-tokens, applying one merge per pre-token in each iteration."""

    # Longer pieces are merged individually so they do not stall the rest of the batch.
    MAX_BYTES = 32
    NO_RANK = 2**30

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:pos], token[pos:], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
        )
        pairs = (
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        )
        pair_keys, merged_ranks = np.fromiter(pairs, np.dtype((np.int64, 2))).T.copy()
        # Looking up a missing pair returns -1, which selects the trailing NO_RANK sentinel.
        self._pairs, self._merged = pd.Index(pair_keys), np.append(
            merged_ranks, self.NO_RANK
        )

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all pieces and the token count per piece."""
        ids, counts = self._unmerged(pieces)
        is_last = np.zeros(len(ids), bool)
        is_last[np.cumsum(counts) - 1] = True
        pair_ranks = self._rank_with_next(ids, is_last, np.arange(len(ids)))
        while (pair_ranks < self.NO_RANK).any():
            best_pairs = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(ids)), run_offsets(counts)[:-1]
            )
            can_merge = best_pairs >> 32 < self.NO_RANK
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_idx + 1] = pair_ranks[merge_idx]
            keep_idx = np.delete(np.arange(len(ids)), merge_idx)
            ids, pair_ranks, is_last = (
                values.take(keep_idx) for values in (ids, pair_ranks, is_last)
            )
            counts -= can_merge
            merge_idx -= np.arange(len(merge_idx))
            for changed_idx in (merge_idx, merge_idx - 1):
                pair_ranks[changed_idx] = self._rank_with_next(
                    ids, is_last, changed_idx
                )
        return ids, counts

    def _unmerged(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial byte-level IDs and counts. Long or in-vocabulary pieces get their final IDs instead."""
        counts = np.fromiter(map(len, pieces), np.int64)
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        offsets = run_offsets(counts)
        for row, piece in enumerate(pieces):
            if len(piece) > self.MAX_BYTES or piece in self._ranks:
                final_ids = merge_pairs(piece, self._ranks)
                ids[offsets[row] : offsets[row + 1]] = final_ids + [-1] * (
                    len(piece) - len(final_ids)
                )
                counts[row] = len(final_ids)
        return ids[ids >= 0], counts

    def _rank_with_next(
        self, ids: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pair_keys = ids[positions] << 32 | ids.take(positions + 1, mode="clip")
        return np.where(
            is_last[positions],
            self.NO_RANK,
            self._merged[self._pairs.get_indexer(pair_keys)],
        )


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }


def _piece_cache(vocabulary: bytes) -> PieceCache:
    return PieceCache(BatchBpeMerger(_ranks(vocabulary)).encode)
