"""Broadcast vocabulary files to executors and cache the token ids of frequent pieces."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from kerbwatt.llm.arrays import chain, run_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

Encoder = TypeVar("Encoder")


def read_vocabulary(path: str | os.PathLike | None, default_name: str) -> bytes:
    """Read a local vocabulary file, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"pass the path of {default_name}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return Path(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()


def cache_per_worker(
    spark: SparkSession, build: Callable[[bytes], Encoder], vocabulary: bytes
) -> Callable[[], Encoder]:
    """Broadcast the vocabulary and return a getter that caches ``build(vocabulary)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = build(broadcast.value["vocabulary"])
        return broadcast.value["encoder"]

    return get_encoder


class PieceCache:
    """Cache of token ids for text pieces that calls ``encode_new`` only on cache misses.

    ``encode_new`` maps a list of pieces to their concatenated ids and per-piece counts. The cache is a hash table
    of ``2**bits`` rows, at most 64 bytes each, with vectorized probing. It is cleared when full. Each row stores a
    piece's bytes, its length and a pointer to its ids. Pieces longer than ``KEY_BYTES`` are rare and always miss.
    """

    KEY_BYTES = 23
    # Probe in batches small enough to fit the CPU cache and never overflow the table.
    ROWS_PER_PROBED_PIECE = 128

    def __init__(
        self,
        encode_new: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        bits: int = 21,
    ) -> None:
        self._encode_new, self._bits = encode_new, bits
        self._rows = np.zeros((2**bits, 4), np.uint64)
        self._ids = np.empty(4 * 2**bits, np.int32)
        self._filled = self._stored = 0
        self._masks = (255 * np.tri(self.KEY_BYTES + 1, k=-1, dtype=np.uint8)).view(
            "<u8"
        )

    def encode(
        self, data: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty byte ranges of ``data`` and return the concatenated ids and per-range offsets."""
        batch_size, data = len(self._rows) // self.ROWS_PER_PROBED_PIECE, data + bytes(
            self.KEY_BYTES + 1
        )
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(starts) + 1, batch_size)
        )
        results = [self._encode(data, starts[batch], stops[batch]) for batch in batches]
        ids, counts = map(np.concatenate, zip(*results))
        return ids, run_offsets(counts)

    def _encode(
        self, data: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if 4 * self._filled > 3 * len(self._rows) or self._stored > 6 * len(self._rows):
            self._rows[:] = self._filled = self._stored = 0
        is_long = stops - starts > self.KEY_BYTES
        lengths = np.minimum(stops - starts, self.KEY_BYTES)
        keys = (
            np.ndarray(len(data) - self.KEY_BYTES, "V24", data, strides=(1,))[starts]
            .view("<u8")
            .reshape(-1, 3)
        )
        keys &= self._masks.take(lengths, axis=0)
        keys[:, 2] |= (lengths + is_long).astype(np.uint64) << 56
        slots, pointers = self._probe(keys)

        misses = np.flatnonzero((pointers == 0) & ~is_long)
        new_slots, first_indices = np.unique(slots[misses], return_index=True)
        new = np.concatenate([misses[first_indices], np.flatnonzero(is_long)])
        pointers[new] = self._store(
            [
                data[start:end]
                for start, end in zip(starts[new].tolist(), stops[new].tolist())
            ]
        )
        self._rows[new_slots, 3] = pointers[misses[first_indices]]
        self._filled += len(new)
        pointers[misses] = self._rows[slots[misses], 3]

        counts = (pointers & 0xFFFFFFFF).view(np.int64) - 1
        offsets = run_offsets(counts)
        shifts = np.repeat((pointers >> 32).view(np.int64) - offsets[:-1], counts)
        return self._ids.take(shifts + np.arange(offsets[-1])), counts

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or claim a slot for each key. Return the slots and their id pointers (0 if not yet stored)."""
        hashes = chain(chain(keys[:, 0], keys[:, 1]), keys[:, 2])
        slots = (hashes >> 64 - self._bits).view(np.int64)
        pointers = np.zeros(len(keys), np.uint64)
        pending = np.arange(len(keys))
        probe_slots = slots
        step = 0
        while len(pending):
            rows = self._rows.take(probe_slots, axis=0)
            free = np.flatnonzero(rows[:, 2] == 0)
            self._rows[probe_slots[free], :3] = keys[free]
            rows[free] = self._rows[probe_slots[free]]
            slots[pending], pointers[pending] = probe_slots, rows[:, 3]
            retry = np.flatnonzero(
                (rows[:, 0] != keys[:, 0])
                | (rows[:, 1] != keys[:, 1])
                | (rows[:, 2] != keys[:, 2])
            )
            step += 1
            pending = pending[retry]
            keys = keys[retry]
            probe_slots = (probe_slots[retry] + step) % len(self._rows)
        return slots, pointers

    def _store(self, pieces: list[bytes]) -> np.ndarray:
        """Encode and store pieces, returning pointers to their ids packed as ``offset << 32 | (count + 1)``."""
        ids, counts = self._encode_new(pieces)
        if self._stored + len(ids) > len(self._ids):
            self._ids = np.concatenate(
                [
                    self._ids[: self._stored],
                    np.empty(len(ids) + len(self._rows), np.int32),
                ]
            )
        offsets = self._stored + run_offsets(counts)
        self._ids[offsets[0] : offsets[-1]], self._stored = ids, offsets[-1]
        return offsets[:-1] << 32 | np.diff(offsets) + 1
