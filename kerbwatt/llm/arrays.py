"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time. A single longer text is not split.
SLICE_BYTES = 2**19

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_bounds(texts: pa.Array) -> Iterator[slice]:
    """Split a column into row ranges of about ``SLICE_BYTES`` of text each."""
    # Add a per-row overhead, since rows use memory even when their text is empty.
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256
    starts = run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def iter_batch_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty slices with a bounded amount of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_bounds(batch["text"])
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


class JoinedTexts:
    """Newline-terminated texts concatenated into ``data``, with byte offsets in ``starts`` and ``stops``."""

    def __init__(self, texts: pa.Array) -> None:
        parts = to_utf8_bytes(texts)
        sizes = np.array([len(part) for part in parts], np.int64)
        # Pad the buffer so an 8-byte read from any text position stays in bounds.
        self.data = b"\n".join([*parts, b"\n" * 8])
        self.starts = run_offsets(sizes + 1)[:-1]
        self.stops = self.starts + sizes

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split on ASCII whitespace and return word starts, word stops and each text's offsets into those arrays."""
        data = np.frombuffer(self.data, np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, stops = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return (
            starts,
            stops,
            np.append(np.searchsorted(starts, self.starts), len(starts)),
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a view that reads the eight bytes starting at each offset as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def run_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - run_offsets(counts)[run_idx]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts wherever any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return the record batch with the given columns added."""
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def generate_seeds(count: int) -> np.ndarray:
    """Generate deterministic pseudorandom 64-bit seeds."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    combined = left * GOLDEN_GAMMA
    combined ^= combined >> 29
    combined += right
    combined *= MIX_MULTIPLIERS[0]
    return combined


def sliding_window_reduce(
    values: np.ndarray, combine: Callable, width: int, span: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` positions by doubling. Each value already covers ``span`` positions."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
