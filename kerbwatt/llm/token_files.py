"""Read and write token ids as range-coded, checksummed blocks.

The files are Parquet, so Spark can write them to any storage backend and recover from executor loss. Each row is
a *frame*: consecutive whole documents whose ids are concatenated and split into ``range_coder`` blocks.
Frames belong to partitions, which the ``part`` column numbers in document order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbwatt.llm.arrays import JoinedTexts, iter_batch_slices, run_offsets
from kerbwatt.llm.frames import (
    KEY,
    NULL_ID_SENTINEL,
    nested_literal,
    frugally,
    to_keyed_docs,
    with_bucket_index,
)
from kerbwatt.llm.range_coder import BLOCK_TOKENS, decode_block, encode_block
from kerbwatt.llm.vocabularies import PieceCache, cache_per_worker, read_vocabulary
from kerbwatt.operators.relational import add_columns, aggregate_by

TOKENIZER_FILE = "word_bpe_49k.json"
FRAME_DDL = "start_in_part BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, blocks ARRAY<BINARY>"

# Uncached words are joined with this digit and tokenized in one call.
SEPARATOR = b"0"
# Punctuation that starts a new word when it follows a letter.
CLOSING_PUNCTUATION = b".,:;!?)"
# Frames are about 1 MB each, so the Parquet writer must check its buffered size after every row.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    folder: str | os.PathLike,
    tokenizer_path: str | os.PathLike | None = None,
    end_id: int = 2,
) -> None:
    """Tokenize documents and write their ids to a new folder in ascending ``doc_id`` order.

    ``tokenizer_path`` must point to a ``tokenizers`` file that passes ``WordTokenizer.check``. ``end_id`` is appended
    to every document, so a null or empty text yields only that id. Rows are not deduplicated.
    """
    vocabulary = read_vocabulary(tokenizer_path, TOKENIZER_FILE)
    WordTokenizer(vocabulary).check()
    get_tokenizer = cache_per_worker(docs.sparkSession, WordTokenizer, vocabulary)

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in iter_batch_slices(batches):
            ids, offsets = get_tokenizer().encode(batch["text"])
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            yield from zip(
                batch["doc_id"].to_pylist(),
                (ids[start:stop] for start, stop in pairwise(offsets.tolist())),
            )

    sorted_docs = _range_partition_by_id(
        to_keyed_docs(docs).select(*KEY, "text")
    ).selectExpr(f"nullif(doc, {NULL_ID_SENTINEL}) AS doc_id", "text")
    frames = sorted_docs.mapInArrow(
        lambda batches: _pack_frames(tokenize(batches)), FRAME_DDL
    )
    with frugally(docs.sparkSession):
        add_columns(frames, part="spark_partition_id()").write.options(
            **PARQUET_OPTIONS
        ).parquet(os.fspath(folder))


def read_token_files(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values. A corrupt block fails the job.
    """
    frames = spark.read.schema(f"{FRAME_DDL}, part INT").parquet(os.fspath(folder))
    partition_sizes = dict(
        sorted(aggregate_by(frames, ["part"], n_tokens="sum(n_tokens)").collect())
    )
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            ids, offsets = np.concatenate(
                list(map(decode_block, frame["blocks"]))
            ), run_offsets(frame["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                    "start": partition_offsets[frame["part"]]
                    + frame["start_in_part"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [
                        ids[start:stop].tobytes()
                        for start, stop in pairwise(offsets.tolist())
                    ],
                }
            )

    return frames.mapInArrow(
        decode_frames, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents using id percentiles. Spark's own sampling would read every text."""
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fractions = nested_literal(
        [i / n_partitions for i in range(n_partitions)], "array<double>"
    )
    split_points = (
        docs.select(F.percentile_approx("doc", fractions, 20 * n_partitions)).first()[0]
        or []
    )[1:]
    boundaries = nested_literal(split_points, "array<bigint>")
    bucketed = with_bucket_index(
        docs, "low", F.try_subtract("doc", F.lit(1)), boundaries, len(split_points)
    )
    bucketed = with_bucket_index(
        bucketed, "high", F.col("doc"), boundaries, len(split_points)
    )
    # A skewed id (such as null) that spans several partitions is spread across them in content hash order.
    partition_id = F.expr(
        "int(low + shiftright((shiftright(content, 32) + 2147483648) * (high - low + 1), 32))"
    )
    return bucketed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        *KEY
    )


def _pack_frames(
    documents: Iterator[tuple[int | None, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's documents into frames. Each frame is one block, unless a single document needs more."""
    doc_ids, ids, start, size = [], [], 0, 0
    for doc_id, token_ids in documents:
        if ids and size + len(token_ids) > BLOCK_TOKENS:
            yield _build_frame(doc_ids, ids, start)
            doc_ids = []
            ids = []
            start = start + size
            size = 0
        doc_ids.append(doc_id)
        ids.append(token_ids)
        size += len(token_ids)
    if ids:
        yield _build_frame(doc_ids, ids, start)


def _build_frame(
    doc_ids: list[int | None], ids: list[np.ndarray], start: int
) -> pa.RecordBatch:
    stream = np.concatenate(ids)
    return pa.record_batch(
        {
            "start_in_part": [start],
            "n_tokens": [len(stream)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [list(map(len, ids))],
            "blocks": [
                [
                    encode_block(stream[i : i + BLOCK_TOKENS])
                    for i in range(0, len(stream), BLOCK_TOKENS)
                ]
            ],
        }
    )


class WordTokenizer:
    """Tokenizer with a word-level cache, so that each distinct word is encoded roughly once."""

    def __init__(self, vocabulary: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(SEPARATOR.decode())[0]
        self._cache = PieceCache(self._encode_new)
        self._closes = np.isin(np.arange(256), list(CLOSING_PUNCTUATION))

    def check(self) -> None:
        """Raise ``ValueError`` unless the tokenizer ignores whitespace and case and splits punctuation and digits."""
        sample = " Word".join(["", *CLOSING_PUNCTUATION.decode()]) + "\n\t end"
        if not np.array_equal(self._ids(sample), self.encode(pa.array([sample]))[0]):
            raise ValueError(
                "the tokenizer must drop white space and case, and split off signs and digits"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. "Word," and "word" share a cache entry."""
        joined = JoinedTexts(texts)
        starts, stops, word_offsets = joined.words()
        data = np.frombuffer(joined.data, np.uint8).copy()
        # Lowercase an initial capital only before a letter: a combining accent may compose differently by case.
        data[
            starts[(data[starts] - ord("A") < 26) & _is_letter(data[starts + 1])]
        ] |= 0x20
        splits = np.flatnonzero(
            self._closes[data[stops - 1]] & _is_letter(data[stops - 2])
        )
        starts = np.insert(starts, splits + 1, stops[splits] - 1)
        stops = np.insert(stops, splits, stops[splits] - 1)
        ids, offsets = self._cache.encode(data.tobytes(), starts, stops)
        return ids, offsets[word_offsets + np.searchsorted(splits, word_offsets)]

    def _encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        results = [
            self._encode_together(words[start : start + 256])
            for start in range(0, len(words) + 1, 256)
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _encode_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words in one tokenizer call, which is much cheaper than one call per word."""
        ids = self._ids(SEPARATOR.join([*words, b""]).decode())
        # The separator digit has the same id in any position, so skip occurrences inside words by counting them.
        separator_positions = np.flatnonzero(ids == self._separator)
        separator_offsets = run_offsets([word.count(SEPARATOR) + 1 for word in words])
        if len(separator_positions) == separator_offsets[-1]:
            word_ends = separator_positions[separator_offsets[1:] - 1]
            return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        encoded = [self._ids(word.decode()) for word in words]
        return np.concatenate([ids[:0], *encoded]), np.array(
            [len(token_ids) for token_ids in encoded], np.int64
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | 0x20) - ord("a") < 26
