"""Exact deduplication of long substrings, using a suffix array built in independent buckets.

A *window* is a suffix truncated to the minimum duplicate length. Its *anchor* (minimizer) is the minimum hash of
the shorter substrings inside it, so equal windows have equal anchors and can be sorted in the same bucket.
Adjacent windows usually share an anchor and are shuffled together as one *segment* of text. An anchor that
occurs only once needs no sorting, so most text is not shuffled into buckets.

Hashes only determine bucket assignment. Duplicate windows are detected by comparing their bytes.

Word-level passages go through the same suffix array, using a second encoding of each text in which every word is
replaced by a fixed-width code: its 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbwatt.llm.arrays import (
    JoinedTexts,
    iter_batch_slices,
    chain,
    sliding_uint64_view,
    append_columns,
    to_list_array,
    run_offsets,
    ragged_indices,
    run_starts,
    sliding_window_reduce,
)
from kerbwatt.llm.frames import (
    KEY,
    KEY_DDL,
    IntermediateTables,
    to_keyed_docs,
    restore_doc_columns,
    materialize_result,
)
from kerbwatt.llm.shingles import HashedWords
from kerbwatt.llm.spans import remove_spans, merge_spans
from kerbwatt.llm.suffix_sort import SHALLOW_BYTES, suffix_ranks
from kerbwatt.operators.relational import add_columns, union_by_name, aggregate_by

# Number of windows hashed per batch, and the maximum number of windows per segment.
HASH_BATCH_SIZE = 2**15
SEGMENT_WINDOWS = 512
# Target size in bytes of a batch of buckets that are sorted together.
SORTED_BYTES = 2**18
# A bucket with more distinct bytes than this (e.g. around a very common passage) is split using longer anchors.
BUCKET_BYTES = 2**20
# Size of a word code in bytes.
CODE_BYTES = 8


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 400,
    passages: bool = False,
    mark_passages: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs elsewhere in the corpus.

    Adds the ``removed`` spans, the remaining ``kept_bytes``, and ``kept_text`` (those bytes without partial
    characters). All occurrences are removed, including overlapping ones and those within a single document, but
    matches never cross document boundaries. Null texts and texts shorter than ``min_bytes`` are unchanged.
    Duplicate rows count as separate occurrences.

    With ``passages``, every duplicate sequence of ``min_bytes / CODE_BYTES`` words (50 by default) is also removed,
    regardless of its byte length or that of its text. Matching ignores ASCII case and whitespace differences.
    With ``mark_passages``, the spans of such sequences are added as ``passages`` without removing anything extra.
    """
    if min_bytes < 2 * SHALLOW_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * SHALLOW_BYTES}")
    if (passages or mark_passages) and min_bytes % CODE_BYTES:
        raise ValueError(f"for passages, min_bytes must be a multiple of {CODE_BYTES}")
    texts_df = to_keyed_docs(docs)
    output_exprs = {name: name for name in ("removed", "kept_bytes", "kept_text")}
    spans_df = _find_duplicate_spans(
        texts_df, min_bytes, (False, True) if passages else (False,)
    )
    if mark_passages:
        passages_df = _find_duplicate_spans(
            texts_df, min_bytes, (True,)
        ).withColumnRenamed("removed", "passages")
        spans_df = spans_df.join(passages_df, KEY, "full")
        output_exprs["passages"] = "coalesce(passages, array())"
    return restore_doc_columns(remove_spans(texts_df, spans_df), docs, **output_exprs)


def _find_duplicate_spans(
    texts_df: DataFrame, min_bytes: int, encodings: Sequence[bool]
) -> DataFrame:
    """Return merged duplicate spans of keyed texts across ``encodings`` (True for word codes, False for raw bytes)."""
    anchor_bytes, *longer_anchor_sizes = (
        min_bytes * 8 // 25,
        min_bytes - min_bytes // 25,
        min_bytes,
    )
    min_text_bytes = min_bytes // CODE_BYTES if any(encodings) else min_bytes
    eligible_df = texts_df.filter(f"octet_length(text) >= {min_text_bytes}").selectExpr(
        *KEY, "binary(text) AS text"
    )
    segments_df = union_by_name(
        add_columns(
            _split_into_segments(eligible_df, min_bytes, anchor_bytes, coded),
            coded=str(coded),
        )
        for coded in encodings
    )
    with IntermediateTables(texts_df.sparkSession) as tables:
        with IntermediateTables(texts_df.sparkSession) as search_tables:
            candidates_df = search_tables.sharing(
                search_tables.keep(segments_df, "segments"),
                ["anchor"],
                "count(*) > 1 OR any(recurs)",
            )
            per_doc_df = aggregate_by(
                candidates_df,
                KEY,
                wanted="collect_set(struct(start, size, anchor, coded))",
            )
            candidate_docs_df = eligible_df.join(tables.keep(per_doc_df, "wanted"), KEY)
        extracted_df = union_by_name(
            (
                _extract_code_segments(candidate_docs_df)
                if coded
                else _extract_byte_segments(candidate_docs_df)
            )
            for coded in encodings
        )
        if any(encodings):
            spans_df = _to_byte_spans(
                _find_repeated_window_spans(
                    extracted_df,
                    [*KEY, "gaps", "sizes"],
                    min_bytes,
                    longer_anchor_sizes,
                    tables,
                )
            )
        else:
            spans_df = _find_repeated_window_spans(
                extracted_df, KEY, min_bytes, longer_anchor_sizes, tables
            )
        return materialize_result(merge_spans(spans_df.distinct()), "repeated_strings")


def _extract_byte_segments(texts_df: DataFrame) -> DataFrame:
    """Extract the raw-byte segments listed in each text's ``wanted`` column."""
    raw_df = texts_df.selectExpr(*KEY, "text", "inline(wanted)").filter("NOT coded")
    return raw_df.selectExpr(
        *KEY,
        "start",
        "anchor",
        "substring(text, start + 1, size) AS text",
        "1L AS copies",
    )


def _slice_word_codes(
    words: HashedWords, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return the given byte ranges of the concatenated word codes."""
    codes = words.hashes.astype("<u8").tobytes()
    return pa.array(
        [codes[start:stop] for start, stop in zip(starts, stops)], pa.binary()
    )


def _encode_as_word_codes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each ``text`` in the batch with its word codes."""
    words = HashedWords(batch["text"])
    bounds = words.bounds * CODE_BYTES
    return append_columns(batch, text=_slice_word_codes(words, bounds[:-1], bounds[1:]))


def _extract_code_segments(texts_df: DataFrame) -> DataFrame:
    """Extract the word-code segments listed in ``wanted``, with the word ``sizes`` and the ``gaps`` before each word.

    The first gap is measured from the start of the text. This delta encoding compresses better than absolute offsets.
    A segment's ``start`` is relative to the beginning of its first word's code.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words, (row_idx, _) = HashedWords(batch["text"]), ragged_indices(
                batch["wanted"].value_lengths().to_numpy()
            )
            start, size, anchor = (
                field.to_numpy() for field in batch["wanted"].flatten().flatten()[:3]
            )
            offsets = words.bounds[row_idx] * CODE_BYTES + start
            word_counts = (offsets + size - 1) // CODE_BYTES - offsets // CODE_BYTES + 1
            segment_idx, word_pos = ragged_indices(word_counts)
            word_idx = offsets[segment_idx] // CODE_BYTES + word_pos
            text_starts = words.texts.starts[row_idx[segment_idx]]
            boundaries = [
                np.where(word_pos > 0, words.stops[word_idx - 1], text_starts),
                words.starts[word_idx],
                words.stops[word_idx],
            ]
            gaps, sizes = (
                to_list_array(run_offsets(word_counts), widths)
                for widths in np.diff(boundaries, axis=0).astype(np.int32)
            )
            keys = batch.select(KEY).take(row_idx)
            codes = _slice_word_codes(words, offsets, offsets + size)
            yield append_columns(
                keys,
                start=offsets % CODE_BYTES,
                anchor=anchor,
                text=codes,
                gaps=gaps,
                sizes=sizes,
            )

    segment_ddl = (
        "start BIGINT, anchor BIGINT, text BINARY, gaps ARRAY<INT>, sizes ARRAY<INT>"
    )
    coded_df = texts_df.selectExpr(
        *KEY, "text", "filter(wanted, segment -> segment.coded) AS wanted"
    )
    return add_columns(
        coded_df.mapInArrow(extract_segments, f"{KEY_DDL}, {segment_ddl}"), copies="1L"
    )


def _to_byte_spans(spans_df: DataFrame) -> DataFrame:
    """Convert word-code spans to the byte spans of the whole words they cover. Raw-byte spans are unchanged."""

    def prefix_sum(array_col: str, count: str) -> str:
        return f"aggregate(slice({array_col}, 1, int({count})), 0L, (total, width) -> total + width)"

    start_word = f"(start + {CODE_BYTES - 1}) div {CODE_BYTES}"
    stop_word = f"stop div {CODE_BYTES}"
    start = (
        f"{prefix_sum('gaps', start_word + ' + 1')} + {prefix_sum('sizes', start_word)}"
    )
    stop = f"{prefix_sum('gaps', stop_word)} + {prefix_sum('sizes', stop_word)}"
    return spans_df.selectExpr(
        *KEY, f"coalesce({start}, start) AS start", f"coalesce({stop}, stop) AS stop"
    )


def _find_repeated_window_spans(
    segments_df: DataFrame,
    key_cols: list[str],
    window_bytes: int,
    anchor_sizes: Sequence[int],
    tables: IntermediateTables,
) -> DataFrame:
    """Return the spans covered by duplicate windows, keyed by ``key_cols``.

    Each segment has its ``text``, a ``start`` offset, an ``anchor`` and an occurrence count (``copies``). Skewed
    buckets are split recursively using each of the longer ``anchor_sizes`` in turn. The last size is the whole
    window, which leaves very few distinct segments per bucket, however often they occur.
    """
    segments_df = tables.keep(
        add_columns(segments_df, digest="unhex(sha2(text, 256))"), "cut"
    )
    distinct_df = tables.keep(
        aggregate_by(segments_df, ["digest", "anchor", "text"], copies="sum(copies)"),
        "distinct",
    )
    bucket_sizes_df = aggregate_by(distinct_df, ["anchor"], load="sum(length(text))")
    skewed_df = tables.keep(bucket_sizes_df.filter(f"load > {BUCKET_BYTES}"), "crowded")
    if anchor_sizes and not skewed_df.isEmpty():
        parents_df = distinct_df.join(skewed_df, "anchor", "semi").selectExpr(
            "digest AS parent", "copies", "text"
        )
        subsegments_df = _split_into_segments(
            add_columns(parents_df, whole="text"), window_bytes, anchor_sizes[0]
        )
        subsegments_df = subsegments_df.selectExpr(
            "parent",
            "start",
            "anchor",
            "substring(whole, start + 1, size) AS text",
            "copies",
        )
        skewed_spans_df = _find_repeated_window_spans(
            subsegments_df, ["parent"], window_bytes, anchor_sizes[1:], tables
        )
        spans_df = _find_repeats_in_buckets(
            distinct_df.join(skewed_df, "anchor", "anti"), window_bytes
        ).union(skewed_spans_df)
    else:
        spans_df = _find_repeats_in_buckets(distinct_df, window_bytes)
    joined_df = segments_df.selectExpr(*key_cols, "digest", "start AS origin").join(
        spans_df, "digest"
    )
    return joined_df.selectExpr(
        *key_cols, "origin + start AS start", "origin + stop AS stop"
    )


def _split_into_segments(
    texts_df: DataFrame, window_bytes: int, anchor_bytes: int, coded: bool = False
) -> DataFrame:
    """Explode each ``text`` into segments: ``start``, ``size``, ``anchor``, and whether the anchor ``recurs`` in it.

    If ``coded`` is set, segment the text's word codes instead of its raw bytes.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            _encode_as_word_codes(batch) if coded else batch
            for batch in iter_batch_slices(batches)
        )
        eligible_batches = (
            batch.filter(pc.binary_length(batch["text"]).to_numpy() >= window_bytes)
            for batch in encoded_batches
        )
        for batch in filter(len, eligible_batches):
            texts = JoinedTexts(batch["text"])
            chunk_starts = range(0, texts.stops[-1] - window_bytes + 1, HASH_BATCH_SIZE)
            chunks = [
                _anchor_runs(texts, chunk_start, window_bytes, anchor_bytes)
                for chunk_start in chunk_starts
            ]
            offsets, size, anchor, recurs = map(np.concatenate, zip(*chunks))
            row_idx = texts.owners(offsets)
            source_rows = batch.drop_columns("text").take(row_idx)
            yield append_columns(
                source_rows,
                start=offsets - texts.starts[row_idx],
                size=size,
                anchor=anchor.view(np.int64),
                recurs=recurs,
            )

    segment_ddl = "start BIGINT, size BIGINT, anchor BIGINT, recurs BOOLEAN"
    return texts_df.mapInArrow(
        segment_batches, f"{texts_df.drop('text').schema.toDDL()}, {segment_ddl}"
    )


def _anchor_runs(
    texts: JoinedTexts, origin: int, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the segments for the next ``HASH_BATCH_SIZE`` windows from offset ``origin`` in the joined texts."""
    hashes = sliding_window_reduce(
        sliding_uint64_view(
            texts.data[origin : origin + HASH_BATCH_SIZE + window_bytes - 1]
        ).copy(),
        chain,
        anchor_bytes,
        8,
    )
    anchors = sliding_window_reduce(hashes, np.minimum, window_bytes - anchor_bytes + 1)
    boundaries = np.concatenate([texts.starts, texts.stops - window_bytes + 1]) - origin
    runs = np.union1d(
        run_starts(anchors), boundaries[(boundaries > 0) & (boundaries < len(anchors))]
    )
    run_idx, segment_idx = ragged_indices(
        -(np.diff(runs, append=len(anchors)) // -SEGMENT_WINDOWS)
    )
    starts = runs[run_idx] + segment_idx * SEGMENT_WINDOWS
    size = np.diff(starts, append=len(anchors)) + window_bytes - 1
    # If an anchor persists after its substring leaves the window, that substring recurs and the segment may self-match.
    anchor_recurs = np.append(hashes[: len(anchors) - 1] == anchors[1:], False)
    offsets = origin + starts
    in_bounds = offsets + size <= texts.stops[texts.owners(offsets)]
    return (
        offsets[in_bounds],
        size[in_bounds],
        anchors[starts][in_bounds],
        np.logical_or.reduceat(anchor_recurs, starts)[in_bounds],
    )


def _find_repeats_in_buckets(segments_df: DataFrame, window_bytes: int) -> DataFrame:
    """Return the spans of distinct segments, keyed by ``digest``, covered by windows that repeat within their bucket."""

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _repeated_runs(batch, window_bytes) for batch in _rebatch_by_bucket(batches)
        )

    partitioned_df = segments_df.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned_df.mapInArrow(
        find_duplicates, "digest BINARY, start BIGINT, stop BIGINT"
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into batches of about ``SORTED_BYTES`` without splitting a bucket."""
    remainder = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch])
        bucket_starts = run_starts(batch["anchor"].to_numpy())
        split_points = bucket_starts[
            run_starts(
                np.cumsum(pc.binary_length(batch["text"]).to_numpy())[bucket_starts]
                // SORTED_BYTES
            )
        ]
        yield from (
            batch[start:stop] for start, stop in zip(split_points, split_points[1:])
        )
        remainder = [batch[split_points[-1] :]]
    yield from remainder


def _repeated_runs(segments: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    """Sort the windows in a batch of buckets and return the spans of consecutive duplicate windows."""
    texts = JoinedTexts(segments["text"])
    copies = segments["copies"].to_numpy()
    _, bucket_ids = np.unique(segments["anchor"].to_numpy(), return_inverse=True)
    row_idx, start = ragged_indices(texts.stops - texts.starts - window_bytes + 1)
    # Skip sorting buckets in which every segment has multiple copies: all their windows are known duplicates.
    candidates = np.flatnonzero(
        (np.bincount(bucket_ids, copies == 1) > 0)[bucket_ids][row_idx]
    )
    candidate_rows = row_idx[candidates]
    ranks = suffix_ranks(
        texts.data,
        texts.starts[candidate_rows] + start[candidates],
        window_bytes,
        bucket_ids[candidate_rows],
    )
    is_duplicate = np.ones(len(row_idx), bool)
    is_duplicate[candidates] = np.bincount(ranks, copies[candidate_rows])[ranks] > 1
    runs = run_starts(row_idx, is_duplicate)
    stop = start[runs] + np.diff(runs, append=len(row_idx)) + window_bytes - 1
    return append_columns(
        segments.select(["digest"]).take(row_idx[runs]), start=start[runs], stop=stop
    ).filter(is_duplicate[runs])
