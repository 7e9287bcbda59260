"""Exact and near-duplicate paragraph removal using MinHash LSH, exact Jaccard similarity and connected components.

A paragraph is a single line, or consecutive lines that are each too short to compare. A passage pasted into
the middle of a line, or spanning several lines, is not delimited by line breaks. To detect these, runs of
minimizers (``landmark`` in the schemas) that also occur elsewhere are treated as paragraphs too, and are
sketched, verified and grouped the same way. Minimizers only sample the text, so each removed run is then
extended word by word to the actual boundaries of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbwatt.llm.arrays import (
    iter_batch_slices,
    chain,
    append_columns,
    to_list_array,
    run_offsets,
    ragged_indices,
    run_starts,
    sliding_window_reduce,
)
from kerbwatt.llm.frames import (
    KEY,
    IntermediateTables,
    to_keyed_docs,
    restore_doc_columns,
    materialize_result,
)
from kerbwatt.llm.linking import SPAN_DDL, group_near_duplicates
from kerbwatt.llm.shingles import (
    ShingleSets,
    SimilarityConfig,
    HashedWords,
    minhash_sketches,
)
from kerbwatt.llm.spans import remove_spans, merge_spans
from kerbwatt.operators.relational import aggregate_by

# Minimum length, in words, of the phrases used to select minimizers. Shorter phrases would often tie.
PHRASE_WORDS = 4

MINIMIZERS_DDL = (
    "content BIGINT, landmarks ARRAY<STRUCT<landmark: BIGINT, copies: BIGINT>>"
)
PARAGRAPH_DDL = (
    f"{SPAN_DDL}, recurs BOOLEAN, margins ARRAY<STRUCT<wording: BIGINT, edge: BIGINT>>"
)


def remove_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(miss_rate=1e-3),
    min_words: int = 40,
    sure_words: int = 50,
    min_line_words: int = 7,
) -> DataFrame:
    """Keep the first paragraph of each near-duplicate group, ordered by id and position, and remove the rest.

    Adds the ``removed`` byte spans, the ``kept_text``, and ``n_repeated``: the number of the document's
    paragraphs that have a near-duplicate anywhere, whether kept or not. A minimizer run has at least
    ``min_words`` words. A verbatim duplicate of ``sure_words`` words or more is guaranteed to be detected at
    any position and removed in full.

    A line with at least ``min_line_words`` words is its own paragraph. The default is the shortest line that
    is still a near-duplicate after adding one word. Consecutive shorter lines are merged, and are skipped only
    if they are still too short combined, as with a heading.

    Null or empty text is left unchanged. Rows with the same id and text count as one document: they get the
    same result, and are treated as duplicates of each other only in ``n_repeated``.
    """
    if not 0 < min_words <= sure_words:
        raise ValueError("min_words must be positive and at most sure_words")
    if min_line_words < 1:
        raise ValueError("line_words must be positive")
    window = sure_words - min_words + 1

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            rows, _, minimizers = _compute_minimizers(
                HashedWords(batch["text"]), min_words, window
            )
            yield append_columns(
                batch.select(["content"]),
                landmarks=_count_minimizers(rows, minimizers, len(batch)),
            )

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words = HashedWords(batch["text"])
            runs, boundary_hashes, is_repeat = _find_minimizer_runs(
                words, batch["marks"], min_words, window
            )
            ranges = np.hstack(
                [
                    runs,
                    _line_word_ranges(words, min(min_line_words, min_words))[[0, 1, 1]],
                ]
            )
            (start, first_copy_stop, stop), source_idx = np.unique(
                ranges, axis=1, return_index=True
            )
            sets = ShingleSets(words, start, first_copy_stop, similarity.shingle_words)
            summary = sets.summary(
                minhash_sketches(sets, similarity.sketch_size), similarity
            )
            rows = words.texts.owners(words.starts[start])
            text_offsets = words.texts.starts[rows]
            location = {
                "start": words.starts[start] - text_offsets,
                "stop": words.stops[stop - 1] - text_offsets,
            }
            is_repeat = np.isin(source_idx, np.flatnonzero(is_repeat))
            context = _run_context_words(words, runs, boundary_hashes, window - 1)
            context = context.take(
                pa.array(source_idx, mask=source_idx >= len(context))
            )
            yield append_columns(
                batch.select(KEY).take(rows),
                **location,
                **summary,
                recurs=is_repeat,
                margins=context,
            )

    keyed_docs = to_keyed_docs(docs)
    texts = keyed_docs.select(*KEY, "text")
    with IntermediateTables(docs.sparkSession) as tables:
        with IntermediateTables(docs.sparkSession) as scratch:
            doc_minimizers = scratch.keep(
                texts.mapInArrow(extract_minimizers, MINIMIZERS_DDL), "landmarks"
            )
            exploded = doc_minimizers.selectExpr("content", "inline(landmarks)")
            shared = scratch.sharing(
                exploded,
                ["landmark"],
                "sum(copies) > 1",
                holders="sum(copies * hash(content))",
            )
            matches = tables.keep(
                aggregate_by(
                    shared, ["content"], marks="collect_set(struct(landmark, holders))"
                ),
                "marks",
            )
        paragraphs = texts.join(matches, "content", "left").mapInArrow(
            compute_sketches, PARAGRAPH_DDL
        )
        grouped = group_near_duplicates(
            paragraphs, keyed_docs, similarity, tables
        ).filter("members > 1")
        # A line and a minimizer run inside it can be in the same group. They count as one occurrence unless
        # the run repeats earlier words in the same document.
        is_first = "first.doc = doc AND first.content = content AND start < first.stop AND NOT recurs"
        decisions = grouped.selectExpr(
            *KEY, "start", "stop", "margins", f"{is_first} AS kept"
        )
        duplicates = tables.keep(decisions.distinct(), "repeats")
        counts = aggregate_by(duplicates, KEY, n_repeated="count(*)")
        removals = materialize_result(
            counts.join(
                merge_spans(_find_spans_to_remove(duplicates, tables)), KEY, "left"
            ),
            "repeated_paragraphs",
        )
    return restore_doc_columns(
        remove_spans(keyed_docs, removals),
        docs,
        n_repeated="coalesce(n_repeated, 0)",
        removed="removed",
        kept_text="kept_text",
    )


def _find_spans_to_remove(
    duplicates: DataFrame, tables: IntermediateTables
) -> DataFrame:
    """Return the spans not marked as kept, plus their extensions over context that matches an earlier occurrence."""
    position = "struct(doc, content, edge)"
    context = duplicates.selectExpr(*KEY, "start", "stop", "kept", "inline(margins)")
    matches = tables.sharing(context, ["wording"], earliest=f"min({position})").filter(
        f"NOT kept AND earliest < {position}"
    )
    extended = matches.selectExpr(
        *KEY, "least(start, edge) AS start", "greatest(stop, edge) AS stop"
    )
    return duplicates.filter("NOT kept").select(*KEY, "start", "stop").union(extended)


def _compute_minimizers(
    words: HashedWords, k: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select one of every ``window`` consecutive word k-grams and return its row, first word index and hash.

    Implements the mod-minimizer of Groot Koerkamp and Pibiri (2024). The position of the short phrase with the
    smallest hash in a window, modulo ``window``, selects the k-gram. Identical windows therefore select the
    same k-gram, and adjacent windows nearly always do.
    """
    rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    span_len = k + window - 1
    phrase_len = min(k, PHRASE_WORDS + (k - PHRASE_WORDS) % window)
    phrases = sliding_window_reduce(words.hashes, chain, phrase_len)
    minima = sliding_window_reduce(
        phrases >> 32 << 32 | np.arange(len(phrases), dtype=np.uint64),
        np.minimum,
        span_len - phrase_len + 1,
    )
    # Skip windows that cross a document boundary.
    window_starts = np.flatnonzero(rows[: len(minima)] == rows[span_len - 1 :]).astype(
        np.uint32
    )
    positions = (
        window_starts
        + (minima[window_starts].astype(np.uint32) - window_starts) % window
    )
    positions = positions[run_starts(positions)].astype(np.int64)
    return (
        rows[positions],
        positions,
        sliding_window_reduce(phrases, chain, k, phrase_len)[positions].view(np.int64),
    )


def _group_minimizers(
    rows: np.ndarray, minimizers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable sort order that groups equal minimizers within each text, and the size of each group."""
    order = np.lexsort((minimizers, rows))
    return order, np.diff(run_starts(rows[order], minimizers[order]), append=len(order))


def _count_minimizers(
    rows: np.ndarray, minimizers: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Return each text's distinct minimizers with their occurrence counts (``copies``)."""
    order, counts = _group_minimizers(rows, minimizers)
    last_idx = order[np.cumsum(counts) - 1]
    entries = pa.StructArray.from_arrays(
        [minimizers[last_idx], counts], ["landmark", "copies"]
    )
    return to_list_array(
        np.searchsorted(rows[last_idx], np.arange(num_texts + 1)), entries
    )


def _line_word_ranges(words: HashedWords, min_line_words: int) -> np.ndarray:
    """Return word ranges of at least ``min_line_words`` words, for single lines or consecutive shorter lines."""
    newlines = np.flatnonzero(np.frombuffer(words.texts.data, np.uint8) == ord("\n"))
    line_starts = np.append(0, np.searchsorted(words.starts, newlines))
    long_lines = np.flatnonzero(np.diff(line_starts) >= min_line_words)
    bounds = np.unique(
        np.concatenate(
            [line_starts[long_lines], line_starts[long_lines + 1], words.bounds]
        )
    )
    return np.stack([bounds[:-1], bounds[1:]])[:, np.diff(bounds) >= min_line_words]


def _find_minimizer_runs(
    words: HashedWords, matches: pa.ListArray, k: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the word ranges, boundary minimizers and within-text repeat flags of contiguous shared-minimizer runs.

    All minimizers in a run occur in the same documents with the same counts. They also have the same number of
    prior occurrences in the text, so a run ends where one of its minimizers repeats. This splits adjacent copies.

    Periodic text produces thousands of identical overlapping runs. All but the first get the same decision, so
    they are merged. Each range therefore has three values: its start, and the stops of its first and last copies.
    """
    shared_hashes, doc_set_hashes = (
        field.to_numpy() for field in matches.flatten().flatten()
    )
    rows, positions, minimizers = _compute_minimizers(words, k, window)
    ids = pc.index_in(minimizers, pa.array(shared_hashes)).fill_null(-1).to_numpy()
    rows = rows[ids >= 0]
    positions = positions[ids >= 0]
    ids = ids[ids >= 0]
    order, counts = _group_minimizers(rows, ids)
    prior_counts = np.empty_like(order)
    prior_counts[order] = ragged_indices(counts)[1]
    first = run_starts(
        rows,
        doc_set_hashes[ids],
        prior_counts,
        np.cumsum(np.diff(positions, prepend=0) > window),
    )
    last = np.append(first, len(positions))[1:] - 1
    start = positions[first]
    stop = positions[last] + k
    segments = np.cumsum(start > np.roll(stop, 1))
    groups = run_starts(
        rows[first],
        segments,
        stop - start,
        ids[first],
        np.add.reduceat(shared_hashes[ids], first),
    )
    heads = np.flatnonzero(ragged_indices(np.diff(groups, append=len(first)))[1] < 2)
    tails = np.append(heads, len(first))[1:] - 1
    boundary_hashes = shared_hashes[ids[np.stack([first[heads], last[tails]])]]
    return (
        np.stack([start[heads], stop[heads], stop[tails]]),
        boundary_hashes,
        prior_counts[first[heads]] > 0,
    )


def _run_context_words(
    words: HashedWords, runs: np.ndarray, boundary_hashes: np.ndarray, width: int
) -> pa.ListArray:
    """Return up to ``width`` context words on each side of every run, within the same text.

    For each word, ``wording`` is the cumulative hash from the run's boundary minimizer through that word, and
    ``edge`` is the byte offset where the run would start or stop if extended to include it. No passage extends
    more than ``width`` words beyond its outermost minimizer.
    """
    start, _, stop = runs[:, :, None]
    positions = np.hstack([start - 1 - np.arange(width), stop + np.arange(width)])
    rows = words.texts.owners(words.starts[start])
    in_bounds = (words.bounds[rows] <= positions) & (positions < words.bounds[rows + 1])
    positions = np.where(in_bounds, positions, start)
    offsets = (
        np.where(positions < start, words.starts[positions], words.stops[positions])
        - words.texts.starts[rows]
    )
    # The same minimizer can be at both ends of a run, so complement the left hash to distinguish the two sides.
    hashes = words.hashes[positions]
    acc = np.stack([~boundary_hashes[0], boundary_hashes[1]], axis=1).view(np.uint64)
    for step in range(width):
        hashes[:, step::width] = acc = chain(acc, hashes[:, step::width])
    context = pa.StructArray.from_arrays(
        [hashes[in_bounds].view(np.int64), offsets[in_bounds]], ["wording", "edge"]
    )
    return to_list_array(run_offsets(in_bounds.sum(axis=1)), context)
