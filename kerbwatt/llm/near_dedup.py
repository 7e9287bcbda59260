"""Document-level near-duplicate detection using fast similarity sketches, LSH banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbwatt.llm.arrays import iter_batch_slices, append_columns
from kerbwatt.llm.frames import (
    KEY,
    NULL_ID_SENTINEL,
    IntermediateTables,
    to_keyed_docs,
    restore_doc_columns,
    materialize_result,
)
from kerbwatt.llm.linking import SPAN_LOCATION, SPAN_DDL, group_near_duplicates
from kerbwatt.llm.shingles import (
    ShingleSets,
    SimilarityConfig,
    HashedWords,
    fast_similarity_sketches,
)


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and a ``kept`` flag marking the document retained from each group.

    A group is a connected component of near-duplicates, identified by its lowest document id. A document
    without words has no shingles and forms its own group. A group with only null ids has a null
    ``component_id``. Rows with the same id and text count as one document and get the same result.
    """
    keyed_docs = to_keyed_docs(docs)
    return restore_doc_columns(
        keyed_docs.join(_compute_dedup_decisions(keyed_docs, similarity), KEY, "left"),
        docs,
        n_shingles="coalesce(size, 0)",
        component_id=f"nullif(coalesce(first_doc, doc), {NULL_ID_SENTINEL})",
        kept="kept IS NOT FALSE",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``mark_near_duplicates`` marks as kept, deduplicated by id and text."""
    keyed_docs = to_keyed_docs(docs)
    duplicates = _compute_dedup_decisions(keyed_docs, similarity).filter("NOT kept")
    return restore_doc_columns(
        keyed_docs.dropDuplicates(KEY).join(duplicates, KEY, "anti"), docs
    )


def _compute_dedup_decisions(
    keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one keep-or-drop decision for each document that contains at least one word."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words = HashedWords(batch["text"])
            rows = np.flatnonzero(np.diff(words.bounds))
            sets = ShingleSets(
                words,
                words.bounds[rows],
                words.bounds[rows + 1],
                similarity.shingle_words,
            )
            summary = sets.summary(
                fast_similarity_sketches(sets, similarity.sketch_size), similarity
            )
            stop = (words.texts.stops - words.texts.starts)[rows]
            yield append_columns(
                batch.select(KEY).take(rows),
                start=np.zeros_like(stop),
                stop=stop,
                **summary,
            )

    with IntermediateTables(keyed_docs.sparkSession) as tables:
        spans = keyed_docs.select(*KEY, "text").mapInArrow(compute_sketches, SPAN_DDL)
        grouped = group_near_duplicates(spans, keyed_docs, similarity, tables)
        decisions = grouped.selectExpr(
            *KEY, "size", "first.doc AS first_doc", f"first = {SPAN_LOCATION} AS kept"
        )
        return materialize_result(decisions.distinct(), "near_duplicates")
