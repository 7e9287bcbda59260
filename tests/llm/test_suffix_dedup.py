"""Tests that check suffix sorting against Python's sort and substring deduplication against brute-force window counts."""

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbwatt.llm import queries, suffix_dedup
from kerbwatt.llm.suffix_dedup import remove_repeated_strings
from kerbwatt.llm.suffix_sort import suffix_ranks
from tests.llm.corpus import (
    documents,
    replace_random_words,
    assert_preserved_and_collect,
    edge_case_documents,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import sample_dir, collect_sorted


def brute_force_dedup(texts, window):
    """Return the expected removed spans, kept bytes and kept text for each input by counting every byte window."""
    encoded = [(doc_text or "").encode() for doc_text in texts]
    counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    results = []
    for doc_text, data in zip(texts, encoded):
        duplicate_mask = np.zeros(len(data) + 1, bool)
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                duplicate_mask[offset : offset + window] = True
        boundaries = np.flatnonzero(np.diff(duplicate_mask, prepend=False)).tolist()
        kept_segments = [
            data[start:stop]
            for start, stop in zip(
                [0, *boundaries[1::2]], [*boundaries[::2], len(data)]
            )
        ]
        kept_text = (
            "".join(segment.decode(errors="ignore") for segment in kept_segments)
            if boundaries
            else doc_text
        )
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                b"".join(kept_segments),
                kept_text,
            )
        )
    return results


def run_suffix_dedup(spark, texts, window):
    rows = sorted(
        remove_repeated_strings(documents(spark, texts), window).collect(),
        key=lambda row: row.doc_id,
    )
    return [
        (list(map(tuple, row.removed)), row.kept_bytes, row.kept_text) for row in rows
    ]


@pytest.mark.parametrize("depth", [16, 17, 100])
@pytest.mark.parametrize("alphabet", [b"a", b"\x00\xff", bytes(range(256))])
def test_ranks_match_suffix_array_positions(alphabet, depth):
    rng = random.Random(depth)
    blocks = [bytes(rng.choices(alphabet, k=rng.randint(1, 70))) for _ in range(5)]
    data = b"".join(rng.choices(blocks, k=150))
    prefixes = [
        data[offset : offset + depth] for offset in range(len(data) - depth + 1)
    ]
    sorted_prefixes = sorted(prefixes)
    ranks = suffix_ranks(
        data, np.arange(len(prefixes)), depth, np.zeros(len(prefixes), np.int64)
    )
    assert ranks.tolist() == [
        bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


def test_rebatching_never_splits_a_bucket(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", 50)
    anchors = sorted(random.Random(3).choices([*range(60), *[7] * 20], k=400))
    rows = pa.record_batch({"anchor": anchors, "text": [b"text"] * len(anchors)})
    batches = (rows[start : start + 23] for start in range(0, 450, 23))
    groups = [
        group["anchor"].to_pylist()
        for group in suffix_dedup._rebatch_by_bucket(batches)
    ]
    assert sum(groups, []) == anchors and len(groups) > 10
    assert sum(len(set(group)) for group in groups) == len(set(anchors))


def test_handles_length_threshold_overlaps_and_split_utf8_characters(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdef", k=size)) for size in (400, 399, 600)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "xw" * 3000,
        f"{text(1, 99)} {text(2, 9)} {text(1, 99)}",
        text(3, 20) * 6,
    ]
    # Each pair of accented letters shares a UTF-8 byte, so the duplicate span starts and ends mid-character.
    texts += [f"aé{text(4, 80)}éb", f"aĩ{text(4, 80)}èb"]
    texts += [
        replace_random_words(random_words("base", 600), seed, 4) for seed in range(8)
    ]
    texts += [
        row.text
        for row in spark.read.parquet(
            f"{sample_dir('sf0.001')}/documents.parquet"
        ).collect()
    ]
    expected = brute_force_dedup(texts, 400)
    assert [len(spans) for spans, _, _ in expected[:9]] == [1, 1, 0, 0, 0, 0, 0, 0, 1]
    assert expected[12][2] == "ab"
    assert run_suffix_dedup(spark, texts, 400) == expected


def test_splits_oversized_buckets_without_missing_duplicates(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 1500)
    rng = random.Random(2)
    contexts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(400)]
    texts = [
        f"{prefix}{text('common', 20)}{suffix}"
        for prefix, suffix in zip(contexts[::2], contexts[1::2])
    ]
    texts += ["q" * size for size in range(95, 130)]
    assert run_suffix_dedup(spark, texts, 100) == brute_force_dedup(texts, 100)


def test_removed_passages_match_brute_force_ngram_counts(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 5000)
    rng = random.Random(4)
    shared_words = [f"wé{n}" for n in range(70)]
    passages = (
        rng.choice([" ", "\n", " \t"]).join(shared_words[n % 9 : 48 + n % 23])
        for n in range(80)
    )
    texts = [
        f"{text(n, n % 4 * 9)} {passage} {text(-n - 1, n % 3 * 40)}"
        for n, passage in enumerate(passages)
    ]
    texts += ["a " * 50, "b " * 51, "c D " * 900, "z" * 401, " " * 60, "", None]
    texts += [
        row.text
        for row in spark.read.parquet(
            f"{sample_dir('sf0.001')}/documents.parquet"
        ).collect()
    ]

    def extract_ngrams(doc_text):
        words = list(re.finditer(rb"\S+", (doc_text or "").encode().lower()))
        windows = (words[start : start + 50] for start in range(len(words) - 49))
        return [
            (b" ".join(word[0] for word in window), window[0].start(), window[-1].end())
            for window in windows
        ]

    def get_covered_offsets(spans):
        return set().union(*(range(*span) for span in spans))

    ngrams_by_doc = list(map(extract_ngrams, texts))
    counts = Counter(ngram for doc_ngrams in ngrams_by_doc for ngram, *_ in doc_ngrams)
    actual = (
        remove_repeated_strings(documents(spark, texts), passages=True)
        .select("doc_id", "removed")
        .collect()
    )
    for (_, removed), doc_ngrams, (substring_spans, *_) in zip(
        sorted(actual), ngrams_by_doc, brute_force_dedup(texts, 400), strict=True
    ):
        assert get_covered_offsets(removed) == get_covered_offsets(
            substring_spans + [span for ngram, *span in doc_ngrams if counts[ngram] > 1]
        )


def test_report_counts_passages_separately_from_removed_substrings(spark, tmp_path):
    short_passage, below_threshold = (
        " ".join(f"{stem}{n}" for n in range(count))
        for stem, count in (("wé", 50), ("v", 49))
    )
    long_passage = text("long", 90)
    reformatted = short_passage.replace("w", "W").replace(" ", "\t\n")
    assert len(reformatted.encode()) < 400 < len(long_passage.encode())
    passages_by_text = {
        f"{text(1, 70)} {short_passage} {text(2, 70)}": [short_passage],
        reformatted: [reformatted],
        f"{short_passage} {text(3, 5)} {long_passage}": [short_passage, long_passage],
        f"{text(4, 5)} {long_passage}": [long_passage],
        f"{text(5, 30)} {below_threshold}": [],
        f"{below_threshold} {text(6, 30)}": [],
        "z" * 401: [],
        "": [],
        None: [],
    }
    documents(spark, passages_by_text).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.repeated_strings(spark, str(tmp_path))

    expected = []
    for doc_id, ((doc_text, passages), (spans, kept_bytes, _)) in enumerate(
        zip(passages_by_text.items(), brute_force_dedup(passages_by_text, 400))
    ):
        size = len((doc_text or "").encode())
        substring_stats = (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        expected.append(
            (doc_id, *substring_stats, len("".join(passages).encode()), len(passages))
        )
    assert [row[3] for row in expected] == [0, 0, 1, 1, 0, 0, 1, 0, 0]
    assert collect_sorted(report_df) == expected
    assert report_df.columns[-2:] == ["n_passage_bytes", "n_passages"]


def test_passage_marking_handles_edge_cases_and_empty_input(spark):
    actual = assert_preserved_and_collect(
        remove_repeated_strings(edge_case_documents(spark), mark_passages=True),
        "passages",
    )
    assert actual == [
        [(0, len(row[1].encode()))] if row[0] in (5, 7, 8) else []
        for row in edge_case_rows()
    ]
    assert (
        remove_repeated_strings(
            edge_case_documents(spark, []), mark_passages=True
        ).collect()
        == []
    )


def test_handles_edge_cases(spark):
    actual = assert_preserved_and_collect(
        remove_repeated_strings(edge_case_documents(spark)), "kept_text"
    )
    assert actual == ["" if row[0] in (5, 7, 8) else row[1] for row in edge_case_rows()]


def test_handles_empty_input(spark):
    assert remove_repeated_strings(edge_case_documents(spark, [])).collect() == []
