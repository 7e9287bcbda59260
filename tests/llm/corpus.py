"""Synthetic test documents and brute-force reference implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations

from tests.support import create_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "content",
    "others",
    "size",
    "start",
    "digest",
    "bytes",
    "weight",
    "rank",
    "known",
    "ids",
    "a.b",
)
WIDE_DOCS_SCHEMA = (
    f"{DOCS_SCHEMA}, lang STRING, source STRING, n_chars BIGINT, "
    + ", ".join(f"{name} STRING" for name in CONFLICTING_COLUMNS)
)


def random_words(seed, count, letters="abcdefghijklmnopqrstuvwxyzéß"):
    """Generate seeded random words whose 5-grams are unlikely to occur elsewhere."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def text(seed, count):
    return " ".join(random_words(seed, count))


def replace_random_words(words, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(f"edit {seed}", num_edits),
    ):
        words[index] = word
    return " ".join(words)


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, DOCS_SCHEMA, enumerate(texts)).repartition(partitions)


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, and duplicate rows, IDs and texts."""
    rows = [
        (1, None, "en", "a", None),
        (2, "", None, None, 0),
        (3, " \n\t ", "en", "a", 4),
        (None, text("no id", 90), "en", "b", 1),
        (None, None, None, None, None),
        (5, text("twice", 90), "en", "b", 1),
        (5, text("twice", 90), "en", "b", 1),
        (6, text("one", 90), "en", "c", 1),
        (6, text("other", 90), "en", "c", 1),
        (7, text("tie", 90), "en", "a", 1),
        (8, text("tie", 90), "en", "a", 1),
        (9, text("long", 120_000), "en", "a", 1),
    ]
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def edge_case_documents(spark, rows=None):
    return create_df(
        spark, WIDE_DOCS_SCHEMA, edge_case_rows() if rows is None else rows
    )


def assert_preserved_and_collect(result_df, *columns):
    """Assert that ``edge_case_rows`` passed through unchanged and return ``columns`` in input row order."""
    num_columns = len(edge_case_rows()[0])
    assert result_df.columns[:num_columns] == [
        field.split()[0] for field in WIDE_DOCS_SCHEMA.split(",")
    ]
    actual = sorted(
        result_df.collect(),
        key=lambda row, rows=edge_case_rows(): rows.index(tuple(row)[:num_columns]),
    )
    assert [tuple(row)[:num_columns] for row in actual] == edge_case_rows()
    return [
        tuple(row[name] for name in columns) if len(columns) > 1 else row[columns[0]]
        for row in actual
    ]


def shingles(doc_text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (doc_text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def components(texts):
    """Label each text with the lowest index in its connected component of near-duplicates."""
    shingle_sets, labels = [shingles(doc_text) for doc_text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and shingle_sets[a]
            and 4 * len(shingle_sets[a] & shingle_sets[b])
            >= 3 * len(shingle_sets[a] | shingle_sets[b])
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
