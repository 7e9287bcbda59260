"""Tests for detecting verbatim and reparameterised benchmark questions."""

import re

import pytest

from kerbwatt.llm import decontamination, queries
from kerbwatt.llm.decontamination import drop_contaminated, mark_contaminated
from tests.llm.corpus import (
    documents,
    assert_preserved_and_collect,
    edge_case_documents,
    random_words,
    text,
)
from tests.support import create_df, sample_dir, collect_sorted

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
QUESTION_TEMPLATE = "{} walks {} {} to school and {} walks {} {} to work. How much more does {} walk than {} on the way there?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Sue", "1.5", "miles", "Tom", "Sue"
)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_detects_reparameterised_questions_with_consistent_substitutions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    numbers = " ".join(map(str, range(20)))
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [
            (1, ORIGINAL_QUESTION),
            (2, "why is the open sea salty?"),
            (3, "to school"),
            (4, numbers),
        ],
    )
    cases = {
        ORIGINAL_QUESTION: [(1, 1, False)],
        ORIGINAL_QUESTION.upper().replace(" ", " |\n"): [(1, 1, False)],
        ORIGINAL_QUESTION.title(): [(1, 1, False)],
        QUESTION_TEMPLATE.format(
            "Åsa", "twelve", "km", "Bo", "1,200", "km", "Åsa", "Bo"
        ): [(1, 1, True)],
        QUESTION_TEMPLATE.format(
            "Tom", 8, "feet", "Sue", 2, "feet", "Tom", "Sue"
        ).lower(): [(1, 1, True)],
        QUESTION_TEMPLATE.format("Ann", 3, "km", "Bo", 4, "hours", "Eve", "Max"): [],
        " ".join(ORIGINAL_QUESTION.split()[:13]): [(1, 13 / 25, False)],
        " ".join(ORIGINAL_QUESTION.split()[:12]): [],
        "Why is the open sea salty": [(2, 1, False)],
        numbers: [(4, 1, False)],
        " ".join(map(str, range(50, 90))): [],
    }
    docs = documents(
        spark,
        [f"{text(n, 40)} {case} {text(-n - 99, 40)}" for n, case in enumerate(cases)],
    )
    actual = collect_sorted(
        mark_contaminated(docs, benchmark), "doc_id", "contaminated", "leaks"
    )
    assert actual == [(n, bool(leaks), leaks) for n, leaks in enumerate(cases.values())]


def test_sample_corpus_leaks_match_brute_force_search(spark):
    def normalize(rows):
        return [
            (key, " ".join(["", *re.findall(r"\w+", raw_text.upper()), ""]))
            for key, raw_text in rows
        ]

    data_dir = sample_dir("sf0.01")
    items = normalize(
        collect_sorted(
            queries.read_table(spark, data_dir, "benchmark"), "item_id", "text"
        )
    )
    docs = normalize(
        collect_sorted(queries.read_table(spark, data_dir), "doc_id", "text")
    )
    expected = [
        (doc_id, [item_id for item_id, item in items if item in doc])
        for doc_id, doc in docs
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        collect_sorted(
            queries.benchmark_leaks(spark, data_dir), "doc_id", "leaks.item_id"
        )
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    suffix = " ".join(random_words("long", 120_000)[-20:])
    items = [
        (None, text("no id", 20)),
        (1, text("twice", 20)),
        (1, text("twice", 20)),
        (2, suffix),
        (3, None),
        (4, ""),
    ]
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    docs = edge_case_documents(spark)
    actual = assert_preserved_and_collect(
        mark_contaminated(docs, benchmark.selectExpr("*", "1 AS doc", "2 AS words")),
        "leaks",
    )
    items_by_row = {
        n: [leak.item_id for leak in leaks] for n, leaks in enumerate(actual) if leaks
    }
    assert items_by_row == {3: [None], 5: [1], 6: [1], 11: [2]}
    assert drop_contaminated(docs, benchmark).count() == 8
    assert drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [])).count() == 12
    assert mark_contaminated(edge_case_documents(spark, []), benchmark).collect() == []
