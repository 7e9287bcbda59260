"""Tests for language identification on held-out documents and for trigram vector properties."""

import numpy as np
import pytest

from kerbwatt.llm import queries
from kerbwatt.llm.language import (
    CODE_POINT_BITS,
    drop_unidentified,
    identify_languages,
    learn_profiles,
    trigram_vectors,
)
from tests.llm.corpus import (
    documents,
    assert_preserved_and_collect,
    edge_case_documents,
    random_words,
)
from tests.support import create_df, sample_dir, collect_sorted


def test_identifies_language_of_held_out_documents(spark):
    predictions_df = queries.document_languages(spark, sample_dir("sf0.01"))
    held_out_df = predictions_df.filter("held_out").join(
        queries.read_table(spark, sample_dir("sf0.01")), "doc_id"
    )
    count, accuracy, min_score, max_score = collect_sorted(
        held_out_df,
        "count(*)",
        "avg(int(lang_pred = lang))",
        "min(score)",
        "max(score)",
    )[0]
    assert 200 < count < 300 and accuracy >= 0.98 and 0 <= min_score <= max_score <= 1


def test_trigram_vectors_are_order_sensitive_and_nearly_orthogonal():
    trigram_strings = "abc", "cba", "abd", "aab", "bcd"
    trigrams = [
        ord(a) << 2 * CODE_POINT_BITS | ord(b) << CODE_POINT_BITS | ord(c)
        for a, b, c in trigram_strings
    ]
    vectors = trigram_vectors(np.array(trigrams), 2048).astype(float)
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(5)).max() < 0.1


def test_handles_non_latin_scripts_ties_and_unidentified_text(spark):
    # Two synthetic languages. One has two labels to force a tie.
    greek, latin = (
        " ".join(random_words(1, 3000, letters)) for letters in ("αβγδε", "abcde")
    )
    profiles = learn_profiles(
        create_df(
            spark,
            "lang STRING, text STRING",
            [("el", greek), ("y", latin), ("x", latin)],
        )
    )
    docs = documents(
        spark,
        [
            greek.upper(),
            " ".join(random_words(2, 9, "abcde")),
            "漢字 かな 文字",
            "12 + 3!",
            None,
        ],
    )
    actual = collect_sorted(
        identify_languages(docs, profiles), "doc_id", "lang_pred", "score"
    )
    assert (
        actual[0] == (0, "el", pytest.approx(1))
        and actual[1][1] == "x"
        and actual[2][1] in ("el", "x")
    )
    assert actual[3:] == [(3, "und", 0), (4, "und", 0)]
    assert collect_sorted(drop_unidentified(docs, profiles), "doc_id") == [(0,), (1,)]


def test_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark)
    empty_df = edge_case_documents(spark, [])
    actual = assert_preserved_and_collect(
        identify_languages(docs.selectExpr("*", "1 AS score"), learn_profiles(docs)),
        "lang_pred",
    )
    assert actual == ["und", "und", "und", "en", "und", *["en"] * 7]
    assert identify_languages(empty_df, learn_profiles(docs)).collect() == []
    assert set(
        assert_preserved_and_collect(
            identify_languages(docs, learn_profiles(empty_df)), "lang_pred", "score"
        )
    ) == {("und", 0)}
