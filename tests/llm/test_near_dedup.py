"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from kerbwatt.llm import linking, queries
from kerbwatt.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from kerbwatt.llm.shingles import (
    EMPTY_BIN,
    ShingleSets,
    SimilarityConfig,
    HashedWords,
    fast_similarity_sketches,
    minhash_sketches,
)
from tests.llm.corpus import (
    components,
    documents,
    replace_random_words,
    assert_preserved_and_collect,
    edge_case_documents,
    random_words,
    shingles,
    text,
)
from tests.support import assert_same_rows, sample_dir, collect_sorted


def build_shingle_sets(texts):
    words = HashedWords(pa.array(texts))
    return ShingleSets(words, words.bounds[:-1], words.bounds[1:], 5)


def test_every_bin_is_filled_even_for_a_single_shingle():
    sketches = fast_similarity_sketches(
        build_shingle_sets(["one", "ONE", "two", text(1, 3000)]), 148
    )
    assert (sketches != EMPTY_BIN).all()
    assert (sketches[0] == sketches[1]).all() and (sketches[0] != sketches[2]).all()


@pytest.mark.parametrize("sketch", [fast_similarity_sketches, minhash_sketches])
@pytest.mark.parametrize("size", [4, 40, 400])
def test_sketch_agreement_estimates_jaccard_similarity(sketch, size):
    pairs = [
        " ".join(random_words(seed, size + 4)[:stop])
        for seed in range(300)
        for stop in (None, size * 3 // 4 + 4)
    ]
    sketches = sketch(build_shingle_sets(pairs), 148)
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() < 1.15 * np.sqrt(0.75 * 0.25 / 148)


def test_uses_fewest_bands_that_meet_false_negative_rate():
    bands = SimilarityConfig().bands
    assert (1 - 0.75**4) ** bands <= 1e-6 < (1 - 0.75**4) ** (bands - 1)
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_components_are_exact_near_threshold_when_buckets_span_multiple_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_SHINGLES", 3000)
    base_words = random_words("base", 140)
    passage = text("passage", 60)
    chain_words = random_words("chain", 400)
    texts = [
        replace_random_words(base_words, seed, 1 + seed % 6) for seed in range(150)
    ]
    texts += [f"{passage} {text(seed, 7 + seed % 30)}" for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    # Similarity at and just below the threshold, case and whitespace variants, and texts shorter than a shingle.
    texts += [
        text("limit", 34),
        text("limit", 44),
        text("under", 33),
        text("under", 44),
    ]
    texts += [
        "A b\tC",
        "a  B\nc ",
        "a b",
        "a b c c",
        "É",
        "é",
        "a b",
        None,
        "",
        "x " * 500,
        "x x x x x",
    ]
    component_ids = components(texts)
    assert component_ids[326] == 325 and component_ids[328] == 328
    result_df = mark_near_duplicates(documents(spark, texts))
    expected = [
        (n, len(shingles(doc_text)), component_ids[n], component_ids[n] == n)
        for n, doc_text in enumerate(texts)
    ]
    assert collect_sorted(result_df.drop("text")) == expected


def test_sample_corpus_results_match_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = connection.sql(
            (files("kerbwatt.llm") / "near_duplicates.sql").read_text()
        ).to_arrow_table()
    assert_same_rows(queries.near_duplicates(spark, sample_dir("sf0.01")), expected)


def test_handles_edge_cases(spark):
    result_df = mark_near_duplicates(
        edge_case_documents(spark).selectExpr("*", "'old' AS KEPT")
    )
    assert assert_preserved_and_collect(result_df, "component_id") == [
        1,
        2,
        3,
        None,
        None,
        5,
        5,
        6,
        6,
        7,
        7,
        9,
    ]
    assert collect_sorted(result_df.filter("NOT kept"), "doc_id") == [(8,)]
    deduplicated_df = drop_near_duplicates(edge_case_documents(spark))
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        None,
        1,
        2,
        3,
        5,
        6,
        6,
        7,
        9,
    ]


def test_handles_empty_input(spark):
    assert mark_near_duplicates(edge_case_documents(spark, [])).collect() == []
