"""Tests for the algebraic properties of the multiset hash."""

import pytest
from pyspark.sql import functions as F

from kerbwatt.llm.fingerprints import (
    LANES,
    fingerprint,
    fingerprint_similarity,
    to_hex,
    update_fingerprint,
    with_fingerprints,
)
from tests.llm.corpus import assert_preserved_and_collect, edge_case_documents, text
from tests.support import create_df


def compare_fingerprints(spark, pairs):
    df = create_df(spark, "a STRING, b STRING", pairs).select(
        *(fingerprint(F.col(column)).alias(column) for column in "ab")
    )
    return [
        tuple(row)
        for row in df.select(
            to_hex(df.a) == to_hex(df.b), fingerprint_similarity(df.a, df.b)
        ).collect()
    ]


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    assert (
        compare_fingerprints(
            spark,
            [("a\nb\nb", "b\n\na\nb\n"), (None, ""), ("x\n" * 5000, "\nx" * 5000)],
        )
        == [(True, 1)] * 3
    )
    mismatches = compare_fingerprints(
        spark,
        [
            ("a\nb", "a\nb\nb"),
            ("a", "a\na"),
            ("a b", "b a"),
            ("a", ""),
            ("a\n" * 2**16, ""),
        ],
    )
    assert all(
        not is_equal and 0 <= similarity < 1 for is_equal, similarity in mismatches
    )


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    lines = [text(seed, 5) for seed in range(200)]
    pairs = [
        ("\n".join(lines[:100]), "\n".join(lines[shift : shift + 100]))
        for shift in (10, 50, 100)
    ]
    assert [
        similarity for _, similarity in compare_fingerprints(spark, pairs)
    ] == pytest.approx([0.9, 0.5, 0], abs=0.2)


def test_incremental_update_matches_recomputation_and_wraps_on_overflow(spark):
    max_fingerprint = F.array_repeat(F.lit(2**31 - 1), LANES)
    result_df = spark.range(1).select(
        update_fingerprint(fingerprint(F.lit("a\nb\nc\nb")), F.lit("b\nc"), F.lit("d"))
        == fingerprint(F.lit("d\nb\na")),
        update_fingerprint(
            update_fingerprint(max_fingerprint, F.lit(None), F.lit("x")),
            F.lit("x"),
            F.lit(""),
        )
        == max_fingerprint,
        to_hex(F.array(F.lit(-1), F.lit(10), F.lit(-(2**31)).cast("int"))),
    )
    assert tuple(result_df.first()) == (True, True, "FFFFFFFF0000000A80000000")


def test_handles_edge_cases_and_empty_input(spark):
    actual = assert_preserved_and_collect(
        with_fingerprints(
            edge_case_documents(spark).selectExpr("*", "1 AS fingerprint")
        ),
        "fingerprint",
    )
    assert actual[0] == [0] * LANES
    assert [actual.index(doc_fingerprint) for doc_fingerprint in actual] == [
        0,
        0,
        2,
        3,
        0,
        5,
        5,
        7,
        8,
        9,
        9,
        11,
    ]
    assert with_fingerprints(edge_case_documents(spark, [])).collect() == []
