"""End-to-end and edge-case tests for the corpus pipeline stages."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    edge_case_documents,
    random_words,
    text,
)
from tests.support import create_df, collect_sorted

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    create_df(
        spark, "item_id BIGINT, text STRING", [(1, text("one", 30))]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, folder, tmp_path):
    passage = text("passage", 90)
    texts = [
        text("clean", 200),
        "1234 5678",
        replace_random_words(random_words("clean", 200), 1, 2),
        f"{text('a', 99)}:{passage}",
        f"{passage};{text('b', 99)}",
        f"{text('host', 99)} {text('one', 30)}",
    ]
    rows = [
        (doc_id, doc_text, "xx", "web", len(doc_text))
        for doc_id, doc_text in enumerate(texts)
    ]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    create_df(spark, schema, rows).write.parquet(f"{folder}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, folder, tmp_path)

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in list(STAGES)[:-1]
    ]
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted(df, "doc_id")] for df in stage_outputs
    ]
    assert ids_by_stage == [[0, 2, 3, 4, 5], [0, 3, 4, 5], [0, 3, 4, 5], [0, 3, 4]]
    expected_texts = {0: texts[0], 3: f"{text('a', 99)}:", 4: f";{text('b', 99)}"}
    assert collect_sorted(stage_outputs[-1]) == [
        (doc_id, doc_text, "xx", "web", len(doc_text))
        for doc_id, doc_text in expected_texts.items()
    ]
    digests = [
        (doc_id, hashlib.sha256(doc_text.encode()).hexdigest())
        for doc_id, doc_text in expected_texts.items()
    ]
    assert collect_sorted(tokens_df, "doc_id", "decoded_sha256") == digests


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 5, 5, 6, 6, 7, 8, 9]),
        ("near_dedup", [None, None, 1, 2, 3, 5, 6, 6, 7, 9]),
        ("suffix_array_dedup", [None, None, 1, 2, 3, 6, 6, 9]),
        ("decontamination", [None, None, 1, 2, 3, 5, 5, 6, 7, 8, 9]),
        ("byte_bpe", [None, None, 1, 2, 3, 5, 5, 6, 6, 7, 8, 9]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, kept):
    docs = edge_case_documents(spark).selectExpr(
        "*", "'own' AS removed", "'own' AS kept_text", "'own' AS score"
    )
    result_df = STAGES[name](spark, docs, folder)
    rows = result_df.collect()
    assert sorted((row.doc_id for row in rows), key=lambda doc_id: doc_id or 0) == kept
    if name != "byte_bpe":
        assert result_df.dtypes == docs.dtypes
        assert {tuple(row)[5:] for row in rows} == {
            (*CONFLICTING_COLUMNS, "own", "own", "own")
        }
    assert STAGES[name](spark, edge_case_documents(spark, []), folder).collect() == []


def test_removes_duplicate_passage_over_fifty_words_regardless_of_byte_length(
    spark, folder
):
    passage, quote = (
        " ".join(f"{letter}{n}" for n in range(num_words))
        for letter, num_words in (("p", 51), ("q", 49))
    )
    texts = [
        f"{text('a', 99)} {passage} {text('b', 99)}",
        f"short {passage}",
        f"one {quote}",
        f"two {quote}",
    ]
    assert len(texts[1]) < 200
    docs = create_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))
    expected_texts = [f"{text('a', 99)}  {text('b', 99)}", "short ", *texts[2:]]
    assert collect_sorted(
        corpus_pipeline.cut_repeated_strings(spark, docs, folder)
    ) == list(enumerate(expected_texts))


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, folder
):
    docs = create_df(
        spark,
        "doc_id BIGINT, text STRING, lang STRING",
        [(1, "word", None), (2, "12", None)],
    )
    assert collect_sorted(
        corpus_pipeline.keep_known_languages(spark, docs, folder), "doc_id"
    ) == [(1,)]
