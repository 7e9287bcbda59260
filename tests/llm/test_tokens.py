"""Test both tokenisers against their reference libraries, and check that token files round-trip exactly."""

import base64
import hashlib
import os
import random
import zlib
from array import array
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from kerbwatt.llm import byte_bpe, queries, token_files, vocabularies
from kerbwatt.llm.pretokens import PATTERN, find_pretoken_boundaries
from kerbwatt.llm.range_coder import (
    BLOCK_TOKENS,
    LANE_TOKENS,
    decode_block,
    encode_block,
)
from kerbwatt.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    documents,
    assert_preserved_and_collect,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import sample_dir, collect_sorted

FOLDER = Path(os.environ["TOKENIZER_DIR"])
# Synthetic fragments that cover edge cases of the split patterns.
TEXT_FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    "l",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "0",
    "\x85",
    " ",
    "́",
    "Word",
    "ΟΔΟΣ",
    "İ",
]
TEXT_FRAGMENTS += [
    "é",
    "漢字",
    "😀",
    "12",
    "½",
    "?!",
    "\x00",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    ".",
    ", ",
    "J\u030c",
]
EDGE_CASE_TEXTS = [None, "", "a" * 700, " " * 300 + "x", "'s" * 200, "😀a" * 9000]
EDGE_CASE_TEXTS += [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=3 * seed))
    for seed in range(60)
]


@pytest.fixture(scope="module")
def library():
    lines = (FOLDER / byte_bpe.RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(str(FOLDER / token_files.TOKENIZER_FILE))
    return lambda text: array(
        "I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ).tobytes()


@pytest.fixture(scope="module")
def sample(spark):
    return collect_sorted(
        queries.read_table(spark, sample_dir("sf0.001")), "doc_id", "text"
    )


def between(data, boundaries):
    return [data[start:stop].decode() for start, stop in pairwise(boundaries)]


@settings(max_examples=500, deadline=None, database=None)
@given(
    strategies.lists(strategies.text("''  \n\u3000\x85strevmld1é?") | strategies.text())
)
def test_pretoken_boundaries_match_regex_for_batched_texts(texts):
    data = "".join(texts).encode()
    text_bounds = np.array([0, *accumulate(len(text.encode()) for text in texts)])
    assert between(data, find_pretoken_boundaries(data, text_bounds)) == [
        piece for text in texts for piece in PATTERN.findall(text)
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)),
    strategies.integers(1, 12),
    strategies.integers(0, 12),
)
def test_stitched_chunks_match_full_text_pretokens(fragments, size, overlap):
    text = "".join(fragments)
    chunks = byte_bpe.scan_lengths(
        [
            text[start : start + size + overlap].encode()
            for start in range(0, len(text), size)
        ]
    )
    assert between(
        text.encode(), byte_bpe.stitch_chunk_boundaries(text.encode(), chunks, size)
    ) == PATTERN.findall(text)


@pytest.mark.parametrize("options", [{}, {"chunk_chars": 37, "overlap_chars": 9}])
def test_byte_bpe_matches_tiktoken_and_round_trips(spark, library, options):
    encoded_df = byte_bpe.encode(documents(spark, EDGE_CASE_TEXTS), **options)
    actual = collect_sorted(
        encoded_df.select("doc_id", "token_ids", byte_bpe.decode("token_ids"))
    )
    assert actual == [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_byte_token_digests(spark, library, sample):
    def compute_digests(text):
        ids = library.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(data.encode()).hexdigest()
            for data in (" ".join(map(str, ids)), text)
        )

    assert collect_sorted(queries.byte_tokens(spark, sample_dir("sf0.001"))) == [
        (doc_id, *compute_digests(text)) for doc_id, text in sample
    ]


def test_byte_bpe_handles_edge_case_rows_and_empty_input(spark, library):
    actual = assert_preserved_and_collect(
        byte_bpe.encode(edge_case_documents(spark)), "token_ids"
    )
    assert actual == [library.encode_ordinary(row[1] or "") for row in edge_case_rows()]
    assert byte_bpe.encode(edge_case_documents(spark, [])).collect() == []


def test_piece_cache_handles_collisions_long_pieces_and_eviction():
    cache_misses = []

    def encode_pieces(pieces):
        cache_misses.extend(pieces)
        encoded = [piece.replace(b"b", b"") for piece in pieces]
        return np.frombuffer(b"".join(encoded), np.uint8), np.array(
            [len(piece) for piece in encoded], np.int64
        )

    cache = vocabularies.PieceCache(encode_pieces, bits=9)
    rng = random.Random(1)
    for _ in range(30):
        pieces = [
            rng.choice([b"", b"a" * 21])
            + bytes(rng.choices(b"\0ab", k=rng.randint(1, 4)))
            for _ in range(99)
        ]
        offsets = np.array([0, *accumulate(map(len, pieces))])
        ids, bounds = cache.encode(b"".join(pieces), offsets[:-1], offsets[1:])
        assert [
            bytes(piece_ids.tolist()) for piece_ids in np.split(ids, bounds[1:-1])
        ] == [p.replace(b"b", b"") for p in pieces]
    assert 1 < cache_misses.count(b"a") < 10


@pytest.mark.parametrize(
    "size", [1, 2, LANE_TOKENS, LANE_TOKENS + 1, 5000, BLOCK_TOKENS]
)
def test_block_round_trips(size):
    rng = np.random.default_rng(size)
    ids_with_outlier = np.append(np.zeros(size - 1, int), 9)
    for ids in (
        np.full(size, 7),
        ids_with_outlier,
        rng.permutation(size),
        rng.zipf(1.3, size) % 100_000,
    ):
        assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(np.resize(ids, 50_000))) / 50_000

    assert (
        bits_per_id(np.random.default_rng(2).choice(16, 50_000, p=[0.85, *[0.01] * 15]))
        < 2
    )
    assert bits_per_id(np.arange(17)) < 0.5
    # Every other id is 0, so predicting the next id requires an order-2 context.
    assert (
        bits_per_id(np.stack([np.zeros(17, int), np.arange(1, 18)], axis=1).ravel())
        < 0.5
    )


@pytest.mark.parametrize("at", [0, 5, 9, 14, 20, -1])
def test_corrupted_block_fails_checksum(at):
    # Corrupt the block by flipping one bit.
    block = bytearray(encode_block(np.arange(100) % 7))
    block[at] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        decode_block(bytes(block))


def test_token_files_store_reference_ids_in_order(
    spark, word_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(documents(session, EDGE_CASE_TEXTS), tmp_path / "tokens")
    assert len(list((tmp_path / "tokens").glob("*.parquet"))) > 1
    ids = list(map(word_ids, EDGE_CASE_TEXTS))
    starts = accumulate((len(id_bytes) // 4 for id_bytes in ids), initial=0)
    expected = [
        (doc_id, start, len(id_bytes) // 4, id_bytes)
        for doc_id, (id_bytes, start) in enumerate(zip(ids, starts))
    ]
    assert collect_sorted(read_token_files(spark, tmp_path / "tokens")) == expected

    # Corrupt every block by dropping its last byte.
    frames_df = spark.read.parquet(str(tmp_path / "tokens"))
    truncated_df = frames_df.selectExpr(
        "* EXCEPT (blocks)",
        "transform(blocks, b -> substring(b, 1, length(b) - 1)) AS blocks",
    )
    truncated_df.write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, tmp_path / "damaged").collect()


def test_token_file_checksums(spark, word_ids, sample):
    actual = collect_sorted(
        queries.token_files(spark, sample_dir("sf0.001")), "doc_id", "ids_crc32"
    )
    assert actual == [(doc_id, zlib.crc32(word_ids(text))) for doc_id, text in sample]


def test_token_files_handle_edge_case_rows_and_empty_input(spark, word_ids, tmp_path):
    write_token_files(edge_case_documents(spark), tmp_path / "odd")
    actual = collect_sorted(
        read_token_files(spark, tmp_path / "odd"), "start", "doc_id", "ids"
    )
    assert [doc_id for _, doc_id, _ in actual] == [
        1,
        2,
        3,
        5,
        5,
        6,
        6,
        7,
        8,
        9,
        None,
        None,
    ]
    assert {row[1:] for row in actual} == {
        (row[0], word_ids(row[1])) for row in edge_case_rows()
    }
    write_token_files(edge_case_documents(spark, []), tmp_path / "none")
    assert read_token_files(spark, tmp_path / "none").collect() == []


def test_rejects_tokenizer_that_preserves_whitespace(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            documents(spark, ["a b"]), tmp_path / "tokens", FOLDER / "byte_bpe_50k.json"
        )
