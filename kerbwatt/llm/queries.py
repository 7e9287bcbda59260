"""Predefined reports over a directory with a ``documents`` table. Each returns one summary row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.llm import byte_bpe
from kerbwatt.llm.decontamination import mark_contaminated
from kerbwatt.llm.frames import SMALL_BATCH_CONF, configure
from kerbwatt.llm.language import identify_languages, learn_profiles
from kerbwatt.llm.licenses import scan_licenses, train_license_model
from kerbwatt.llm.near_dedup import mark_near_duplicates
from kerbwatt.llm.paragraph_dedup import remove_repeated_paragraphs
from kerbwatt.llm.sharding import WEIGHTS, write_shards
from kerbwatt.llm.suffix_dedup import remove_repeated_strings
from kerbwatt.llm.token_files import read_token_files, write_token_files
from kerbwatt.operators.relational import add_columns, alias_exprs
from kerbwatt.sources.folders import new_scratch_path
from kerbwatt.sources.store import TableStore

# Selects the 25% of documents held out from language profile training.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"

_REMOVAL_STATS = alias_exprs(
    n_bytes="bigint(coalesce(octet_length(text), 0))",
    n_removed="aggregate(removed, 0L, (total, span) -> total + span.stop - span.start)",
    n_spans="bigint(size(removed))",
)


def read_table(
    spark: SparkSession, input_dir: str | os.PathLike, name: str = "documents"
) -> DataFrame:
    """Read a table from the input directory."""
    return TableStore(spark, input_dir).read(name)


def repeated_paragraphs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier paragraphs and return each document's removal stats and cleaned text."""
    cleaned_df = remove_repeated_paragraphs(_read_texts(spark, input_dir))
    return cleaned_df.selectExpr("doc_id", *_REMOVAL_STATS, "n_repeated", "kept_text")


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return mark_near_duplicates(_read_texts(spark, input_dir)).drop("text")


def token_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as range-coded token ids, read it back, and return each document's offset and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(_read_texts(spark, input_dir), output_dir)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def byte_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded text."""
    configure(spark, SMALL_BATCH_CONF)
    return with_token_digests(byte_bpe.encode(_read_texts(spark, input_dir))).drop(
        "token_ids"
    )


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` with the token count and SHA-256 digests of the ids and decoded text."""
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode("token_ids"), 256).alias("decoded_sha256"),
        "token_ids",
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the license family detected in each document, with the matching paragraphs."""
    docs = _read_texts(spark, input_dir)
    return scan_licenses(docs, train_license_model(docs)).drop("text")


def hilbert_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 16 row-balanced shards clustered by language, source and length, and return the shard assignments."""
    sharded_df = write_shards(
        read_table(spark, input_dir),
        output_dir or new_scratch_path(spark, "shards"),
        balance="rows",
    )
    return sharded_df.selectExpr(
        "doc_id",
        *alias_exprs(
            size=WEIGHTS["bytes"], text_crc32="crc32(coalesce(text, ''))", law="'rows'"
        ),
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained without the held-out split."""
    profiles = learn_profiles(
        read_table(spark, input_dir).filter(f"NOT ({IS_HELD_OUT})")
    )
    return identify_languages(
        add_columns(_read_texts(spark, input_dir), held_out=IS_HELD_OUT), profiles
    ).drop("text")


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain items from the ``benchmark`` table, verbatim or with different parameters."""
    marked_df = mark_contaminated(
        _read_texts(spark, input_dir), read_table(spark, input_dir, "benchmark")
    )
    return marked_df.selectExpr(
        "doc_id", "contaminated", "size(leaks) AS n_items", "leaks"
    )


def repeated_strings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return per-document removal stats and a digest of the kept bytes.

    Duplicate passages of 50 or more words are often under 400 bytes, so the last two columns count them separately.
    """
    cleaned_df = remove_repeated_strings(
        _read_texts(spark, input_dir), mark_passages=True
    )
    passage_stats = alias_exprs(
        n_passage_bytes="aggregate(passages, 0L, (total, span) -> total + span.stop - span.start)",
        n_passages="bigint(size(passages))",
    )
    return cleaned_df.selectExpr(
        "doc_id",
        *_REMOVAL_STATS,
        "sha2(kept_bytes, 256) AS kept_sha256",
        *passage_stats,
    )


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir).select("doc_id", "text")
