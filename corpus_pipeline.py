"""Preprocess raw documents into training tokens: ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.

The input folder contains the ``documents`` and ``benchmark`` tables. Each stage reads the full output of the
previous stage, and all but the last preserve their input columns, regardless of column names. Nulls in any column,
duplicate rows and empty tables are all supported. As a side effect, the stages reduce the session's batch size
for Python workers.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.llm import byte_bpe
from kerbwatt.llm.decontamination import drop_contaminated
from kerbwatt.llm.frames import SMALL_BATCH_CONF, column, configure, restore_doc_columns
from kerbwatt.llm.language import drop_unidentified, learn_profiles
from kerbwatt.llm.near_dedup import drop_near_duplicates
from kerbwatt.llm.queries import IS_HELD_OUT, read_table, with_token_digests
from kerbwatt.llm.suffix_dedup import remove_repeated_strings
from kerbwatt.session import build_session
from kerbwatt.sources.store import TableStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the labelled documents.

    If there are no labels to train on, only documents without letters are dropped.
    """
    configure(spark, SMALL_BATCH_CONF)
    profiles = learn_profiles(docs.filter(f"NOT ({IS_HELD_OUT})"))
    return (
        drop_unidentified(docs, profiles)
        if profiles.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Texts without words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 400-byte substrings and 50-word passages, update ``n_chars``, and drop documents left empty.

    Documents with nothing to remove, including those with null or empty text, are returned unchanged.
    """
    other_columns = F.struct(*map(column, docs.drop("text").columns)).alias("others")
    deduped = remove_repeated_strings(
        docs.select("doc_id", "text", other_columns), passages=True
    )
    has_removals = F.size("removed") > 0
    deduped = deduped.filter(~has_removals | (F.col("kept_text") != "")).withColumn(
        "text", F.col("kept_text")
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(has_removals, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        deduped = deduped.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return restore_doc_columns(deduped, docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, even with altered numbers, names or units. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE ids (none for null text), with digests to verify the round trip."""
    configure(spark, SMALL_BATCH_CONF)
    return with_token_digests(byte_bpe.encode(docs.select("doc_id", "text")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_strings),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to ``output_dir`` (default: scratch space)."""
    store = TableStore(spark, output_dir)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.replace(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
