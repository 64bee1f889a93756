"""From raw documents to packed training sequences, one stage after another.

Every stage takes all documents that the one before it kept, and its result is
written as Parquet below the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import line_quality, packing, repeated_text, secret_scan, similar_sets
from tidemark.llm.documents import hold_few_texts, read_documents
from tidemark.llm.token_count import tokenizer_file
from tidemark.session import work_dir


def measured(docs: DataFrame) -> DataFrame:
    """n_chars follows a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop poor documents, and lines that a host repeats on many of its pages."""
    hold_few_texts(spark)
    return measured(line_quality.clean_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    hold_few_texts(spark)
    return similar_sets.keep_one_of_each(docs, size=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes and more that occur earlier in the corpus."""
    hold_few_texts(spark)
    return measured(repeated_text.without_repeats(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace keys and tokens by a mark."""
    return measured(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 4096."""
    hold_few_texts(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the table ``documents`` of a folder."""
    docs = read_documents(spark, folder)
    written = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
