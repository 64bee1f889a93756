"""The corpus jobs over the tables ``documents`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (context_mixing, fingerprints, hamming_search, language_id, line_quality, middle_filling,
                          packing, repeated_text, secret_scan, sentencepiece_codec, similar_sets, token_count,
                          word_runs)
from tidemark.llm.documents import read_documents
from tidemark.llm.folds import held_out
from tidemark.llm.token_count import tokenizer_file
from tidemark.sources.tables import read_table


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_count.count_tokens(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of at most 4096 tokens, ids given by checksum."""
    pieces = packing.tokenize_pieces(read_documents(spark, folder),
                                     tokenizer_file("word_bpe_49k.json"), end_id=2)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(pieces)


def sentencepiece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    model = tokenizer_file("piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    return (read_documents(spark, folder)
            .select("doc_id", text.alias("text"), sentencepiece_codec.encode_pieces(text, model).alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                    (sentencepiece_codec.decode_pieces(F.col("ids"), model) == F.col("text")).alias("restored")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and quality verdict of every document."""
    return (line_quality.judge_documents(read_documents(spark, folder))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", F.coalesce("removed_words", F.lit(0)).alias("removed_words")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, folder).withColumn("held_out", held_out("doc_id", 4))
    return (language_id.identify_languages(docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")),
                                           tokenizer_file("piece_bpe_32k.model"))
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read_documents(spark, folder).select("doc_id", held_out("doc_id", 7).alias("held_out"), "text")
    return (context_mixing.score_documents(docs, docs.where(~F.col("held_out")))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
                    "bits_per_byte"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_sets.link_documents(read_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return (repeated_text.remove_repeats(read_documents(spark, folder).select("doc_id", "text"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, each with its place among the words of its text."""
    return (secret_scan.scan_documents(read_documents(spark, folder))
            .select("doc_id", "word_no", F.sha2("secret", 256).alias("secret_sha256"),
                    F.length("secret").cast("long").alias("length"), "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings, by their sign codes, for every hundredth one."""
    codes = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes.where("id % 100 = 0"), codes)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form and hashes of every document rearranged for learning to fill in its middle."""
    return middle_filling.fill_in_middle(read_documents(spark, folder), texts=False)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return (fingerprints.group_documents(read_documents(spark, folder))
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Of every document: the number of its periodic runs, the longest (ties: the first, then
    the one of smaller period; nulls without a run), and hashes of all runs and of the text
    without their repeats."""
    found = word_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
