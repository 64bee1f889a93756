"""Quality verdicts from repetition, within a document and between the documents of a host.

Lines such as menus, notices and licences recur on many pages of a host.  Every
line is normalised and hashed, and its distinct documents are counted per host.
Lines above the limit are removed, and documents of which too little is left are
rejected.  The limit is a share of the host's documents, so that ordinary short
lines, which recur more often the larger a host is, don't pass it.

Copies of one page are not many documents: a line counts once for all documents
that have the same set of lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.documents import exact_id
from tidemark.session import checkpoint_root

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\v\f\r"
#: A frequent line is in more different documents of its host than this number and this share.
LINE_LIMIT = 20
LINE_SHARE = 0.04
LEAST_LEFT = 0.3

_SCHEMA = """row_key long, doc_id string, host string, n_words long, word_chars long, n_symbols long,
n_dup_lines long, n_repeat_words long, lines array<struct<hash: long, words: long>>, content long"""


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def line_hash(line: str) -> int:
    """Signed 64-bit hash of a line without case, digits and the width of its spaces."""
    plain = re.sub(r"\d+", "0", " ".join(line.lower().split()))
    return xxh3_64_intdigest(plain.encode("utf-8", "replace")) - (1 << 63)


def content_key(hashes: set[int]) -> int:
    """Signed 64-bit key of a whole set of line hashes."""
    return xxh3_64_intdigest(np.array(sorted(hashes), dtype="int64").tobytes()) - (1 << 63)


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = (batch.iloc[at:at + 1000] for batch in batches for at in range(0, len(batch), 1000))
    for batch in parts:  # small ones, so that the lines of few texts are held at once
        rows = []
        for row in batch.itertuples(index=False):
            text = row.text
            words = text.encode("utf-8", "replace").split()  # at ASCII white space
            full = [line for line in text.split("\n") if line.strip(SPACE)]
            lines = [{"hash": line_hash(line), "words": len(line.encode("utf-8", "replace").split())} for line in full]
            rows.append((row.row_key, row.doc_id, row.host, len(words), len(text) - sum(map(text.count, SPACE)),
                         sum(map(text.count, SYMBOLS)), len(full) - len(set(full)), repeated_words(words),
                         lines, content_key({x["hash"] for x in lines})))
        yield pd.DataFrame(rows, columns=["row_key", "doc_id", "host", "n_words", "word_chars", "n_symbols",
                                          "n_dup_lines", "n_repeat_words", "lines", "content"])


def measure_documents(docs: DataFrame) -> DataFrame:
    """Counts and hashed lines of each whole text; a null text has no words."""
    key = F.xxhash64("doc_id", "text").alias("row_key")
    return (docs.select(key, exact_id("doc_id"), F.coalesce("source", F.lit("")).alias("host"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(_measure, _SCHEMA).withColumn("doc_id", F.col("doc_id").cast("long")))


def frequent_lines(measured: DataFrame, limit: int = LINE_LIMIT, share: float = LINE_SHARE) -> DataFrame:
    """Lines (host, hash) of more than ``limit`` different documents of their host, and of
    more than the share ``share`` of these."""
    lines = measured.select("host", "content", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    hosts = measured.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    return (lines.distinct().groupBy("host", "hash").agg(F.count("*").alias("different"))
            .where(F.col("different") > limit).join(hosts, "host")
            .where(F.col("different") > share * F.col("documents")).select("host", "hash"))


def judge_documents(docs: DataFrame, limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT,
                    share: float = LINE_SHARE) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated windows.
    ``kept``: not failed, and at least the share ``least_left`` of the words is left
    without the frequent lines. ``removed_lines`` has the places of these among the
    lines that have a word. Documents without a host form one host. Repeated rows
    are judged each, rows without a doc_id too; further columns of ``docs`` are left out.
    """
    checkpoint_root(docs.sparkSession)
    measured = measure_documents(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = (measured.select("row", "host", F.posexplode("lines").alias("place", "line"))
             .select("row", "host", "place", "line.hash", "line.words")
             .join(frequent_lines(measured, limit, share), ["host", "hash"])
             .groupBy("row").agg(F.sum("words").alias("removed_words"),
                                 F.sort_array(F.collect_list("place")).alias("removed_lines")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (measured.drop("lines", "content").join(found, "row", "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= least_left * F.col("n_words")))
            .drop("row"))


def clean_documents(docs: DataFrame, limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT,
                    share: float = LINE_SHARE) -> DataFrame:
    """The documents kept, with all their columns and without their frequent lines."""
    verdicts = (judge_documents(docs, limit, least_left, share)
                .where(~F.col("kept") | F.col("removed_lines").isNotNull())
                .select(F.col("row_key").alias("_key"), F.col("kept").alias("_kept"),
                        F.col("removed_lines").alias("_removed")).dropDuplicates(["_key"]))
    lines = F.split("text", "\n", -1)
    # places count lines with a word only
    numbered = F.aggregate(
        lines, F.struct(F.lit(0).alias("place"), F.array().cast("array<string>").alias("left")),
        lambda done, line: F.struct(
            (done["place"] + line.rlike(r"[^ \t\n\x0B\f\r]").cast("int")).alias("place"),
            F.when(line.rlike(r"[^ \t\n\x0B\f\r]") & F.array_contains("_removed", done["place"]), done["left"])
            .otherwise(F.concat(done["left"], F.array(line))).alias("left")))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(numbered["left"], "\n"))
    return (docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(verdicts, "_key", "left")
            .where(F.coalesce("_kept", F.lit(True)))
            .withColumn("text", text).select(*docs.columns))
