"""Near-duplicate documents by SimHash fingerprints, linked by meeting in the middle.

Two 64-bit fingerprints that differ in at most r bits have some value between them from
which neither differs in more than half of r, rounded up. So every fingerprint emits all
such values around it (its ball), one shuffle brings equal values together, and those who
met are verified. At most a ball of fingerprints can meet at one value, however many
documents are alike.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components
from tidemark.session import checkpoint_root

HASH_SEED = 42
_BLOCK = 1 << 14


def fingerprint_of(text: bytes, size: int = 3) -> int:
    """SimHash of the shingles of ``size`` words, repeats included: a bit is set if it is
    set in over half of their hashes. A-Z count as lower case. Fewer words are one shingle;
    without words it is 0. The result is signed, as Spark's long is."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1) - 1
    size = min(size, len(words))
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    shingles = map(joined.__getitem__, map(slice, starts, ends[size - 1:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts))
    ones = sum(np.unpackbits(hashes[at:at + _BLOCK].view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
               for at in range(0, len(hashes), _BLOCK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = 3) -> Column:
    """Fingerprint of each text; null counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, size) for t in texts.to_pylist()], pa.int64())

    return hashed(F.coalesce(text, F.lit("")).cast("binary"))


def ball(radius: int) -> list[int]:
    """Signed masks of at most ``radius`` of 64 bits."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(codes: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect the same of the distinct values ``code`` as links between
    all pairs within ``radius`` bits.

    At a value in the middle, those within half the radius (rounded down) are all linked
    with each other, and those one bit further off with each of them. Links to the least of
    the former connect the same fingerprints, so no pairs within a group are made.
    """
    masks = F.array(*map(F.lit, ball(-(-radius // 2)))).cast("array<long>")
    met = (codes.select("code", F.explode(masks).alias("mask"))
           .select("code", F.col("code").bitwiseXOR(F.col("mask")).alias("middle")))
    near = F.bit_count(F.col("code").bitwiseXOR(F.col("middle"))) <= radius // 2
    return (met.withColumn("least", F.min(F.when(near, F.col("code"))).over(Window.partitionBy("middle")))
            .where(F.col("code") != F.col("least")).select(F.col("code").alias("a"), F.col("least").alias("b")).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))


def group_documents(docs: DataFrame, size: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits.
    component_id is the smallest doc_id that links lead to, its own included. Null and empty
    texts have the fingerprint 0 and are linked like any other. A row without a doc_id is
    linked too, but gives no component_id; a component of such rows only has none. Repeated
    rows are returned each; further columns of ``docs`` are left out.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), size).alias("fingerprint")).checkpoint()
    codes = marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first"))
    found = connected_components(link_fingerprints(codes.select("code"), radius))
    placed = codes.join(found, codes["code"] == found["node"], "left").select(
        "code", "first", F.coalesce("component", "code").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    # written down first, so that the join below can split a fingerprint that very many documents share
    classes = placed.join(least, "component").select(F.col("code").alias("fingerprint"), "component_id").checkpoint()
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
