"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes of 64 bits are cut into segments, and an index lists the codes by the value
of each segment. A search starts with the codes that share a segment with the
query and then flips more and more bits of the segments. When all codes within
radius r in some segment are known, every code closer than segments * (r + 1) is
among them; once the k-th best is that close, the query is answered.  Until then
only codes nearer than the k-th best so far are taken, so what a step hands on
depends on k and not on how many codes share a segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector: bit i is set where component i is positive. Vectors of up
    to 64 components; null stays null."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i))
                       .otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(bit))


def segment(code: Column, i: int) -> Column:
    return F.shiftrightunsigned(code, i * SEGMENT_BITS).bitwiseAND((1 << SEGMENT_BITS) - 1)


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def nearer_codes(queries: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Codes whose nearest segment is ``radius`` bits from that of a query (query, worst), if
    they come before its k-th best so far, ``worst`` (null: fewer than k are known)."""
    flips = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << SEGMENT_BITS) - 1).cast("long")),
                     lambda x: F.bit_count(x) == radius)
    probes = (queries.select("query", "worst", F.posexplode(F.array(*[segment(F.col("query"), i) for i in range(SEGMENTS)]))
                           .alias("part", "value"))
              .select("query", "worst", "part", "value", F.explode(flips).alias("flip"))
              .select("query", "worst", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    apart = [distance(segment(F.col("query"), i), segment(F.col("code"), i)) for i in range(SEGMENTS)]
    away = distance(F.col("query"), F.col("code"))
    # a code is taken once: in the first of its nearest segments
    return (probes.join(index, ["part", "value"])
            .where((F.least(*apart) == radius) & (F.array_position(F.array(*apart), radius) == F.col("part") + 1)
                   & (F.col("worst").isNull() | (away < F.col("worst.distance"))
                      | ((away == F.col("worst.distance")) & (F.col("first") < F.col("worst.first")))))
            .select("query", "code", "first", away.alias("distance")))


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``codes`` (id, code) nearest to each of ``queries`` (id, code) by
    Hamming distance, ties by id: query_id, rank from 1, id, distance.

    Rows without a code neither search nor are found. With fewer than k rows all are
    returned. Equal codes are searched once, whatever their number; of each only the k
    smallest ids can be an answer.
    """
    checkpoint_root(codes.sparkSession)
    by_id = Window.partitionBy("code").orderBy("id")
    distinct = (codes.where("code is not null").select("id", "code").withColumn("n", F.row_number().over(by_id))
                .where(F.col("n") <= k).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                .withColumn("first", F.col("ids")[0]).checkpoint())
    index = distinct.select("code", "first", F.posexplode(
        F.array(*[segment(F.col("code"), i) for i in range(SEGMENTS)])).alias("part", "value"))
    asked = queries.where("code is not null").select(F.col("code").alias("query")).distinct().checkpoint()
    kind = distinct.schema["first"].dataType.simpleString()
    open_, best = asked.withColumn("worst", F.lit(None).cast(f"struct<distance:int,first:{kind}>")), None
    nearest = Window.partitionBy("query").orderBy("distance", "first")
    for radius in range(SEGMENT_BITS + 1):
        found = nearer_codes(open_, index, radius)
        best = ((found if best is None else best.union(found)).withColumn("n", F.row_number().over(nearest))
                .where(F.col("n") <= k).drop("n").checkpoint())
        covered = SEGMENTS * (radius + 1)
        kth = (best.groupBy("query").agg(F.count("*").alias("n"), F.max(F.struct("distance", "first")).alias("worst"))
               .where(F.col("n") >= k).drop("n"))
        open_ = (asked.join(kth, "query", "left").where("worst is null or worst.distance >= %d" % covered)
                 .checkpoint())
        if open_.isEmpty():
            break
    ranked = Window.partitionBy("query_id").orderBy("distance", "id")
    return (queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(best, "query")
            .join(distinct.select("code", "ids"), "code")
            .select("query_id", F.explode("ids").alias("id"), "distance")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("long").alias("rank"), "id", "distance"))
