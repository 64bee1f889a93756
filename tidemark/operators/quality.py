"""Quality checks: deduplication reports, redelivery and silence checks.

Every check is an aggregation that ends in few rows; nothing is collected to
the driver to compute it.
"""

from __future__ import annotations

import re
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.versions import VERSION, is_live

_PAIR = re.compile(r"^([A-Za-z_][\w$]*):((?:[A-Za-z_][\w$]*\.)?[A-Za-z_][\w$]*)$")


def parse_table_pairs(spec: str) -> list[tuple[str, str]]:
    """Parse ``raw:[schema.]table, ...`` into (raw, dedupe) pairs; malformed
    items are skipped with a warning."""
    pairs = []
    for item in (spec or "").split(","):
        item = item.strip()
        if not item:
            continue
        m = _PAIR.match(item)
        if not m:
            warnings.warn(f"skipping malformed table pair {item!r}", stacklevel=2)
            continue
        pairs.append((m.group(1), m.group(2)))
    return pairs


def dedupe_report(raw: DataFrame, deduped: DataFrame, raw_name: str, dedupe_name: str,
                  key: str = "account_id", ts: str = "_ts_ms") -> DataFrame:
    """One report row comparing a raw append table with its deduplicated table.

    Expected keys are non-NULL keys whose newest raw version is live.
    ``duplicate_keys``: keys with several deduplicated rows; ``missing_keys``:
    expected keys absent there; ``extra_keys``: keys there that are not
    expected; ``stale_keys``: keys in both whose deduplicated ``ts`` is below
    the newest raw ``ts``.

    Each side is reduced to one row per key by one aggregation (row count,
    newest version's liveness by ``max_by``, timestamps), combined map-side
    so a hot key ships one row per task; the two are full-outer joined on the
    key and one global aggregation counts everything, the NULL-key rows
    counting toward the row totals only.
    """
    raw_side = raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("_raw_n"),
        F.max_by(is_live(), F.struct(*VERSION)).alias("_expected"),
        F.max(ts).alias("_raw_ts"))
    dd_side = deduped.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"),
                                       F.min(ts).alias("_dd_ts"))
    joined = raw_side.join(dd_side, on=key, how="full_outer")
    keyed = F.col(key).isNotNull()
    in_raw = keyed & F.col("_raw_n").isNotNull()
    in_dd = keyed & F.col("_rows").isNotNull()
    expected = in_raw & F.coalesce(F.col("_expected"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    return joined.agg(
        F.lit(raw_name).alias("raw_table"), F.lit(dedupe_name).alias("dedupe_table"),
        F.coalesce(F.sum("_raw_n"), zero).alias("raw_rows"),
        F.count_if(in_raw).alias("raw_keys"),
        F.coalesce(F.sum("_rows"), zero).alias("dedupe_rows"),
        F.count_if(in_dd & (F.col("_rows") > 1)).alias("duplicate_keys"),
        F.count_if(expected & ~in_dd).alias("missing_keys"),
        F.count_if(in_dd & ~expected).alias("extra_keys"),
        F.count_if(in_dd & in_raw & (F.col("_dd_ts") < F.col("_raw_ts"))).alias("stale_keys"))


def redelivery_counts(records: DataFrame, topic: str = "topic", partition: str = "partition",
                      offset: str = "offset") -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, offsets delivered more
    than once, and the offset range.  Counted per offset first, so the second
    aggregation sees one row per record."""
    per_offset = records.groupBy(topic, partition, offset).agg(F.count(F.lit(1)).alias("_n"))
    return (per_offset.groupBy(topic, partition)
            .agg(F.sum("_n").alias("rows"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("_n") > 1).alias("redelivered"),
                 F.min(offset).alias("min_offset"),
                 F.max(offset).alias("max_offset")))


TIME_BLOCK_US = 3_600_000_000


def consecutive_times(records: DataFrame, topic: str = "topic", ts: str = "timestamp",
                      block_us: int = TIME_BLOCK_US) -> DataFrame:
    """Distinct (topic, timestamp) points with the previous distinct
    timestamp of the same topic (``prev_ts``, NULL for the first) and the
    number of records at the point (``_n``).  The previous point is found per
    hour block in parallel and carried across blocks from one summary row per
    block, so a busy topic is not ordered in one task."""
    from tidemark.operators.ordered import previous_value

    points = (records.groupBy(topic, ts).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_us", F.unix_micros(F.col(ts))))
    return previous_value(points, [topic], "_us", ts, "prev_ts", "_has_prev", block_size=block_us)


def silence_report(records: DataFrame, max_gap_s: int = 3600, end_ts=None,
                   topic: str = "topic", ts: str = "timestamp",
                   block_us: int = TIME_BLOCK_US) -> DataFrame:
    """Per topic: records, last timestamp, longest silence in whole seconds
    (gaps between consecutive record times and from the last record to the end
    time) and whether it exceeds ``max_gap_s``.

    ``end_ts`` defaults to the largest timestamp of all records (one scalar).
    """
    pts = consecutive_times(records, topic, ts, block_us)
    gaps = pts.withColumn("_gap", F.unix_micros(F.col(ts)) - F.unix_micros(F.col("prev_ts")))
    per_topic = gaps.groupBy(topic).agg(F.sum("_n").alias("records"), F.max(ts).alias("last_ts"),
                                        F.max("_gap").alias("_inner_gap"))
    if end_ts is None:
        end_us = records.agg(F.max(F.unix_micros(F.col(ts)))).first()[0]
    else:
        end_us = records.sparkSession.range(1).select(
            F.unix_micros(F.lit(end_ts).cast("timestamp"))).first()[0]
    tail = F.lit(end_us) - F.unix_micros(F.col("last_ts"))
    max_gap = F.floor(F.greatest(F.coalesce(F.col("_inner_gap"), F.lit(0)), tail) / F.lit(1_000_000))
    return (per_topic.select(topic, "records", "last_ts", max_gap.cast("bigint").alias("max_gap_s"))
            .withColumn("idle", F.col("max_gap_s") > F.lit(max_gap_s)))
