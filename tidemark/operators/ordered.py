"""Sequential scans over ordered streams, split into blocks.

Running maxima and "previous row" lookups are naturally a window over one
ordered group.  When one group (a hot key, a busy topic partition) holds a
large share of all rows, that window runs in a single task.  These helpers
cut each group's order into blocks of ``block_size`` consecutive positions:
the scan runs per block in parallel, and a short scan over per-block
summaries (one row per block) carries values across block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _block(position: str, block_size: int):
    return F.floor(F.col(position) / F.lit(block_size)).cast("bigint")


def running_max(df: DataFrame, groups: Sequence[str], major: str | None, position: str,
                value: str, out: str, inclusive: bool = True,
                block_size: int = 1 << 16) -> DataFrame:
    """Add ``out`` = max of ``value`` over earlier rows of the same ``groups``.

    Row order inside a group is (major, position), or position alone when
    ``major`` is None; ``inclusive`` also counts the row itself.  NULL when no
    earlier row (with a non-NULL value) exists.
    """
    groups = list(groups)
    majors = [major] if major else []
    blocked = df.withColumn("_blk", _block(position, block_size))
    bkeys = groups + majors + ["_blk"]
    summary = blocked.groupBy(*bkeys).agg(F.max(value).alias("_blk_max"))
    before = (Window.partitionBy(*groups).orderBy(*majors, "_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*bkeys, F.max("_blk_max").over(before).alias("_carry"))
    end = 0 if inclusive else -1
    inner = (Window.partitionBy(*bkeys).orderBy(position)
             .rowsBetween(Window.unboundedPreceding, end))
    return (blocked.join(carried, on=bkeys, how="inner")
            .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(inner)))
            .drop("_blk", "_carry"))


def previous_value(df: DataFrame, groups: Sequence[str], position: str, value: str,
                   out: str, has_prev: str, block_size: int = 1 << 16,
                   then_by: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the group in ``position``
    order, and ``has_prev`` = whether such a row exists (so a NULL previous
    value can be told from no previous row).  Rows of one position are ordered
    by the columns ``then_by``."""
    groups, order_by = list(groups), [position, *then_by]
    blocked = df.withColumn("_blk", _block(position, block_size))
    bkeys = groups + ["_blk"]
    summary = blocked.groupBy(*bkeys).agg(F.max_by(F.struct(F.col(value).alias("v")),
                                                   F.struct(*order_by)).alias("_last"))
    order = Window.partitionBy(*groups).orderBy("_blk")
    carried = summary.select(*bkeys, F.lag("_last").over(order).alias("_carry"))
    inner = Window.partitionBy(*bkeys).orderBy(*order_by)
    first_in_block = F.row_number().over(inner) == 1
    return (blocked.join(carried, on=bkeys, how="inner")
            .withColumn(has_prev, F.when(first_in_block, F.col("_carry").isNotNull())
                        .otherwise(F.lit(True)))
            .withColumn(out, F.when(first_in_block, F.col("_carry.v"))
                        .otherwise(F.lag(value).over(inner)))
            .drop("_blk", "_carry"))


def rank_in_group(df: DataFrame, groups: Sequence[str], position: str, out: str,
                  block_size: int = 1 << 16) -> DataFrame:
    """Add ``out`` = 0-based rank of each row in its group by ``position``
    (positions unique within a group): rows in earlier blocks, counted from
    per-block counts, plus the row's rank inside its block."""
    groups = list(groups)
    blocked = df.withColumn("_blk", _block(position, block_size))
    bkeys = groups + ["_blk"]
    counts = blocked.groupBy(*bkeys).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*groups).orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(*bkeys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inner = Window.partitionBy(*bkeys).orderBy(position)
    return (blocked.join(starts, on=bkeys, how="inner")
            .withColumn(out, F.col("_start") + F.row_number().over(inner) - 1)
            .drop("_blk", "_start"))


def running_total(df: DataFrame, groups: Sequence[str], position: str, value: str, out: str, whole: str,
                  block_size: int = 1 << 16) -> DataFrame:
    """Add ``out`` = sum of ``value`` up to each row of its group by ``position`` (unique within
    a group), the row included, and ``whole`` = the group's sum."""
    groups = list(groups)
    blocked = df.withColumn("_blk", _block(position, block_size))
    bkeys = groups + ["_blk"]
    sums = blocked.groupBy(*bkeys).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*bkeys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carry"),
                          F.sum("_sum").over(Window.partitionBy(*groups)).alias(whole))
    inner = Window.partitionBy(*bkeys).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    return (blocked.join(carried, on=bkeys, how="inner")
            .withColumn(out, F.col("_carry") + F.sum(value).over(inner))
            .drop("_blk", "_carry"))
