"""Version arithmetic on append-only change tables.

An append-only (history) table holds every delivered version of every source
row: key columns, value columns, the version columns ``_ts_ms`` (source commit
time) and ``_offset`` / ``_partition`` (position in the topic), and the delete
flag ``__deleted``, a *string* that is ``'true'`` for deletes.

Version order is ``(_ts_ms, _offset, _partition)``, larger is newer.  Offsets
are only unique inside a partition, so the partition is the last tie-break;
two rows equal in the whole version are redeliveries of one record.

All operators here reduce per key with one shuffle and pre-reduce before it:
a top-1 window is planned with a partial ``WindowGroupLimit`` on the map side,
so a key holding a third of the table ships at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import running_max

VERSION: tuple[str, ...] = ("_ts_ms", "_offset", "_partition")
DELETED = "__deleted"


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def is_live(deleted: str = DELETED) -> Column:
    """True only for the exact string 'false'; NULL and 'true' are not live."""
    return F.coalesce(F.col(deleted) == F.lit("false"), F.lit(False))


def newest_per_key(df: DataFrame, keys: str | Sequence[str],
                   order: Sequence[str] = VERSION) -> DataFrame:
    """Newest row of each key by ``order`` descending (NULL keys group together).

    ``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY order DESC) = 1``; Spark
    plans it with a partial group limit before the shuffle and a final one
    after it.  Rows equal in the whole order are copies, so which one is kept
    does not matter.
    """
    w = Window.partitionBy(*_as_list(keys)).orderBy(*[F.col(c).desc() for c in order])
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1).drop("_rank"))


def newest_by_aggregate(df: DataFrame, keys: str | Sequence[str],
                        order: Sequence[str] = VERSION) -> DataFrame:
    """The same rows as ``newest_per_key``, as one aggregation:
    ``max_by(row, struct(order))`` per key.

    Spark plans it as a sort-based aggregate with a partial step before the
    shuffle (string columns keep it off the hash path), so a hot key also
    ships one row per map task.  Useful where a group-by is wanted, e.g.
    next to other per-key aggregates in the same pass.
    """
    keys = _as_list(keys)
    others = [c for c in df.columns if c not in keys]
    won = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return won.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def latest_versions(df: DataFrame, keys: str | Sequence[str] = "account_id",
                    order: Sequence[str] = VERSION,
                    deleted: str = DELETED) -> DataFrame:
    """Newest version of every key, deletes included, with ``is_live``.

    The basis of current state (filter ``is_live``) and of tombstone keeping
    (the non-live rows are the keys to keep deleted).
    """
    keys = _as_list(keys)
    cols = keys + [c for c in order if c not in keys] + [deleted]
    return (newest_per_key(df.select(*cols), keys, order)
            .withColumn("is_live", is_live(deleted)))


def current_state(df: DataFrame, keys: str | Sequence[str] = "account_id",
                  order: Sequence[str] = VERSION, deleted: str = DELETED) -> DataFrame:
    """Current-state table: the newest version per key, kept only when live.

    The delete filter is applied after ranking, so a key whose newest version
    is a delete (or has a NULL flag) is absent; it never falls back to an
    older version.  All columns are returned unchanged.
    """
    return newest_per_key(df, keys, order).filter(is_live(deleted))


def max_version(df: DataFrame, key: str = "account_id", ts: str = "_ts_ms",
                position: Sequence[str] = ("_partition", "_offset")) -> DataFrame:
    """Per key: newest ``ts``, number of rows and number of distinct positions.

    Counted in two hash aggregations: first per (key, position), which
    spreads a hot key over many reducers, then per key.
    """
    position = list(position)
    per_record = (df.groupBy(key, *position)
                    .agg(F.count(F.lit(1)).alias("_copies"), F.max(ts).alias("_ts")))
    return (per_record.groupBy(key)
            .agg(F.max("_ts").alias("max_ts_ms"),
                 F.sum("_copies").alias("versions"),
                 F.count(F.lit(1)).alias("distinct_versions")))


def newest_ts_per_key(df: DataFrame, key: str | Sequence[str] = "account_id",
                      ts: str = "_ts_ms") -> DataFrame:
    """``SELECT key, max(ts) FROM df WHERE key IS NOT NULL GROUP BY key``."""
    keys = _as_list(key)
    return df.dropna(subset=keys).groupBy(*keys).agg(F.max(ts).alias(ts))


def purge_superseded(df: DataFrame, key: str | Sequence[str] = "account_id",
                     ts: str = "_ts_ms") -> DataFrame:
    """Rows whose ``ts`` equals the largest ``ts`` of their key.

    Every row tied at the maximum stays (deletes, NULL flags and copies
    included); rows with a NULL key go, as equality never matches NULL.  The
    semi join is keyed on (key, ts), so the shuffle spreads a hot key over
    its distinct timestamps instead of sending it to one task; AQE turns it
    into a broadcast join when the per-key maxima turn out small.
    """
    return (df.join(newest_ts_per_key(df, key, ts), on=[*_as_list(key), ts], how="left_semi")
            .select(*df.columns))


def purge_report(df: DataFrame, key: str = "account_id", ts: str = "_ts_ms") -> DataFrame:
    """Per key, what a purge would remove: removed_rows, kept_rows, max_ts_ms.

    Only keys with removed rows appear; the NULL key loses all its rows.
    Counted per (key, ts) first, then per key with ``max_by``.
    """
    per_ts = df.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_ts.groupBy(key).agg(
        F.sum("_n").alias("_total"),
        F.max_by("_n", ts).alias("_at_max"),
        F.max(ts).alias("max_ts_ms"))
    kept = F.when(F.col(key).isNull(), F.lit(0)).otherwise(F.col("_at_max")).cast("bigint")
    return (per_key.withColumn("kept_rows", kept)
            .withColumn("removed_rows", (F.col("_total") - F.col("kept_rows")).cast("bigint"))
            .filter(F.col("removed_rows") > 0)
            .select(key, "removed_rows", "kept_rows", "max_ts_ms"))


def late_arrivals(df: DataFrame, key: str = "account_id", ts: str = "_ts_ms",
                  partition: str = "_partition", offset: str = "_offset",
                  block_size: int = 1 << 16) -> DataFrame:
    """Records older in source time than a record of their key that arrived earlier.

    Arrival order is (partition, offset) ascending; copies of one record count
    once and NULL keys are skipped.  ``lag_ms`` = largest ``ts`` among earlier
    arrivals of the key minus the record's own ``ts``.  The running maximum is
    computed in offset blocks (see ``running_max``) so a key with a third of
    all records is not ordered in a single task.
    """
    records = (df.filter(F.col(key).isNotNull())
                 .select(key, partition, offset, ts)
                 .dropDuplicates([partition, offset]))
    with_prior = running_max(records, [key], partition, offset, ts, "_prior_max",
                             inclusive=False, block_size=block_size)
    return (with_prior.filter(F.col("_prior_max") > F.col(ts))
            .select(key, partition, offset, ts,
                    (F.col("_prior_max") - F.col(ts)).alias("lag_ms")))
