"""Tables as of past moments, from a history that keeps every version.

An account, a topic or any other key may hold a large share of the history. The scans here
therefore run in blocks of time (``tidemark.operators.ordered``): no task gets all versions of
one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import previous_value, running_max
from tidemark.operators.versions import VERSION, is_live, newest_per_key

HOUR_MS = 3_600_000
_BEFORE_ALL_TIME = -(1 << 62)


def validity_periods(history: DataFrame, key: str, ts: str = "_ts_ms", block_ms: int = HOUR_MS) -> DataFrame:
    """The live versions of each key with ``valid_from`` and ``valid_to``.

    Of versions with one ``ts`` the newest counts. It is valid until the key's next larger
    ``ts``, or without end (NULL). A version that isn't live only ends the one before. Rows
    without a key are left out.
    """
    counted = newest_per_key(history.where(F.col(key).isNotNull()), [key, ts], VERSION)
    backwards = counted.withColumn("_back", -F.col(ts))
    followed = previous_value(backwards, [key], "_back", ts, "_next", "_followed", block_size=block_ms)
    return (followed.where(is_live())
            .withColumns({"valid_from": F.timestamp_millis(ts), "valid_to": F.timestamp_millis("_next")})
            .drop("_back", "_next", "_followed"))


def as_of_join(rows: DataFrame, key: str, at: str, history: DataFrame, history_key: str, values: Sequence[str],
               first: DataFrame | None = None, out: str = "then", block_ms: int = HOUR_MS) -> DataFrame:
    """``rows`` with ``out``: the version of their key that was the newest at the time ``at``.

    ``out`` is a struct of the version columns, ``values``, and ``from_history``; it is NULL
    if there is no such version. Rows of ``first``, a table of older values without versions,
    count where the history has none yet. Rows without a key or time get NULL.

    Rows and versions are one ordered stream per key, through which the newest version so far
    is carried. So neither a busy key nor a busy moment meets in one task, and nothing is
    multiplied as in a join on a range.
    """
    columns = [*VERSION, *values]

    def versions(table: DataFrame, from_history: bool) -> DataFrame:
        fields: list[Column] = [F.lit(from_history).alias("from_history")]
        fields += [(F.col(c) if c in table.columns else F.lit(None).cast(history.schema[c].dataType)).alias(c)
                   for c in columns]
        # a version of the same moment goes before the rows that ask for it
        place = F.col("_ts_ms") * 2000 if from_history else F.lit(_BEFORE_ALL_TIME)
        return table.where(F.col(history_key).isNotNull()).select(
            F.col(history_key).alias("_key"), place.alias("_place"), F.struct(*fields).alias("_version"))

    known = versions(history, True)
    if first is not None:
        known = known.unionByName(versions(first, False))
    asks = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = rows.where(asks).select(F.col(key).alias("_key"), (F.unix_micros(at) * 2 + 1).alias("_place"),
                                    F.struct(*rows.columns).alias("_row"))
    stream = known.unionByName(asked, allowMissingColumns=True)
    found = running_max(stream, ["_key"], None, "_place", "_version", out, block_size=2000 * block_ms)
    answered = found.where("_row IS NOT NULL").select("_row.*", out)
    return answered.unionByName(rows.where(~asks), allowMissingColumns=True)


def field_changes(history: DataFrame, key: str, columns: Sequence[str], block_ms: int = HOUR_MS) -> DataFrame:
    """One row per version and column whose value differs from that in the key's version
    before: key, version columns, ``column_name``, ``old_value`` and ``new_value`` as text, and
    ``action``.

    The values of a version that isn't live count as NULL. ``action`` is 'delete' for such a
    version, 'insert' for a live one without a live one directly before, else 'update'. Copies
    of a record count once; rows without a key are left out.
    """
    records = history.where(F.col(key).isNotNull()).dropDuplicates(["_partition", "_offset"])
    values = F.struct(is_live().alias("live"), *[F.when(is_live(), F.col(c).cast("string")).alias(c) for c in columns])
    known = previous_value(records.select(key, *VERSION, values.alias("_new")), [key], "_ts_ms", "_new", "_old", "_known",
                           block_size=block_ms, then_by=VERSION[1:])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_old")[c].alias("old_value"),
                               F.col("_new")[c].alias("new_value")) for c in columns])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    action = (F.when(~F.col("_new.live"), "delete")
              .when(F.coalesce("_old.live", F.lit(False)), "update").otherwise("insert"))
    return known.select(key, *VERSION, F.inline(changed), action.alias("action"))


def daily_totals(history: DataFrame, key: str, group: str, amount: str, first: DataFrame | None = None) -> DataFrame:
    """Per UTC day and ``group``: how many keys existed at the end of the day, and the sum of
    their ``amount`` (NULL as 0). Groups without keys are left out.

    A key counts with its newest version up to the end of the day; ``first`` holds older rows
    that count until then. Only days on which a key changed are looked at: each adds its new
    values to the totals and takes away the old ones, and the sums of these are carried on.
    """
    day = F.date_from_unix_date(F.floor(F.col("_ts_ms") / F.lit(24 * HOUR_MS)).cast("int"))
    changes = history.where(F.col(key).isNotNull()).withColumn("day", day)
    start, end = changes.agg(F.min("day"), F.max("day")).first()
    if start is None:
        return changes.select("day", group, F.lit(0).cast("bigint").alias("accounts"), F.col(amount).alias("total"))
    state = F.struct(is_live().alias("live"), F.col(group).alias("group"),
                     F.coalesce(F.col(amount), F.lit(0).cast(history.schema[amount].dataType)).alias("amount"))
    states = newest_per_key(changes, [key, "day"]).select(key, "day", state.alias("new"))
    if first is not None:
        older = first.withColumn("__deleted", F.lit("false")).select(key, F.lit(None).cast("date").alias("day"), state.alias("new"))
        states = states.unionByName(older)
    # a key has one row a day at most
    before = F.lag("new").over(Window.partitionBy(key).orderBy(F.col("day").asc_nulls_first()))
    steps = (states.withColumn("old", before)
             .select(F.coalesce("day", F.lit(start)).alias("day"), F.explode(F.array(
                 F.struct(F.lit(1).alias("sign"), F.col("new").alias("s")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("s")))).alias("step"))
             .where("step.s.live").groupBy("day", F.col("step.s.group").alias(group))
             .agg(F.sum("step.sign").alias("keys"), F.sum(F.col("step.sign") * F.col("step.s.amount")).alias("amounts")))
    days = Window.partitionBy(group).orderBy("day")
    carried = steps.select(
        group, "day", F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(end)).alias("until"),
        F.sum("keys").over(days).alias("accounts"), F.sum("amounts").over(days).alias("total"))
    return carried.where("accounts > 0").select(F.explode(F.sequence("day", "until")).alias("day"), group, "accounts", "total")
