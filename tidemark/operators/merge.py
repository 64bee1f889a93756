"""Applying change batches to current-state tables, and merging feeds.

An upsert takes the target rows and the change rows of a batch as one set of
candidates per key and keeps the newest.  Done as a union followed by a top-1
per key, it is a single shuffle on the key (with map-side pre-reduction of
hot keys) instead of a full outer join plus a second pass for deletes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.versions import DELETED, VERSION, _as_list, is_live, newest_per_key

_FROM_TARGET = "_from_target"


def _candidates(target: DataFrame, changes: DataFrame, keys: list[str],
                deleted: str, tombstones: DataFrame | None,
                skip_incomplete: bool = True) -> DataFrame:
    cols = target.columns
    usable = changes
    if skip_incomplete:
        for k in keys:
            usable = usable.filter(F.col(k).isNotNull())
        usable = usable.filter(F.col(deleted).isNotNull())
    parts = [target.select(*cols).withColumn(_FROM_TARGET, F.lit(1)),
             usable.select(*cols).withColumn(_FROM_TARGET, F.lit(0))]
    if tombstones is not None:
        have = set(tombstones.columns) - {deleted}
        stones = tombstones.select(*[
            F.col(f.name) if f.name in have
            else (F.lit("true") if f.name == deleted else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields])
        parts.append(stones.withColumn(_FROM_TARGET, F.lit(0)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_batch(target: DataFrame, changes: DataFrame,
                  keys: str | Sequence[str] = "account_id", version: Sequence[str] = VERSION,
                  deleted: str = DELETED, tombstones: DataFrame | None = None,
                  skip_incomplete: bool = True) -> DataFrame:
    """The winning candidate per key when ``changes`` meet ``target``.

    Change rows with a NULL key or NULL delete flag are skipped unless
    ``skip_incomplete`` is off (then NULL keys form one group, and a NULL
    flag is a version that is not live).  Per key the
    newest of the target row, the change rows and the ``tombstones`` (key and
    version of earlier hard deletes, taking part as deletes) wins by
    ``version``; the target row wins a full tie, so an older version never
    overwrites a newer one.  The result has the target's columns plus
    ``_from_target``.  The new target (``state_of``), the new tombstones
    (``tombstones_of``) and both in one table (``mark_tombstones``) come
    from it, so a job needing several of them ranks the candidates once.
    """
    keys = _as_list(keys)
    cand = _candidates(target, changes, keys, deleted, tombstones, skip_incomplete)
    return newest_per_key(cand, keys, list(version) + [_FROM_TARGET])


def state_of(won: DataFrame, hard_delete: bool = True, deleted: str = DELETED) -> DataFrame:
    """The new target from ``resolve_batch``'s winners.

    With ``hard_delete`` a winning delete from the batch removes the key (a
    target row already flagged deleted stays as it is); without it the
    winning delete row is kept with ``__deleted='true'`` (soft delete).
    """
    if hard_delete:
        won = won.filter((F.col(_FROM_TARGET) == 1) | ~(F.col(deleted) == F.lit("true")))
    return won.drop(_FROM_TARGET)


def tombstones_of(won: DataFrame, keys: str | Sequence[str] = "account_id",
                  version: Sequence[str] = VERSION, deleted: str = DELETED) -> DataFrame:
    """Key and version of every key a hard-delete upsert removes, from
    ``resolve_batch``'s winners.  Kept next to the target so a later batch
    holding an older change of the key loses against the delete."""
    return (won.filter((F.col(_FROM_TARGET) == 0) & (F.col(deleted) == F.lit("true")))
            .select(*_as_list(keys), *version))


def mark_tombstones(won: DataFrame, flag: str = "_tombstone", deleted: str = DELETED) -> DataFrame:
    """``resolve_batch``'s winners with the deletes kept as tombstones: a
    winning delete from the batch sets ``flag`` (the target's rows carry
    their own ``flag``), so the rows are the new target plus the key and
    version of every delete it applied."""
    from_batch_delete = (F.col(_FROM_TARGET) == 0) & (F.col(deleted) == F.lit("true"))
    return won.withColumn(flag, F.col(flag) | from_batch_delete).drop(_FROM_TARGET)


def upsert(target: DataFrame, changes: DataFrame, keys: str | Sequence[str] = "account_id",
           version: Sequence[str] = VERSION, hard_delete: bool = True,
           deleted: str = DELETED, tombstones: DataFrame | None = None,
           skip_incomplete: bool = True) -> DataFrame:
    """Apply a change batch to a current-state target by key (see
    ``resolve_batch`` and ``state_of``).  The result has the target's columns."""
    return state_of(resolve_batch(target, changes, keys, version, deleted, tombstones,
                                  skip_incomplete), hard_delete, deleted)


def hard_delete_tombstones(target: DataFrame, changes: DataFrame,
                           keys: str | Sequence[str] = "account_id",
                           version: Sequence[str] = VERSION, deleted: str = DELETED,
                           tombstones: DataFrame | None = None) -> DataFrame:
    """Key and version of every key a hard-delete upsert removes (see
    ``resolve_batch`` and ``tombstones_of``)."""
    return tombstones_of(resolve_batch(target, changes, keys, version, deleted, tombstones),
                         keys, version, deleted)


def delete_where(target: DataFrame, deletes: DataFrame, on: str | Sequence[str] = "account_id",
                 deleted: str = DELETED) -> DataFrame:
    """Remove target rows that equal an incoming delete in every ``on`` column.

    An anti join on the condition columns; NULL never equals anything, so a
    NULL in a condition column protects the row.  Versions are not compared.
    """
    on = _as_list(on)
    dels = deletes.filter(F.col(deleted) == F.lit("true")).select(*on)
    for c in on:
        dels = dels.filter(F.col(c).isNotNull())
    return target.join(dels.distinct(), on=on, how="left_anti").select(*target.columns)


def merge_feed(snapshot: DataFrame, changes: DataFrame, deleted: str = DELETED) -> DataFrame:
    """Snapshot rows and change rows of one table as one feed with an op code.

    Snapshot rows become reads (``op='r'``) with version 0 and a live flag;
    change rows are ``'d'`` when their flag is 'true', else ``'u'``.  Columns
    of one side only are NULL on the other (union by name).
    """
    snap = (snapshot.withColumn("_ts_ms", F.lit(0).cast("bigint"))
            .withColumn("_offset", F.lit(0).cast("bigint"))
            .withColumn("_partition", F.lit(None).cast("int"))
            .withColumn(deleted, F.lit("false"))
            .withColumn("op", F.lit("r")))
    chg = changes.withColumn("op", F.when(F.col(deleted) == F.lit("true"), F.lit("d"))
                             .otherwise(F.lit("u")))
    return snap.unionByName(chg, allowMissingColumns=True)


def bootstrap_state(snapshot: DataFrame, changes: DataFrame,
                    keys: str | Sequence[str] = "account_id",
                    values: Sequence[str] = ("email", "full_name", "status", "tier", "balance"),
                    version: Sequence[str] = VERSION, deleted: str = DELETED) -> DataFrame:
    """First current state from a snapshot followed by changes.

    Snapshot rows are live and older than every change, so any change of a
    key beats its snapshot row; among changes the version order decides.  A
    key is kept when its winner is live; ``source`` tells where it came from.
    """
    keys = _as_list(keys)
    cols = keys + list(values)
    snap = (snapshot.select(*cols)
            .withColumn("_stage", F.lit(0))
            .withColumn("source", F.lit("snapshot")))
    for c in version:
        snap = snap.withColumn(c, F.lit(None).cast(changes.schema[c].dataType))
    snap = snap.withColumn(deleted, F.lit("false"))
    chg = (changes.select(*cols, *version, deleted)
           .withColumn("_stage", F.lit(1))
           .withColumn("source", F.lit("change")))
    won = newest_per_key(snap.unionByName(chg), keys, ["_stage", *version])
    return won.filter(is_live(deleted)).select(*cols, "source")


_WIDER = {frozenset({"int", "bigint"}): "bigint", frozenset({"smallint", "bigint"}): "bigint",
          frozenset({"tinyint", "bigint"}): "bigint", frozenset({"smallint", "int"}): "int",
          frozenset({"float", "double"}): "double"}


def evolved_type(target_type: str | None, batch_type: str | None) -> str:
    """Column type after appending: equal types stay, int widens to bigint
    and float to double, otherwise the target's type holds."""
    if target_type is None:
        return batch_type
    if batch_type is None or batch_type == target_type:
        return target_type
    return _WIDER.get(frozenset({target_type, batch_type}), target_type)


def evolved_schema(target: T.StructType, batch: T.StructType, mode: str = "basic") -> T.StructType:
    """Table schema after appending rows of ``batch`` under the mode.

    ``basic``: target columns in their order, then batch-only columns in batch
    order, all nullable, types per ``evolved_type``.  ``none``: the target
    schema only (for tables created beforehand); batch-only columns are
    dropped.
    """
    if mode not in ("basic", "none"):
        raise ValueError(f"schema evolution mode must be 'basic' or 'none', not {mode!r}")
    t_types = {f.name: f.dataType for f in target.fields}
    b_types = {f.name: f.dataType for f in batch.fields}
    if mode == "none":
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in target.fields])
    names = [f.name for f in target.fields] + [f.name for f in batch.fields if f.name not in t_types]
    fields = []
    for n in names:
        t, b = t_types.get(n), b_types.get(n)
        kind = evolved_type(t.simpleString() if t else None, b.simpleString() if b else None)
        fields.append(T.StructField(n, t if t is not None and kind == t.simpleString() else b,
                                    True))
    return T.StructType(fields)


def project_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` in the columns and types of ``schema``: missing columns are
    NULL, extra columns dropped, values cast (widening only under
    ``evolved_schema``, so no value changes)."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])


def evolve_schema(target: DataFrame, batch: DataFrame, mode: str = "basic") -> DataFrame:
    """Rows of ``target`` and ``batch`` in the schema ``evolved_schema`` gives
    (a table's rows after the append).  Row values are not changed."""
    schema = evolved_schema(target.schema, batch.schema, mode)
    return project_to(target, schema).unionByName(project_to(batch, schema))


REPEAT_CHUNK = 1 << 16


def table_diff(a: DataFrame, b: DataFrame, cols: Sequence[str] | None = None,
               chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Rows of ``a`` not in ``b`` ('a_only') and of ``b`` not in ``a`` ('b_only').

    Multiset semantics over the common columns (``EXCEPT ALL`` both ways): a
    row occurring m times in a and n in b shows max(m-n, 0) times as a_only.
    NULL equals NULL.

    Both tables go through one aggregation that counts each distinct row on
    both sides (partial counts before the shuffle, so repeats of a row are
    combined map-side).  A surplus of up to ``chunk`` copies is expanded where
    it was counted; a larger surplus (one row repeated a large share of the
    table) is cut into chunks of ``chunk`` copies, and only these chunk rows
    are shuffled so the copies are produced by many tasks instead of one.
    """
    if cols is None:
        cols = [c for c in a.columns if c in b.columns]
    cols = list(cols)
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    tagged = (a.select(*cols, one.alias("_na"), zero.alias("_nb"))
              .unionByName(b.select(*cols, zero.alias("_na"), one.alias("_nb"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_na").alias("_na"), F.sum("_nb").alias("_nb"))
    surplus = (counts.filter(F.col("_na") != F.col("_nb"))
               .select(F.when(F.col("_na") > F.col("_nb"), F.lit("a_only"))
                       .otherwise(F.lit("b_only")).alias("side"), *cols,
                       F.abs(F.col("_na") - F.col("_nb")).alias("_n")))
    size = F.lit(chunk).cast("bigint")
    small = surplus.filter(F.col("_n") <= size)
    big = (surplus.filter(F.col("_n") > size)
           .select("side", *cols, "_n",
                   F.explode(F.sequence(F.lit(0).cast("bigint"),
                                        F.floor((F.col("_n") - 1) / size).cast("bigint")))
                   .alias("_c"))
           .withColumn("_n", F.least(F.col("_n") - F.col("_c") * size, size))
           .repartition("side", *cols, "_c")
           .drop("_c"))

    def copies(df: DataFrame) -> DataFrame:
        return (df.select("side", *cols, F.explode(F.array_repeat(F.lit(True), F.col("_n").cast("int")))
                          .alias("_copy"))
                .drop("_copy"))

    return copies(small).unionByName(copies(big))
