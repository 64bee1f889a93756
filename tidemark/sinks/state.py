"""Current-state tables kept as versioned folders, with their tombstones.

A hard-delete target keeps the deletes it applied as tombstone rows in the
table itself: the delete's row with ``_tombstone`` true, so its key and
version take part in the next batch and a later, older change of the key
loses against it.  Each new version is one write of the ranked winners,
tombstones included, and readers skip the tombstones (``read_state``).
A soft-delete target needs no tombstones: its deleted keys stay as rows
flagged ``__deleted='true'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import mark_tombstones, resolve_batch, state_of
from tidemark.operators.versions import VERSION
from tidemark.sinks.versioned import read_latest, write_version

TOMBSTONE = "_tombstone"


def write_upsert(target: DataFrame, changes: DataFrame, root: str, keys: Sequence[str],
                 hard_delete: bool = True, version: int | None = None, replace: bool = False,
                 skip_incomplete: bool = True) -> int:
    """Apply ``changes`` to ``target`` (a stored version, tombstones
    included, or a plain table) and write the result as a new version of the
    table at ``root``; return the version written."""
    if not hard_delete:
        won = resolve_batch(target, changes, list(keys), VERSION, skip_incomplete=skip_incomplete)
        return write_version(state_of(won, hard_delete=False), root, version, replace=replace)
    stored = target if TOMBSTONE in target.columns else target.withColumn(TOMBSTONE, F.lit(False))
    won = resolve_batch(stored, changes.withColumn(TOMBSTONE, F.lit(False)), list(keys), VERSION,
                        skip_incomplete=skip_incomplete)
    return write_version(mark_tombstones(won, TOMBSTONE), root, version, replace=replace)


def without_tombstones(stored: DataFrame) -> DataFrame:
    """The current-state rows of a stored version."""
    if TOMBSTONE not in stored.columns:
        return stored
    return stored.filter(~F.col(TOMBSTONE)).drop(TOMBSTONE)


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed current-state table at ``root``."""
    stored = read_latest(spark, root)
    return None if stored is None else without_tombstones(stored)


def read_tombstones(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """Key and version of the deletes the table at ``root`` keeps."""
    stored = read_latest(spark, root)
    if stored is None or TOMBSTONE not in stored.columns:
        return None
    return stored.filter(F.col(TOMBSTONE)).select(*keys, *VERSION)
