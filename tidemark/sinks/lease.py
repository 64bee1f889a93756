"""A lease on a table, so that two runs of a scheduled job never overlap.

Leases are small numbered files next to the table. A run takes the next number, which the
storage gives to one run only, and marks it as done at the end. A lease that is neither done
nor older than its lifetime refuses other runs. Nothing is deleted, so a run that comes back
late cannot free the lease of another one.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession

from tidemark.sinks.versioned import _fs

HOUR_MS = 3_600_000
T = TypeVar("T")


class TableBusy(RuntimeError):
    """Another run holds the lease of the table."""


def _create(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists."""
    fs, jvm = _fs(spark, path)
    try:
        fs.create(jvm.org.apache.hadoop.fs.Path(path), False).close()
        return True
    except Exception:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
            return False
        raise


@contextmanager
def table_lease(spark: SparkSession, root: str, lifetime_ms: int = 24 * HOUR_MS):
    """Hold the lease of the table at ``root``; raises ``TableBusy`` if another run does.

    Storage without an exclusive create (some object stores) can't refuse two runs that
    start in the same moment; there, let the scheduler keep runs apart as well.
    """
    folder = f"{root.rstrip('/')}_leases"
    fs, jvm = _fs(spark, folder)
    base = jvm.org.apache.hadoop.fs.Path(folder)
    files = {s.getPath().getName(): s.getModificationTime() for s in fs.listStatus(base)} if fs.exists(base) else {}
    last = max((int(name) for name in files if name.isdigit()), default=0)
    open_since = files.get(f"{last:08d}")
    if open_since and f"{last:08d}.done" not in files and time.time() * 1000 - open_since < lifetime_ms:
        raise TableBusy(f"another run works on {root}")
    mine = f"{folder}/{last + 1:08d}"
    if not _create(spark, mine):
        raise TableBusy(f"another run works on {root}")
    try:
        yield
    finally:
        _create(spark, f"{mine}.done")


def run_alone(spark: SparkSession, root: str, job: Callable[[], T], retries: int = 3,
              lifetime_ms: int = 24 * HOUR_MS) -> T:
    """Run ``job`` under the lease of the table; repeat it up to ``retries`` times if it fails."""
    with table_lease(spark, root, lifetime_ms):
        for attempt in range(retries + 1):
            try:
                return job()
            except Exception:
                if attempt == retries:
                    raise
