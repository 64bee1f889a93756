"""Derived tables: the user's SQL runs once per table, and its tables follow later records."""

from __future__ import annotations

import json
import os

import pytest
from tidemark.sinks import lease


def test_runs_under_a_lease_do_not_overlap_and_are_repeated(spark, tmp_path):
    root, tries = str(tmp_path / "table"), []

    def fail_twice():
        with pytest.raises(lease.TableBusy):
            lease.run_alone(spark, root, list)
        tries.append(1)
        if len(tries) < 3:
            raise ValueError("not yet")
        return "done"

    assert lease.run_alone(spark, root, fail_twice) == "done" and len(tries) == 3
    with pytest.raises(ZeroDivisionError):
        lease.run_alone(spark, root, lambda: tries.append(1) or 1 // 0, retries=1)
    assert len(tries) == 5 and lease.run_alone(spark, root, lambda: 7) == 7
    with lease.table_lease(spark, root):  # a run that never came back holds it for its lifetime only
        assert lease.run_alone(spark, root, lambda: 8, lifetime_ms=0) == 8
