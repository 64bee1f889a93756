"""Blocked ordered scans against a brute-force scan, with blocks small
enough that almost every step crosses a block boundary."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.ordered import previous_value, rank_in_group, running_max


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for g in ("a", "b", "c"):
        positions = rnd.sample(range(0, 200), 60)
        for p in positions:
            # made-up values, with NULLs and repeats on purpose
            v = rnd.choice([None, 1, 2, 3, 5, 8, rnd.randint(0, 100)])
            rows.append((g, p, v))
    return rows


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_blocked_scans_match_brute_force(spark, block):
    rows = _rows(block)
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    want_max, want_prev, want_rank = {}, {}, {}
    for g in ("a", "b", "c"):
        seq = sorted((p, v) for gg, p, v in rows if gg == g)
        best = None
        for i, (p, v) in enumerate(seq):
            want_max[(g, p)] = best
            if v is not None:
                best = v if best is None else max(best, v)
            want_prev[(g, p)] = (seq[i - 1][1], True) if i else (None, False)
            want_rank[(g, p)] = i
    got_max = {(r.g, r.pos): r.m for r in
               running_max(df, ["g"], None, "pos", "v", "m", inclusive=False,
                           block_size=block).collect()}
    got_prev = {(r.g, r.pos): (r.pv, r.hp) for r in
                previous_value(df, ["g"], "pos", "v", "pv", "hp", block_size=block).collect()}
    got_rank = {(r.g, r.pos): r.rk for r in
                rank_in_group(df, ["g"], "pos", "rk", block_size=block).collect()}
    assert got_max == want_max
    assert got_prev == want_prev
    assert got_rank == want_rank


def test_key_runs_with_small_blocks_match_sql(spark, sf001):
    from tests.conftest import assert_same_rows
    from tidemark.plans import records as R

    assert_same_rows(R.key_runs(spark, sf001, block_size=8), sf001, R.KEY_RUNS_SQL)


def test_late_arrivals_with_small_blocks_match_sql(spark, odd):
    from tests.conftest import assert_same_rows
    from tidemark.operators.versions import late_arrivals
    from tidemark.plans import accounts as A

    changes = spark.read.parquet(f"{odd}/account_changes.parquet")
    assert_same_rows(late_arrivals(changes, block_size=5), odd, A.LATE_ARRIVALS_SQL)


def test_idle_topics_with_small_time_blocks(spark, sf001):
    from tests.conftest import assert_same_rows
    from tidemark.operators.quality import silence_report
    from tidemark.plans import records as R
    from tidemark.sources.records import distinct_records

    recs = distinct_records(spark.read.parquet(f"{sf001}/change_records.parquet"))
    got = silence_report(recs, 3600, block_us=60_000_000)
    assert_same_rows(got, sf001, R.IDLE_TOPICS_SQL)
