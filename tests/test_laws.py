"""Semantics pinned on small hand-written rows, and laws of the state
operators: order independence, replay, split batches, idempotent purge."""

from __future__ import annotations

import random
from collections import Counter

from tidemark.operators import merge, versions

SCHEMA = "account_id long, email string, _ts_ms long, _offset long, _partition int, __deleted string"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_hand_written_edge_case(spark):
    # (key, ts, offset, deleted): two versions of key 1, a keyless record, and
    # a delete and an update of key 2 at the same timestamp
    rows = [(1, "a", 10, 1, 0, "false"), (1, "b", 20, 2, 0, "false"), (None, "c", 5, 3, 0, "false"),
            (2, None, 7, 4, 0, "true"), (2, "d", 7, 5, 0, "false")]
    df = spark.createDataFrame(rows, SCHEMA)
    current = sorted(r._offset for r in versions.current_state(df).collect())
    purged = sorted(r._offset for r in versions.purge_superseded(df).collect())
    assert current == [2, 3, 5]
    assert purged == [2, 4, 5]


def test_null_flag_is_not_live_and_does_not_fall_back(spark):
    rows = [(1, "old", 1, 1, 0, "false"), (1, None, 2, 2, 0, None),
            (2, "old", 1, 3, 0, "false"), (2, None, 2, 4, 0, "true")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert versions.current_state(df).count() == 0


def _random_changes(seed: int, n: int = 200):
    rnd = random.Random(seed)
    out = []
    for off in range(n):
        key = rnd.choice([None, 1, 2, 3, 4, 5, 7, 7, 7, 7])
        flag = rnd.choice(["false", "false", "true", None])
        out.append((key, f"e{off}", rnd.randint(0, 30), off, rnd.randint(0, 2), flag))
    return out


def test_current_state_ignores_order_and_copies(spark):
    rows = _random_changes(1)
    base = _rows(versions.current_state(spark.createDataFrame(rows, SCHEMA)))
    shuffled = rows[:]
    random.Random(2).shuffle(shuffled)
    copies = shuffled + shuffled[:40]
    assert _rows(versions.current_state(spark.createDataFrame(copies, SCHEMA))) == base


def test_purge_is_idempotent_and_a_sub_multiset(spark):
    df = spark.createDataFrame(_random_changes(3) * 2, SCHEMA)
    once = versions.purge_superseded(df)
    twice = versions.purge_superseded(once)
    assert _rows(once) == _rows(twice)
    assert not (_rows(once) - _rows(df))


def test_upsert_replay_and_split_batches_agree(spark):
    target = spark.createDataFrame([(k, f"t{k}", 15, 100 + k, 0, "false") for k in (1, 2, 3, 9)],
                                   SCHEMA)
    rows = _random_changes(4)
    whole = spark.createDataFrame(rows, SCHEMA)
    for hard in (True, False):
        once = merge.upsert(target, whole, "account_id", hard_delete=hard)
        replay = merge.upsert(once, whole, "account_id", hard_delete=hard,
                              tombstones=merge.hard_delete_tombstones(target, whole) if hard else None)
        assert _rows(once) == _rows(replay)
        parts = [rows[i::3] for i in range(3)]
        random.Random(5).shuffle(parts)
        state, stones = target, None
        for part in parts:
            batch = spark.createDataFrame(part, SCHEMA)
            new_stones = merge.hard_delete_tombstones(state, batch, tombstones=stones) if hard else None
            state = merge.upsert(state, batch, "account_id", hard_delete=hard, tombstones=stones)
            state = spark.createDataFrame(state.collect(), SCHEMA)
            if hard:
                stones = spark.createDataFrame(new_stones.collect(),
                                               "account_id long, _ts_ms long, _offset long, _partition int")
        assert _rows(state) == _rows(once)


def test_late_older_change_cannot_revive_a_deleted_key(spark):
    target = spark.createDataFrame([(1, "x", 10, 1, 0, "false")], SCHEMA)
    delete = spark.createDataFrame([(1, None, 20, 2, 0, "true")], SCHEMA)
    late = spark.createDataFrame([(1, "old", 15, 3, 0, "false")], SCHEMA)
    after_delete = merge.upsert(target, delete)
    stones = merge.hard_delete_tombstones(target, delete)
    assert after_delete.count() == 0
    assert merge.upsert(after_delete, late, tombstones=stones).count() == 0
    newer = spark.createDataFrame([(1, "new", 25, 4, 0, "false")], SCHEMA)
    assert [r.email for r in merge.upsert(after_delete, newer, tombstones=stones).collect()] == ["new"]


def test_soft_delete_keeps_the_key_flagged(spark):
    target = spark.createDataFrame([(1, "x", 10, 1, 0, "false")], SCHEMA)
    delete = spark.createDataFrame([(1, None, 20, 2, 0, "true")], SCHEMA)
    out = merge.upsert(target, delete, hard_delete=False).collect()
    assert [(r.account_id, r["__deleted"]) for r in out] == [(1, "true")]


def test_delete_where_null_condition_protects(spark):
    target = spark.createDataFrame([(1, "a", 1, 1, 0, "false"), (2, None, 1, 2, 0, "false")],
                                   SCHEMA).withColumnRenamed("email", "full_name")
    deletes = spark.createDataFrame([(1, "a", 5, 3, 0, "true"), (2, None, 5, 4, 0, "true")],
                                    SCHEMA).withColumnRenamed("email", "full_name")
    left = merge.delete_where(target, deletes, ["account_id", "full_name"]).collect()
    assert [r.account_id for r in left] == [2]


def test_schema_evolution_widens_and_projects(spark):
    target = spark.createDataFrame([(1, 1.5)], "id int, x float")
    batch = spark.createDataFrame([(2, 2.5, "n")], "id long, x double, note string")
    basic = merge.evolve_schema(target, batch, "basic")
    assert [f.dataType.simpleString() for f in basic.schema.fields] == ["bigint", "double", "string"]
    assert basic.count() == 2
    none = merge.evolve_schema(target, batch, "none")
    assert none.columns == ["id", "x"]


def test_table_diff_counts_repeats_across_chunks(spark):
    a = spark.createDataFrame([(1, "x")] * 7 + [(2, None)] * 2 + [(3, "z")], "id int, v string")
    b = spark.createDataFrame([(1, "x")] * 2 + [(2, None)] * 5 + [(4, "w")], "id int, v string")
    # a chunk of 2 copies forces the chunked path for the rows repeated more than twice
    for chunk in (2, 1 << 16):
        got = Counter((r.side, r.id, r.v) for r in merge.table_diff(a, b, chunk=chunk).collect())
        assert got == Counter({("a_only", 1, "x"): 5, ("b_only", 2, None): 3,
                               ("a_only", 3, "z"): 1, ("b_only", 4, "w"): 1})
