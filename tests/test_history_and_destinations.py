"""Jobs over histories, requests, conditions, destinations and topics against their SQL, and
what SQL can't show: later runs, leases and refusals."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows
from tidemark.plans import deletes, destinations, history, resnapshot, topics

CASES = [
    (resnapshot.resnapshot_existing_target, resnapshot.RESNAPSHOT_EXISTING_TARGET_SQL),
    (deletes.delete_by_topic_conditions, deletes.DELETE_BY_TOPIC_CONDITIONS_SQL),
    (history.account_history_periods, history.ACCOUNT_HISTORY_PERIODS_SQL),
    (history.documents_with_account_then, history.DOCUMENTS_WITH_ACCOUNT_THEN_SQL),
    (history.erase_deleted_accounts, history.ERASE_DELETED_ACCOUNTS_SQL),
    (destinations.load_with_sink_defaults, destinations.LOAD_WITH_SINK_DEFAULTS_SQL),
    (topics.migrate_topics, topics.MIGRATE_TOPICS_SQL),
    (topics.replication_lag, topics.REPLICATION_LAG_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, sf001, folder_name, job, sql):
    folder = os.path.join(os.path.dirname(sf001), folder_name)
    assert_same_rows(job(spark, folder), folder, sql)


VERSIONS = "account_id long, email string, _ts_ms long, _offset long, _partition int, __deleted string"


@pytest.fixture
def accounts(spark, tmp_path):
    """A folder of small account tables, made up here, and a function that writes one of them."""
    def write(name: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))

    values = "account_id long, email string, full_name string, status string, tier string, balance decimal(18,2)"
    state = values + ", _ts_ms long, _offset long, _partition int, __deleted string"
    write("account_state", [(1, "old", None, "active", None, None, 10, 0, 0, "false")], state)
    write("account_changes", [(1, "changed", None, "active", None, None, 50, 1, 0, "false"),
                              (2, None, None, None, None, None, 300, 2, 0, "true")], state)
    write("account_snapshot", [(i, f"snapshot {i}", None, "active", None, None) for i in (1, 2, 3)], values)
    write("snapshot_signals", [], "signal_id string, signal_type string, data string, requested_at timestamp")
    return str(tmp_path), lambda name, rows: write(name, rows, {"account_changes": state}.get(
        name, "signal_id string, signal_type string, data string, requested_at timestamp"))


def test_a_later_request_merges_once_and_revives_no_deleted_account(spark, accounts, tmp_path):
    folder, write = accounts
    root = str(tmp_path / "target")

    def run(snapshot_ms):
        rows = resnapshot.resnapshot_existing_target(spark, folder, root, snapshot_ms).collect()
        return {r["account_id"]: r["email"] for r in rows}

    assert run(200) == {1: "changed"}
    request = ("a", " Execute-Snapshot", '{"data-collections":["Billing.Accounts "]}', None)
    write("snapshot_signals", [request, ("b", "execute-snapshot", "{", None), ("c", "log", "{", None)])
    write("account_changes", [])  # the delete of account 2 is known from the first run only
    assert run(200) == {1: "snapshot 1", 3: "snapshot 3"}
    log = spark.read.parquet(f"{root}/signals/*")
    assert {tuple(r) for r in log.collect()} == {("a", "handled"), ("b", "malformed")}
    assert run(400) == {1: "snapshot 1", 3: "snapshot 3"}  # handled before: the source isn't read again
    write("snapshot_signals", [request, ("d", *request[1:])])
    assert run(400) == {1: "snapshot 1", 2: "snapshot 2", 3: "snapshot 3"}


def test_rows_written_after_a_delete_stay(spark):
    import datetime as dt

    rows = [(1, '{"id":1}', '{"n":1}'), (2, '{"id":1.0}', None), (3, '{"id":1}', '{"n":1}'), (4, '{"id":"1"}', None),
            (5, None, '{"n":null}'), (6, '{"id":null}', None), (7, None, '{"n":2,"m":"x"}'),
            (8, '{"id":2}', '{"__deleted":"true"}'), (9, "no key", None), (10, None, "no row")]
    records = spark.createDataFrame(
        [("t", 0, o, dt.datetime(2026, 1, 1), k and k.encode(), v and v.encode()) for o, k, v in rows],
        "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    left = deletes.delete_in_order(records, {"t": "n = id"})
    assert sorted(r["offset"] for r in left.collect()) == [3, 5]
    both = deletes.delete_in_order(records, {"t": "n = id and m = id"})
    assert sorted(r["offset"] for r in both.collect()) == [1, 3, 5, 7]
    with pytest.raises(ValueError):
        deletes.parse_condition("DELETE FROM t")


@pytest.mark.parametrize("block_ms", [1, 7, 1000])
def test_past_states_do_not_depend_on_blocks(spark, block_ms):
    from random import Random

    from tidemark.operators.periods import as_of_join, validity_periods

    rnd = Random(4)
    rows = [(rnd.choice([None, 1, 2, 2, 2]), f"e{i}", rnd.randint(0, 40), i, 0, rnd.choice(["false", "false", "true", None]))
            for i in range(120)]
    table = spark.createDataFrame(rows, VERSIONS)
    newest = {}
    for row in sorted(rows, key=lambda r: r[2:5]):
        if row[0] is not None:
            newest[row[0], row[2]] = row
    periods = {(r["account_id"], int(r["valid_from"].timestamp() * 1000)): (r["email"], r["valid_to"] and round(r["valid_to"].timestamp() * 1000))
               for r in validity_periods(table, "account_id", block_ms=block_ms).collect()}
    assert periods == {(k, t): (row[1], min((u for j, u in newest if j == k and u > t), default=None))
                       for (k, t), row in newest.items() if row[5] == "false"}
    asked = spark.range(-2, 50).selectExpr("id", "CASE WHEN id % 9 > 0 THEN id % 4 END AS who", "timestamp_millis(id) AS at")
    first = spark.createDataFrame([(2, "first"), (3, "first")], "account_id long, email string")
    found = as_of_join(asked, "who", "at", table, "account_id", ["email"], first, block_ms=block_ms).collect()
    assert len(found) == 52
    for row in found:
        known = [r for (k, t), r in newest.items() if k == row["who"] and t <= row["id"]]
        want = max(known, key=lambda r: r[2])[1] if known else "first" if row["who"] in (2, 3) else None
        assert (row["then"] and row["then"]["email"]) == want


def test_erasure_leaves_no_older_version_of_its_own(spark, accounts, tmp_path):
    from tidemark.sinks.versioned import committed_versions, write_version

    columns = "account_id long, email string, full_name string, notes string, _ts_ms long, _offset long, _partition int, __deleted string"
    rows = [(1, "a", "A", "n", 1, 1, 0, "false"), (1, None, None, "why", 2, 2, 0, "true"), (2, "b", "B", None, 1, 3, 0, "true"),
            (2, "b", "B", None, 2, 4, 0, "false"), (None, "c", "C", None, 9, 5, 0, "true")]
    root = str(tmp_path / "history")
    write_version(spark.createDataFrame(rows, columns), root)
    with pytest.warns(UserWarning, match=r"versions \[1\]"):
        found = history.erase_deleted_accounts(spark, "", "email, notes", root)
    assert {r["_offset"]: (r["email"], r["full_name"], r["notes"]) for r in found.collect()} == {
        1: (None, "A", None), 2: (None, None, None), 3: ("b", "B", None), 4: ("b", "B", None), 5: ("c", "C", None)}
    loaded = history.erase_deleted_accounts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    table = loaded.inputFiles()[0].rsplit("/", 2)[0]
    assert committed_versions(spark, table) == [2] and not os.path.exists(table.removeprefix("file://") + "/v00000001")


def test_destinations_have_defaults_that_can_be_replaced(spark, tmp_path):
    from tidemark.sinks.destinations import destination, load

    assert destination("clickhouse").hard_delete and destination("snowflake").write_mode == "append"
    assert destination("postgresql", write_mode="upsert", tasks=10).tasks == 10
    for name, options in (("mysql", {}), ("snowflake", {"write_mode": "merge"}), ("clickhouse", {"tasks": 11})):
        with pytest.raises(ValueError):
            destination(name, **options)
    target = spark.createDataFrame([(1, "a", 1, 1, 0, "false")], VERSIONS)
    changes = spark.createDataFrame([(1, "b", 2, 2, 0, "false", "new")], VERSIONS + ", note string")
    for mode in ("upsert", "append"):
        for evolution, columns in (("basic", 7), ("none", 6)):
            to = destination("databricks", write_mode=mode, schema_evolution=evolution)
            table = load(target, changes, str(tmp_path / f"{mode}_{evolution}"), to, ["account_id"])
            assert len(table.columns) == columns and table.count() == (1 if mode == "upsert" else 2)


def test_messages_that_cannot_be_decoded_are_set_aside(spark, tmp_path):
    import json

    values = [b'say "hi"\n', b"\xff", b'{"schema":{"a":1},"payload":{"b":[1,null]}}', b'{"schema":{},"payload":3}', b'{"x":1} 2', None]
    rows = spark.createDataFrame([(v,) for v in values], "value binary")

    def messages(kind, **options):
        column = topics.plain_message(topics.Encoding(kind, '{"type":"string"}'), **options)
        return [r[0] and json.loads(r[0]) for r in rows.coalesce(1).select(column).collect()]

    assert messages("text")[:2] == ['say "hi"\n', None]
    assert messages("envelope") == [None, None, {"b": [1, None]}, None, None, None]
    assert messages("envelope", with_schema=True)[2] == json.loads(values[2])
    assert messages("text", with_schema=True)[0] == {"schema": {"type": "string"}, "payload": 'say "hi"\n'}
    assert [m is None for m in messages("json")] == [True, True, False, False, True, True]


@pytest.mark.parametrize("block_size", [1, 3, 1000])
def test_running_totals_do_not_depend_on_blocks(spark, block_size):
    from tidemark.operators.ordered import running_total

    rows = [("a", -4, 2), ("a", 0, 5), ("a", 9, 1), ("b", 2, 3)]
    table = spark.createDataFrame(rows, "g string, p long, n long")
    found = {tuple(r) for r in running_total(table, ["g"], "p", "n", "up_to", "all", block_size).select("g", "p", "up_to", "all").collect()}
    assert found == {("a", -4, 2, 8), ("a", 0, 7, 8), ("a", 9, 8, 8), ("b", 2, 3, 3)}


def test_a_purge_refuses_to_run_next_to_another(spark, tmp_path):
    from tidemark.plans.accounts import purge_table
    from tidemark.sinks.lease import TableBusy, table_lease

    root = str(tmp_path / "history")
    rows = spark.createDataFrame([(1, "a", 1, 1, 0, "false"), (1, "b", 2, 2, 0, "false")], VERSIONS)
    assert [r["email"] for r in purge_table(spark, root, rows).collect()] == ["b"]
    with table_lease(spark, root), pytest.raises(TableBusy):
        purge_table(spark, root)
    assert purge_table(spark, root).count() == 1
