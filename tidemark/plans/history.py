"""Jobs over the whole history of the accounts: the table as it was, and erasure of what must
not be kept."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.encode import to_utc
from tidemark.operators.periods import as_of_join, daily_totals, field_changes, validity_periods
from tidemark.operators.versions import newest_per_key
from tidemark.plans.accounts import KEY
from tidemark.session import checkpoint_root, work_dir
from tidemark.sinks.lease import run_alone
from tidemark.sinks.versioned import committed_versions, read_latest, remove_own_version, write_version
from tidemark.sources.tables import read_table


def account_history_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Validity periods of every account, written as a history table: the accounts as of a
    moment t are the rows with valid_from <= t and (valid_to > t or valid_to is null)."""
    changes = read_table(spark, folder, "account_changes")
    periods = validity_periods(changes, KEY).select(
        KEY, "valid_from", "valid_to", "email", "full_name", "status", "tier", "balance", "notes", "updated_at")
    root = work_dir(spark, "account_periods")
    write_version(periods, root)
    return read_latest(spark, root)


ACCOUNT_HISTORY_PERIODS_SQL = """
WITH counted AS (SELECT * FROM account_changes WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, _ts_ms ORDER BY _offset DESC, _partition DESC) = 1),
followed AS (SELECT *, lead(_ts_ms) OVER (PARTITION BY account_id ORDER BY _ts_ms) AS next FROM counted)
SELECT account_id, make_timestamptz(_ts_ms * 1000) AS valid_from, make_timestamptz(next * 1000) AS valid_to,
       email, full_name, status, tier, balance, notes, updated_at
FROM followed WHERE __deleted = 'false'
"""


def documents_with_account_then(spark: SparkSession, folder: str, zone: str = "Asia/Riyadh") -> DataFrame:
    """Each order document with its customer's account as it was when the document was made.

    ``created_local`` is wall-clock time in ``zone``. The account comes from its newest change
    up to then, or from the snapshot if it has none yet; it is missing if that change was a
    delete.
    """
    documents = read_table(spark, folder, "order_documents").select(
        "doc_id", "customer_ref", to_utc(F.col("created_local"), zone, spark.conf.get("spark.sql.session.timeZone"))
        .alias("created_utc"))
    found = as_of_join(documents, "customer_ref", "created_utc", read_table(spark, folder, "account_changes"), KEY,
                       ["__deleted", "full_name", "status", "tier"],
                       first=read_table(spark, folder, "account_snapshot").withColumn("__deleted", F.lit("false")))
    then = F.when(F.col("then.__deleted") == "false", F.col("then"))
    return found.select("doc_id", "customer_ref", "created_utc",
                        F.when(then["from_history"], "change").when(~then["from_history"], "snapshot").alias("source"),
                        *[then[c].alias(c) for c in ("full_name", "status", "tier")])


DOCUMENTS_WITH_ACCOUNT_THEN_SQL = """
WITH documents AS (SELECT doc_id, customer_ref, (created_local - INTERVAL 3 HOUR) AT TIME ZONE 'UTC' AS created_utc FROM order_documents),
found AS (SELECT d.doc_id, d.customer_ref, d.created_utc, c.* EXCLUDE (account_id), s.full_name AS s_name, s.status AS s_status,
    s.tier AS s_tier, s.account_id AS s_id
  FROM documents d
  LEFT JOIN account_changes c ON c.account_id = d.customer_ref AND make_timestamptz(c._ts_ms * 1000) <= d.created_utc
  LEFT JOIN account_snapshot s ON s.account_id = d.customer_ref AND d.created_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.doc_id ORDER BY c._ts_ms DESC NULLS LAST, c._offset DESC, c._partition DESC) = 1)
SELECT doc_id, customer_ref, created_utc,
  CASE WHEN __deleted = 'false' THEN 'change' WHEN _ts_ms IS NULL AND s_id IS NOT NULL THEN 'snapshot' END AS source,
  CASE WHEN __deleted = 'false' THEN full_name WHEN _ts_ms IS NULL THEN s_name END AS full_name,
  CASE WHEN __deleted = 'false' THEN status WHEN _ts_ms IS NULL THEN s_status END AS status,
  CASE WHEN __deleted = 'false' THEN tier WHEN _ts_ms IS NULL THEN s_tier END AS tier
FROM found
"""


def erase_deleted(history: DataFrame, key: str, personal: list[str]) -> DataFrame:
    """``history`` with the ``personal`` columns NULL in all versions of keys that are deleted
    at the source. A key whose newest version isn't a delete, and rows without a key, stay."""
    checkpoint_root(history.sparkSession)
    newest = newest_per_key(history.where(F.col(key).isNotNull()).select(key, "_ts_ms", "_offset", "_partition", "__deleted"), key)
    # written down first, so that the join can split a key with very many versions
    erased = newest.where(F.col("__deleted") == "true").select(key, F.lit(True).alias("_erased")).checkpoint()
    marked = history.join(erased, key, "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in personal else F.col(c)
                           for c in history.columns])


def erase_deleted_accounts(spark: SparkSession, folder: str, personal: str = "email, full_name, notes",
                           root: str | None = None) -> DataFrame:
    """Erase the personal data of deleted accounts from the history table.

    Readers switch to the erased table at once. Without a ``root`` the landing table is first
    stored as a history table, and that version is deleted after the erasure. At a given
    ``root`` the older versions are of earlier runs and not this run's to delete: a warning
    names them, so that the storage's owner can remove the erased data there too.
    """
    columns = [c.strip() for c in personal.split(",") if c.strip()]
    table = root or work_dir(spark, "accounts_history")

    def erase() -> None:
        stored = None if root else write_version(read_table(spark, folder, "account_changes"), table)
        erased = write_version(erase_deleted(read_latest(spark, table), KEY, columns), table)
        if stored:
            remove_own_version(spark, table, stored)
        older = [v for v in committed_versions(spark, table) if v < erased]
        if older:
            warnings.warn(f"versions {older} of the table at {table} still hold erased data", stacklevel=2)

    run_alone(spark, table, erase, retries=0)
    return read_latest(spark, table)


ERASE_DELETED_ACCOUNTS_SQL = """
WITH erased AS (SELECT account_id FROM (SELECT * FROM account_changes WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _ts_ms DESC, _offset DESC, _partition DESC) = 1)
  WHERE __deleted = 'true')
SELECT c.* REPLACE (CASE WHEN e.account_id IS NULL THEN email END AS email,
                    CASE WHEN e.account_id IS NULL THEN full_name END AS full_name,
                    CASE WHEN e.account_id IS NULL THEN notes END AS notes)
FROM account_changes c LEFT JOIN erased e ON e.account_id = c.account_id
"""


def account_audit_trail(spark: SparkSession, folder: str,
                        audited: str = "email, full_name, status, tier, balance, notes") -> DataFrame:
    """Every change to a field of an account with its old and new value, written as an audit
    table."""
    columns = [c.strip() for c in audited.split(",") if c.strip()]
    root = work_dir(spark, "account_audit")
    write_version(field_changes(read_table(spark, folder, "account_changes"), KEY, columns), root)
    return read_latest(spark, root)


ACCOUNT_AUDIT_TRAIL_SQL = """
WITH records AS (SELECT * FROM account_changes WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _partition, _offset ORDER BY _ts_ms) = 1),
fields AS (SELECT account_id, _ts_ms, _offset, _partition, coalesce(__deleted = 'false', false) AS live,
    unnest([{'n': 'email', 'v': email}, {'n': 'full_name', 'v': full_name}, {'n': 'status', 'v': status}, {'n': 'tier', 'v': tier},
            {'n': 'balance', 'v': balance::VARCHAR}, {'n': 'notes', 'v': notes}]) AS f FROM records),
followed AS (SELECT *, f.n AS column_name, CASE WHEN live THEN f.v END AS new_value, lag(CASE WHEN live THEN f.v END) OVER w AS old_value,
    lag(live) OVER w AS was_live FROM fields WINDOW w AS (PARTITION BY account_id, f.n ORDER BY _ts_ms, _offset, _partition))
SELECT account_id, _ts_ms, _offset, _partition, column_name, old_value, new_value,
  CASE WHEN NOT live THEN 'delete' WHEN was_live THEN 'update' ELSE 'insert' END AS action
FROM followed WHERE old_value IS DISTINCT FROM new_value
"""


def daily_account_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and their balances per tier at the end of every past day, written as a report
    table."""
    totals = daily_totals(read_table(spark, folder, "account_changes"), KEY, "tier", "balance",
                          first=read_table(spark, folder, "account_snapshot"))
    root = work_dir(spark, "account_totals")
    write_version(totals.select("day", "tier", "accounts", F.col("total").cast("decimal(28,2)").alias("balance_total")), root)
    return read_latest(spark, root)


DAILY_ACCOUNT_TOTALS_SQL = """
WITH changes AS (SELECT *, (make_timestamptz(_ts_ms * 1000) AT TIME ZONE 'UTC')::DATE AS day FROM account_changes WHERE account_id IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM changes),
accounts AS (SELECT account_id FROM changes UNION SELECT account_id FROM account_snapshot),
newest AS (SELECT * FROM changes QUALIFY row_number() OVER (
  PARTITION BY account_id, day ORDER BY _ts_ms DESC, _offset DESC, _partition DESC) = 1),
states AS (SELECT d.day, a.account_id, c.day AS changed, c.__deleted, c.tier, c.balance
  FROM days d CROSS JOIN accounts a LEFT JOIN newest c ON c.account_id = a.account_id AND c.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, a.account_id ORDER BY c.day DESC NULLS LAST) = 1),
living AS (SELECT day, CASE WHEN changed IS NULL THEN s.tier ELSE x.tier END AS tier,
    coalesce(CASE WHEN changed IS NULL THEN s.balance ELSE x.balance END, 0) AS balance
  FROM states x LEFT JOIN account_snapshot s ON s.account_id = x.account_id
  WHERE CASE WHEN changed IS NULL THEN s.account_id IS NOT NULL ELSE __deleted = 'false' END)
SELECT day, tier, count(*) AS accounts, sum(balance)::DECIMAL(28,2) AS balance_total FROM living GROUP BY day, tier
"""
