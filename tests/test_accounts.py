"""Account jobs against their SQL statement, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tidemark.plans import accounts as A

CASES = [
    (A.current_state_refresh, A.CURRENT_STATE_REFRESH_SQL),
    (A.latest_version_per_key, A.LATEST_VERSION_PER_KEY_SQL),
    (A.max_version, A.MAX_VERSION_SQL),
    (A.purge_superseded_versions, A.PURGE_SUPERSEDED_VERSIONS_SQL),
    (A.purge_candidates, A.PURGE_CANDIDATES_SQL),
    (A.maintenance_cycle, A.MAINTENANCE_CYCLE_SQL),
    (A.upsert_hard_delete, A.UPSERT_HARD_DELETE_SQL),
    (A.upsert_soft_delete, A.UPSERT_SOFT_DELETE_SQL),
    (A.delete_where_columns, A.DELETE_WHERE_COLUMNS_SQL),
    (A.merge_feed, A.MERGE_FEED_SQL),
    (A.bootstrap_current_state, A.BOOTSTRAP_CURRENT_STATE_SQL),
    (A.incremental_snapshot_merge, A.INCREMENTAL_SNAPSHOT_MERGE_SQL),
    (A.schema_evolution_append, A.SCHEMA_EVOLUTION_APPEND_SQL),
    (A.table_diff, A.TABLE_DIFF_SQL),
    (A.late_arrivals, A.LATE_ARRIVALS_SQL),
    (A.dedupe_qa_report, A.DEDUPE_QA_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_account_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_account_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
