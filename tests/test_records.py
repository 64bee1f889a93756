"""Change-record jobs against their SQL statement, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tidemark.plans import records as R

CASES = [
    (R.land_orders_topic, R.LAND_ORDERS_TOPIC_SQL),
    (R.lenient_int64_amounts, R.LENIENT_INT64_SQL),
    (R.decode_string_topic, R.DECODE_STRING_TOPIC_SQL),
    (R.error_snippets, R.ERROR_SNIPPETS_SQL),
    (R.unwrap_envelope_topic, R.UNWRAP_ENVELOPE_SQL),
    (R.infer_topic_schema, R.INFER_TOPIC_SCHEMA_SQL),
    (R.multi_topic_current_state, R.MULTI_TOPIC_CURRENT_STATE_SQL),
    (R.land_all_source_topics, R.LAND_ALL_SOURCE_TOPICS_SQL),
    (R.key_runs, R.KEY_RUNS_SQL),
    (R.redelivery_check, R.REDELIVERY_CHECK_SQL),
    (R.idle_topics, R.IDLE_TOPICS_SQL),
    (R.static_value_field, R.STATIC_VALUE_FIELD_SQL),
    (R.select_source_tables, R.SELECT_SOURCE_TABLES_SQL),
    (R.select_topics, R.SELECT_TOPICS_SQL),
    (R.rename_topics, R.RENAME_TOPICS_SQL),
    (R.output_fields, R.OUTPUT_FIELDS_SQL),
    (R.prefix_database, R.PREFIX_DATABASE_SQL),
    (R.resolve_upsert_key, R.RESOLVE_UPSERT_KEY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_record_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_record_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
