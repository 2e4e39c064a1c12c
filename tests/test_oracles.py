"""Queries against their reference SQL, run by DuckDB over the same tables at sf0.01."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from logstrand.plans import audits, changelog, ingest, jobs

CASES = {
    "topic_scan": (ingest.topic_scan, ingest.TOPIC_SCAN_SQL),
    "changelog_scan": (ingest.changelog_scan, ingest.CHANGELOG_SCAN_SQL),
    "compact_changelog": (changelog.compact_changelog, changelog.COMPACT_CHANGELOG_SQL),
    "latest_by_key": (changelog.latest_by_key, changelog.LATEST_BY_KEY_SQL),
    "drop_unchanged_updates": (changelog.drop_unchanged_updates, changelog.DROP_UNCHANGED_UPDATES_SQL),
    "partition_offset_summary": (audits.partition_offset_summary, audits.PARTITION_OFFSET_SUMMARY_SQL),
    "late_record_report": (audits.late_record_report, audits.LATE_RECORD_REPORT_SQL),
    "key_partition_audit": (audits.key_partition_audit, audits.KEY_PARTITION_AUDIT_SQL),
    "topic_volume_by_hour": (audits.topic_volume_by_hour, audits.TOPIC_VOLUME_BY_HOUR_SQL),
    "hot_key_report": (audits.hot_key_report, audits.HOT_KEY_REPORT_SQL),
    "producer_retry_report": (audits.producer_retry_report, audits.PRODUCER_RETRY_REPORT_SQL),
    "consumer_lag_report": (audits.consumer_lag_report, audits.CONSUMER_LAG_REPORT_SQL),
    "schema_version_counts": (audits.schema_version_counts, audits.SCHEMA_VERSION_COUNTS_SQL),
    "sequence_number": (jobs.sequence_number, jobs.SEQUENCE_NUMBER_SQL),
    "start_from_timestamp": (jobs.start_from_timestamp, jobs.START_FROM_TIMESTAMP_SQL),
    "replay_from_offsets": (jobs.replay_from_offsets, jobs.REPLAY_FROM_OFFSETS_SQL),
    "subscription_resume": (jobs.subscription_resume, jobs.SUBSCRIPTION_RESUME_SQL),
    "schema_rollout_timeline": (audits.schema_rollout_timeline, audits.SCHEMA_ROLLOUT_TIMELINE_SQL),
    "consumer_group_position_history": (
        audits.consumer_group_position_history, audits.CONSUMER_GROUP_POSITION_HISTORY_SQL
    ),
    "consumer_group_stall_report": (audits.consumer_group_stall_report, audits.CONSUMER_GROUP_STALL_REPORT_SQL),
}


def canonical(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 12)
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(canonical(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf001, f)}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    fn, sql = CASES[name]
    df = fn(spark, sf001)
    expected = duck.sql(sql)
    assert df.columns == expected.columns
    assert rows_of(df.collect()) == rows_of(expected.fetchall())
