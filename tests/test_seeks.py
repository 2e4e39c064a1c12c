"""Reading topics from a position on."""

from __future__ import annotations

import pytest

from logstrand.plans import jobs
from logstrand.sources.topics import ACCOUNT_CHANGES
from tests.helpers import long_bytes, topic_df, ts, write_tables

START = 7 * 24 * 60  # minutes from the first record's time to the start


@pytest.fixture
def unadapted(spark):
    """Small inputs planned as large ones are."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_one_topic_partition_is_read_by_many_tasks(spark, tmp_path, unadapted):
    rows = [(long_bytes(i), b"v", "crm.accounts.cdc", 0, i, ts(START + i - 100)) for i in range(1000)]
    late = (long_bytes(1), b"late", "crm.accounts.cdc", 0, 1000, ts(0))
    source = write_tables(spark, str(tmp_path), {ACCOUNT_CHANGES: topic_df(spark, [*rows, *rows[50:150], late])})
    found = jobs.start_from_timestamp(spark, source)
    assert sorted(r.offset for r in found.collect()) == list(range(100, 1001))
    sizes = found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert max(sizes) < 400
