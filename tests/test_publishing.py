"""Jobs that publish: what the topic, the echo and the dead-letter table hold, and restarts.

All records are made up for the tests.
"""

from __future__ import annotations

import pytest

from logstrand.functions.binary import long_key
from logstrand.plans import changelog, dead_letters, ingest, jobs
from logstrand.sources.registry import load_registry
from logstrand.sources.topics import ENVELOPE
from logstrand.streaming.runner import read_batches
from tests.helpers import account_v1, account_v2, long_bytes, registry_df, topic_df, ts, write_tables

TOPIC = "crm.accounts.cdc"
CHANGES = [
    (long_bytes(1), account_v1("Ada", 2**31), TOPIC, 0, 0, ts(0)),
    (long_bytes(1), account_v1("Ada", 2**31), TOPIC, 0, 0, ts(0)),
    (long_bytes(2), account_v2(None, 5), TOPIC, 0, 1, ts(1)),
    (long_bytes(2), None, TOPIC, 0, 2, ts(2)),
    (b"abcd", account_v1("short key", 1), TOPIC, 0, 3, ts(3)),
    (long_bytes(3), b"\x01junk!", TOPIC, 0, 4, ts(4)),
    (None, account_v1("no key", 1), TOPIC, 1, 5, ts(61)),
    (long_bytes(3), account_v2("Bo", 7, "x"), TOPIC, 1, 6, ts(62)),
]
NAMES = [
    (long_bytes(4), b"Cy", "crm.accounts.names", 0, 0, ts(0)),
    (b"abcd", b"Di", "crm.accounts.names", 0, 1, ts(0)),
    (None, b"Ed", "crm.accounts.names", 1, 1, ts(0)),
    (long_bytes(4), None, "crm.accounts.names", 0, 2, ts(0)),
]


@pytest.fixture
def folder(spark, tmp_path):
    tables = {"account_changes": topic_df(spark, CHANGES), "long_key_records": topic_df(spark, NAMES)}
    return write_tables(spark, str(tmp_path / "tables"), tables | {"schema_registry": registry_df(spark)})


@pytest.fixture
def runs(tmp_path, monkeypatch):
    """Run folders by their plain names."""
    for module in (dead_letters, jobs):
        monkeypatch.setattr(module, "new_run_dir", lambda spark, name: str(tmp_path / "runs" / name))
    return tmp_path / "runs"


def reasons(spark, path):
    return {r.offset: r.reason for r in spark.read.parquet(str(path)).collect()}


@pytest.mark.parametrize(
    ("job", "name", "good", "bad"),
    [
        (ingest.changelog_scan, "changelog-scan", {0, 1, 2, 4, 6}, {3: "key_size", 5: "null_key"}),
        (ingest.long_topic_ingest, "long-topic", {0, 1, 2}, {1: "key_size"}),
        (ingest.framed_topic_ingest, "framed-topic", {0, 1, 3, 5, 6}, {4: "magic_byte"}),
        (ingest.typed_topic_publish, "typed-publish", {0, 3, 5, 6}, {1: "null_field"}),
        (ingest.remap_record, "remap-record", {0, 3, 5, 6}, {1: "null_field"}),
        (ingest.map_values, "map-values", {0, 2, 6}, {1: "null_field", 4: "magic_byte"}),
    ],
)
def test_bad_records_are_stored(spark, folder, runs, job, name, good, bad):
    assert {r.offset for r in job(spark, folder).collect()} == good
    assert reasons(spark, runs / name / "quarantine") == bad


def test_remapped_changes_are_published(spark, folder, runs):
    rows = {r.offset: (r.key, r.id, r.name, r.counter) for r in jobs.remap_account_changelog(spark, folder).collect()}
    assert rows == {0: (1, 1, "Ada", -(2**31)), 2: (2, None, None, None), 6: (3, 2, "Bo", 7)}
    run = runs / "remap-accounts"
    assert spark.read.parquet(str(run / "topic")).count() == 3
    echo = [r.value for r in spark.read.text(str(run / "echo")).collect()]
    assert sorted(echo) == [" counter= -2147483648", " counter= 7", "name= Ada", "name= Bo"]
    assert reasons(spark, run / "quarantine") == {1: "null_field", 3: "key_size", 4: "magic_byte", 5: "null_key"}


def test_numbered_names_are_published(spark, folder, runs):
    rows = sorted((r.counter, r.key, r.name) for r in jobs.number_names_to_avro(spark, folder).collect())
    assert rows == [(1, 4, "Cy"), (2, None, "Ed")]
    assert reasons(spark, runs / "number-names" / "quarantine") == {1: "key_size", 2: "null_value"}


def test_streams_go_on_after_a_restart(spark, tmp_path):
    registry = load_registry(registry_df(spark))
    source, run = str(tmp_path / "source"), str(tmp_path / "run")
    for part in (CHANGES[:5], CHANGES[5:]):
        topic_df(spark, part).coalesce(1).write.mode("append").parquet(source)
        jobs.run_remap_stream(spark, spark.readStream.schema(ENVELOPE).parquet(source), registry, f"{run}/remap")
        jobs.run_suffix_long_stream(spark.readStream.schema(ENVELOPE).parquet(source), f"{run}/suffix")
    echo = [r.value for r in spark.read.text(f"{run}/remap/echo").collect() if r.value.startswith("name")]
    assert sorted(echo) == ["name= Ada", "name= Bo"]
    assert spark.read.parquet(f"{run}/remap/sequence/batch_id=1").first().end_count == 2
    keys = read_batches(spark, f"{run}/suffix/topic").select(long_key("key").alias("key"), "offset").collect()
    assert sorted((r.offset, r.key) for r in keys) == [(0, 1), (1, 2), (2, 2), (4, 3), (5, None), (6, 3)]


def test_streamed_results_of_the_account_topic(spark, folder):
    counts = {(r.account, r.window_start.hour): r["count"] for r in jobs.hourly_change_counts_publish(spark, folder).collect()}
    assert sorted(counts.values()) == [1, 1, 1, 2]
    assert [(r.key, r.name) for r in changelog.merge_changelog_into_table(spark, folder).orderBy("key").collect()] == [
        (1, "Ada"), (3, "Bo"),
    ]


def test_empty_topics(spark, tmp_path):
    tables = {"account_changes": topic_df(spark, []), "schema_registry": registry_df(spark)}
    empty = write_tables(spark, str(tmp_path / "tables"), tables)
    for job in (changelog.compact_changelog, ingest.split_by_schema_version, jobs.remap_account_changelog):
        assert job(spark, empty).count() == 0
