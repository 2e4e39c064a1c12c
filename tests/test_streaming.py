"""Stream jobs: several micro-batches, a restart from the checkpoint, and replayed batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logstrand.functions.avro import parse_schema
from logstrand.operators import changelog as cl
from logstrand.plans import jobs
from logstrand.plans.accounts import decode_accounts
from logstrand.sources.registry import load_registry
from logstrand.sources.topics import ENVELOPE
from logstrand.streaming.merge import merge_batch, read_current
from logstrand.streaming.runner import SequenceStore, read_batches
from tests.helpers import NAME_COUNTER, account_v1, long_bytes, registry_df, topic_df, ts


def land_file(spark, folder: str, name: str, rows) -> None:
    topic_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def names_rows(start: int, n: int, partitions: int = 3):
    return [
        (long_bytes(i % 7), f"name-{i}".encode() if i % 11 else None, "crm.accounts.names", i % partitions, i, ts(i))
        for i in range(start, start + n)
    ]


def test_numbering_continues_across_restarts_and_replays(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    schema = parse_schema(NAME_COUNTER)
    land_file(spark, src, "part-a", names_rows(0, 40))
    stream = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(src)
    jobs.run_number_names_stream(spark, stream, schema, run)
    land_file(spark, src, "part-b", names_rows(40, 30))
    jobs.run_number_names_stream(spark, spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(src),
                                 schema, run)
    out = read_batches(spark, f"{run}/topic").select("offset", "seq").collect()
    good = [i for i in range(70) if i % 11]
    assert sorted(r.seq for r in out) == list(range(1, len(good) + 1))
    assert [r.offset for r in sorted(out, key=lambda r: r.seq)] == good
    # Replaying a batch gives it the numbers it had.
    store = SequenceStore(spark, f"{run}/sequence")
    before = {r.offset: r.seq for r in spark.read.parquet(f"{run}/topic/batch_id=1").collect()}
    batch = topic_df(spark, names_rows(40, 30))
    jobs.numbered_batch(spark, batch, 1, schema, store, f"{run}/topic", f"{run}/echo", f"{run}/quarantine")
    after = {r.offset: r.seq for r in spark.read.parquet(f"{run}/topic/batch_id=1").collect()}
    assert before == after
    echo = spark.read.text(f"{run}/echo").collect()
    assert any(r.value.startswith("name= name-1") for r in echo)
    assert spark.read.parquet(f"{run}/quarantine").count() == 70 - len(good)


def account_rows():
    rows = []
    for i in range(60):
        key = long_bytes(i % 5)
        value = None if i % 9 == 4 else account_v1(f"n{i}", i * 1000)
        rows.append((key, value, "crm.accounts.cdc", i % 2, i, ts(i)))
    return rows


def test_merge_is_independent_of_batch_boundaries_and_replays(spark, tmp_path):
    registry = load_registry(registry_df(spark))
    changes = decode_accounts(topic_df(spark, account_rows()), registry).select(
        F.col("account").alias("key"), F.col("record.name").alias("name"), F.col("record.val2").alias("val2"),
        "offset", "partition", "timestamp", F.col("value").isNull().alias("is_delete"),
    )
    expected = cl.live_latest(changes.withColumn("value", F.when(~F.col("is_delete"), F.lit(1))), ["key"], ["name", "val2", "offset"])
    table = str(tmp_path / "table")
    for batch_id, (lo, hi) in enumerate([(40, 60), (0, 25), (25, 40)]):
        part = changes.filter((F.col("offset") >= lo) & (F.col("offset") < hi))
        merge_batch(spark, part, batch_id, table, ["key"], ["name", "val2", "timestamp"])
    merge_batch(spark, changes.filter(F.col("offset") < 25), 1, table, ["key"], ["name", "val2", "timestamp"])
    merge_batch(spark, changes.filter((F.col("offset") >= 25) & (F.col("offset") < 40)), 2, table, ["key"],
                ["name", "val2", "timestamp"])
    got = read_current(spark, table).select("key", "name", "val2", "offset")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select("key", "name", "val2", "offset").collect()))


def test_suffix_stream_fans_out_once_per_batch(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    rows = [(b"acct-1", b"ciao\r\n", "web.notes.in", 0, i, ts(i)) for i in range(5)]
    rows.append((None, None, "web.notes.in", 1, 9, ts(9)))
    land_file(spark, src, "part-a", rows)
    for _ in range(2):
        stream = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(src)
        jobs.run_suffix_text_stream(stream, f"{run}/topic", f"{run}/text", f"{run}/checkpoint")
    topic = read_batches(spark, f"{run}/topic").collect()
    text = spark.read.text(f"{run}/text", wholetext=False).collect()
    assert len(topic) == 6
    values = sorted(bytes(r.value).decode() for r in topic)
    assert values == sorted(["ciao\r\naggiuntina"] * 5 + ["nullaggiuntina"])
    assert sum(1 for r in text if r.value.endswith("aggiuntina")) == 6


def test_stream_runners_for_latest_numbers_counts_and_merge(spark, tmp_path):
    from logstrand.plans import changelog
    from logstrand.streaming.merge import read_current
    from tests.helpers import write_tables

    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    rows = account_rows()
    land_file(spark, src, "part-a", rows[:30])
    land_file(spark, src, "part-b", rows[30:] + rows[:3])

    def stream():
        return spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").option(
            "maxFilesPerTrigger", 1).parquet(src)

    # Latest change per key: the last update emitted for each key equals the batch result.
    jobs.run_latest_by_key_stream(stream(), f"{run}/latest", f"{run}/ck-latest")
    updates = spark.read.parquet(f"{run}/latest").collect()
    last = {}
    for r in sorted(updates, key=lambda r: r.batch_id):
        last[r.key] = r
    folder = write_tables(spark, str(tmp_path / "tables"), {"account_changes": topic_df(spark, rows)})
    batch = {r.key: r.offset for r in changelog.latest_by_key(spark, folder).collect()}
    assert {k: r.offset for k, r in last.items() if r.value is not None} == batch
    assert all(r.value is None for k, r in last.items() if k not in batch)

    # Numbers across two batches: 1..N in offset order, landing copies counted once.
    jobs.run_sequence_stream(spark, stream(), f"{run}/seq")
    nums = spark.read.parquet(f"{run}/seq/numbers").collect()
    assert sorted(r.seq for r in nums) == list(range(1, 61))
    assert [r.offset for r in sorted(nums, key=lambda r: r.seq)] == list(range(60))

    # Hourly counts: the last update published per window is its final count.
    jobs.run_hourly_counts_stream(stream(), f"{run}/hourly", f"{run}/ck-hourly")
    pub = spark.read.parquet(f"{run}/hourly").collect()
    final = {}
    for r in sorted(pub, key=lambda r: r.batch_id):
        final[(r.account, r.window_start)] = r["count"]
    want = {(r.account, r.window_start): r["count"] for r in jobs.hourly_change_counts_publish(spark, folder).collect()}
    assert final == want

    # Merge stream: the table ends as the latest good change per key.
    registry = load_registry(registry_df(spark))
    jobs.run_merge_stream(spark, stream(), registry, f"{run}/table", f"{run}/ck-merge")
    got = sorted((r.key, r.name, r.val2) for r in read_current(spark, f"{run}/table").collect())
    want = sorted((r.key, r.name, r.val2) for r in changelog.current_accounts(spark, write_tables(
        spark, str(tmp_path / "tables2"), {"account_changes": topic_df(spark, rows), "schema_registry": registry_df(spark)}
    )).collect())
    assert got == want
