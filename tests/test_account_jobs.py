"""Value jumps, activity sessions and repartitioning against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logstrand.functions.binary import utf8_text
from logstrand.functions.partitioner import key_partition, murmur2
from logstrand.operators.medians import lower_medians
from logstrand.operators.ordering import number_rows
from logstrand.plans import accounts as acc
from logstrand.plans import jumps, repartition, sessions
from logstrand.sources.commits import group_positions
from logstrand.sources.topics import ACCOUNT_CHANGES, LONG_KEY_RECORDS, NOTES_TOPIC, TEXT_RECORDS, read_records, read_topic
from logstrand.streaming.runner import read_batches
from tests.helpers import COMMITS_DDL, topic_df, ts
from tests.test_states import account_of


def plain_murmur2(key: bytes) -> int:
    m, low = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(key)
    whole = len(key) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(key[i : i + 4], "little") * m & low
        h = (h * m & low) ^ ((k ^ k >> 24) * m & low)
    if len(key) > whole:
        h = (h ^ int.from_bytes(key[whole:], "little")) * m & low
    h = (h ^ h >> 13) * m & low
    return h ^ h >> 15


def test_key_hashes(spark):
    r = random.Random(4)
    keys = [b"abc", b"", None, *(r.randbytes(n) for n in range(1, 21)), b"\xff" * 8, bytes(8)]
    rows = spark.createDataFrame(list(enumerate(keys)), "i int, k binary").orderBy("i")
    got = rows.select(murmur2("k").alias("h"), key_partition("k", 24).alias("p")).collect()
    assert got[0].h & 0x7FFFFFFF == 479470107
    assert [x.h for x in got] == [None if k is None else plain_murmur2(k) for k in keys]
    assert [x.p for x in got] == [None if k is None else (plain_murmur2(k) & 0x7FFFFFFF) % 24 for k in keys]


def test_medians_equal_sorting(spark):
    r = random.Random(5)
    rows = [("hot", r.choice([0, 7, r.randrange(1 << 20), r.randrange(1 << 64)])) for _ in range(999)]
    rows += [("two", (1 << 64) - 1), ("two", (1 << 64) - 2), ("one", 0), ("none", None), ("ties", 5), ("ties", 5), ("ties", 9)]
    df = spark.createDataFrame([(k, None if v is None else str(v)) for k, v in rows], "k string, v string")
    got = lower_medians(df.select("k", F.col("v").cast("decimal(20,0)").alias("v")), ["k"], "v").collect()
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    assert {x.k: int(x["median"]) for x in got} == {k: sorted(v)[(len(v) - 1) // 2] for k, v in groups.items()}


def test_groups_are_numbered_apart(spark):
    r = random.Random(6)
    rows = [(r.choice("aaab"), o, p) for o in r.sample(range(1000), 200) for p in range(2)]
    df = spark.createDataFrame(rows, "g string, offset long, p int")
    got = number_rows(df, ["offset", "p"], "n", start=0, width=16, group_cols=["g"]).collect()
    for g in "ab":
        own = sorted((o, p) for k, o, p in rows if k == g)
        assert sorted((x.n, x.offset, x.p) for x in got if x.g == g) == [(i, *row) for i, row in enumerate(own)]


def plain_jumps(rows, factor=100):
    by_account = defaultdict(list)
    for r in rows:
        by_account[r[2]].append((r[1], r[0], r[3]))
    out = set()
    for account, own in by_account.items():
        own.sort()
        steps = [(p, o, before[2], v, v - before[2]) for before, (o, p, v) in zip(own, own[1:])]
        if steps:
            typical = sorted(abs(s[4]) for s in steps)[(len(steps) - 1) // 2]
            out |= {(p, o, account, old, v, j, typical) for p, o, old, v, j in steps if abs(j) > factor * typical}
    return out


def plain(rows):
    return [tuple(int(x) for x in r) for r in rows]


def test_jumps_beyond_64_bits_and_steady_accounts(spark):
    top, bottom = (1 << 63) - 1, -(1 << 63)
    values = {1: [0, 1, 2, 3, 104, 205, 206], 2: [bottom, top, top, top], 3: [5], 4: [9, 9, 9, 10], 5: [0, 100, 200]}
    rows = [(o % 2, o * 70_000, a, v) for a, own in values.items() for o, v in enumerate(own)]
    got = plain(jumps.value_jumps(spark.createDataFrame(rows, "partition int, offset long, account long, val2 long")).collect())
    assert set(got) == plain_jumps(rows) and len(got) == len(set(got))
    assert {g[2] for g in got} == {1, 2, 4}


def test_jumps_of_the_changelog(spark, sf0001):
    changes = acc.keyed(acc.account_changes(spark, sf0001)).where(acc.is_decoded() & F.col("record.val2").isNotNull())
    expected = plain_jumps(changes.select("partition", "offset", "account", "record.val2").collect())
    got = plain(jumps.account_value_jumps(spark, sf0001).collect())
    assert expected and len(got) == len(expected) and set(got) == expected


def plain_sessions(rows):
    """Sessions of (account, timestamp, kind) rows."""
    by_account = defaultdict(list)
    for account, at, kind in rows:
        by_account[account].append((at, kind))
    out = []
    for account, own in by_account.items():
        last = None
        for at, kind in sorted(own):
            if last is None or at - last > dt.timedelta(minutes=30):
                out.append([account, at, at, 0, 0, 0])
            out[-1][2] = last = at
            out[-1][3 + sessions.KINDS.index(kind)] += 1
    return sorted(map(tuple, out))


def test_sessions_of_the_topics(spark, sf0001):
    rows = []
    for table, kind in ((ACCOUNT_CHANGES, "changes"), (LONG_KEY_RECORDS, "names")):
        for r in read_records(spark, sf0001, table, columns=["key", "timestamp"]).collect():
            if r.key is not None and len(r.key) == 8:
                rows.append((int.from_bytes(r.key, "big", signed=True), r.timestamp, kind))
    texts = read_records(spark, sf0001, TEXT_RECORDS, topic=NOTES_TOPIC, columns={"k": utf8_text("key"), "timestamp": F.col("timestamp")})
    rows += [(account_of(r.k), r.timestamp, "notes") for r in texts.collect() if account_of(r.k) is not None]
    got = sessions.account_activity_sessions(spark, sf0001)
    assert got.columns == ["account", "started", "ended", *sessions.KINDS]
    assert sorted(map(tuple, got.collect())) == plain_sessions(rows)


def test_late_records_merge_sessions(spark, tmp_path):
    key = (7).to_bytes(8, "big")
    record = lambda offset, minute: (key, None, "t", 0, offset, ts(minute))
    batches = [[record(0, 0), record(1, 60), record(2, 90), record(3, 120.001)], [record(4, 30), record(1, 60)]]
    source, run = str(tmp_path / "in"), str(tmp_path / "run")
    seen = []
    for batch in batches:
        topic_df(spark, batch).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(topic_df(spark, batch).schema).parquet(source)
        nothing = stream.where("false")
        sessions.run_sessions_stream(sessions.activity(stream, nothing, nothing), run)
        found = sessions.merged_sessions(read_batches(spark, f"{run}/slots")).orderBy("started").collect()
        seen.append([(r.started - found[0].started, r.changes) for r in found])
    minutes = lambda m: dt.timedelta(minutes=m)
    assert seen[0] == [(minutes(0), 1), (minutes(60), 2), (minutes(120.001), 1)]
    assert seen[1] == [(minutes(0), 4), (minutes(120.001), 1)]


@pytest.fixture(scope="module")
def moved(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("repartitioned"))
    return folder, repartition.repartition_topic(spark, sf0001, folder).collect()


def test_records_keep_their_order_in_new_partitions(spark, sf0001, moved):
    old = read_records(spark, sf0001, ACCOUNT_CHANGES).collect()
    place = lambda r: r.partition % 24 if r.key is None else (plain_murmur2(bytes(r.key)) & 0x7FFFFFFF) % 24
    expected, counts = {}, defaultdict(int)
    for r in sorted(old, key=lambda r: (r.offset, r.partition)):
        p = place(r)
        expected[r.partition, r.offset] = (p, counts[p], r.key, r.value, r.timestamp)
        counts[p] += 1
    assert len(moved[1]) == len(old)
    assert {(r.old_partition, r.old_offset): (r.partition, r.offset, r.key, r.value, r.timestamp) for r in moved[1]} == expected
    assert read_topic(spark, moved[0], ACCOUNT_CHANGES).count() == len(old)


def test_groups_skip_no_unread_record(spark, sf0001, moved):
    commits = spark.read.parquet(f"{sf0001}/consumer_commits.parquet")
    old = {(r.group_id, r.partition): r.position for r in group_positions(commits, topic="crm.accounts.cdc").collect()}
    ends, unread = defaultdict(int), {}
    for r in moved[1]:
        ends[r.partition] = max(ends[r.partition], r.offset + 1)
        for group in {g for g, _ in old}:
            if r.old_offset >= old.get((group, r.old_partition), float("inf")):
                unread[group, r.partition] = min(unread.get((group, r.partition), r.offset), r.offset)
    expected = {(g, p): unread.get((g, p), ends[p]) for g, _ in old for p in range(24)}
    stored = spark.read.parquet(f"{moved[0]}/consumer_commits.parquet")
    assert {(r.group_id, r.partition): r.committed_offset for r in stored.collect()} == expected and expected
    assert set(stored.columns) == {c.split()[0] for c in COMMITS_DDL.split(", ")}
