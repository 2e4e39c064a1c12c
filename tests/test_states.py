"""Account states at given times against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logstrand.functions.binary import utf8_text
from logstrand.operators.asof import state_at
from logstrand.plans import accounts as acc
from logstrand.plans import changelog, notes
from logstrand.sources.topics import NOTES_TOPIC, TEXT_RECORDS, read_records
from tests.helpers import account_v1, long_bytes, registry_df, topic_df, ts, write_tables


@pytest.mark.parametrize("many", [0, 100, 10_000])
def test_state_at_equals_a_full_search(spark, many):
    r = random.Random(2)
    # Offsets and times disagree, many times are equal, and one key holds most rows.
    key = lambda: r.choice([1, 1, 1, 1, 2, 3, None])
    changes = [(key(), ts(r.randrange(300)), o, r.choice("ab")) for o in range(400)]
    facts = [(key(), ts(r.randrange(-5, 310)), i) for i in range(300)]
    got = state_at(
        spark.createDataFrame(facts, "k int, timestamp timestamp, id int"),
        spark.createDataFrame(changes, "k int, timestamp timestamp, offset long, v string"),
        "k", ["offset"], ["v"], span=1_200_000_000, many=many,
    )
    expected = {}
    for k, at, i in facts:
        expected[i] = max(((o, v) for c, t, o, v in changes if k is not None and c == k and t <= at), default=None)
    assert {r.id: r.state and tuple(r.state) for r in got.collect()} == expected


def decoded(spark, folder):
    rows = acc.keyed(acc.account_changes(spark, folder)).where(~acc.is_bad())
    return rows.select("account", "timestamp", "offset", "partition", "record", F.col("value").isNull().alias("gone")).collect()


def test_daily_totals_equal_a_snapshot_of_each_day(spark, sf0001):
    changes = decoded(spark, sf0001)
    expected = set()
    for day in {c.timestamp.date() for c in changes}:
        last = {}
        for c in changes:
            if c.timestamp.date() <= day:
                last[c.account] = max(last.get(c.account, c), c, key=lambda c: (c.offset, c.partition))
        totals = defaultdict(lambda: [0, 0])
        for c in last.values():
            if not c.gone:
                totals[c.record.segment][0] += 1
                totals[c.record.segment][1] += c.record.val2 or 0
        expected |= {(day, segment, n, total) for segment, (n, total) in totals.items()}
    got = changelog.daily_segment_totals(spark, sf0001)
    assert got.schema["total"].dataType.simpleString() == "decimal(38,0)"
    assert sorted(map(repr, ((r.day, r.segment, r.accounts, int(r.total)) for r in got.collect()))) == sorted(map(repr, expected))


def account_of(key: str | None):
    found = re.fullmatch("(?:acct-|kunde-ø)(-?[0-9]+)", (key or "").strip(" ").lower())
    return int(found[1]) if found else None


def test_text_keys(spark):
    keys = ["acct-12", " ACCT-12 ", "KUNDE-Ø-7", "kunde-ø007", "acct-", "acct-1\n", "acct-1 2", "acct-99999999999999999999", "sess-1", None]
    rows = spark.createDataFrame([(i, k and k.encode()) for i, k in enumerate(keys)], "i int, k binary")
    got = [r.a for r in rows.orderBy("i").select(notes.text_account("k").alias("a")).collect()]
    assert got == [12, 12, -7, 7, None, None, None, None, None, None]


def written_notes(spark, folder):
    rows = read_records(spark, folder, TEXT_RECORDS, topic=NOTES_TOPIC)
    rows = rows.select("partition", "offset", "timestamp", utf8_text("key").alias("key"), utf8_text("value").alias("text")).collect()
    return [(r, account_of(r.key)) for r in rows]


def test_notes_carry_the_account_of_their_time(spark, sf0001):
    by_account = defaultdict(list)
    for c in decoded(spark, sf0001):
        by_account[c.account].append(c)
    expected = set()
    for note, account in written_notes(spark, sf0001):
        known = [c for c in by_account[account] if c.timestamp <= note.timestamp]
        state = max(known, key=lambda c: (c.offset, c.partition), default=None)
        found = (None,) * 3 if state is None or state.gone else (state.offset, state.record.name, state.record.val2)
        expected.add((note.partition, note.offset, note.timestamp, account, note.text, *found))
    got = notes.enrich_notes_with_accounts(spark, sf0001).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_notes_of_odd_records(spark, tmp_path):
    # Notes and changes made up for this test.
    topic, cdc = NOTES_TOPIC, "crm.accounts.cdc"
    rows = [
        (b"acct-1", b"early", topic, 0, 0, ts(-1)), (b"acct-1", None, topic, 0, 1, ts(1)), (b"ACCT-1 ", b"\xff", topic, 1, 1, ts(9)),
        (None, b"no key", topic, 0, 2, ts(9)), (b"acct-2", b"gone", topic, 0, 3, ts(9)), (b"acct-9", b"unknown", topic, 0, 4, ts(9)),
    ]
    changes = [
        (long_bytes(1), account_v1("Ada", 5), cdc, 0, 7, ts(1)), (long_bytes(1), b"bad", cdc, 0, 9, ts(2)),
        (long_bytes(1), account_v1("Old", 4), cdc, 1, 6, ts(3)), (long_bytes(2), account_v1("Bo", 1), cdc, 0, 1, ts(0)),
        (long_bytes(2), None, cdc, 0, 2, ts(1)), (None, account_v1("x", 1), cdc, 0, 3, ts(0)), (b"", None, cdc, 0, 4, ts(0)),
    ]
    folder = write_tables(spark, str(tmp_path), {
        "text_records": topic_df(spark, rows * 2), "account_changes": topic_df(spark, changes * 2), "schema_registry": registry_df(spark),
    })
    got = notes.enrich_notes_with_accounts(spark, folder).select("partition", "offset", "account", "text", "change_offset", "name", "val2")
    assert sorted(map(tuple, got.collect())) == [
        (0, 0, 1, "early", None, None, None), (0, 1, 1, None, 7, "Ada", 5), (0, 2, None, "no key", None, None, None),
        (0, 3, 2, "gone", None, None, None), (0, 4, 9, "unknown", None, None, None), (1, 1, 1, "\ufffd", 7, "Ada", 5),
    ]


def test_newest_notes_are_read_back_in_any_byte_order(spark, sf0001):
    lists = defaultdict(list)
    for note, account in written_notes(spark, sf0001):
        if account is not None and note.text is not None:
            ms = (note.timestamp - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
            lists[account].append((ms, note.offset, note.partition, note.text))
    got = notes.latest_notes_per_account(spark, sf0001).collect()
    assert {r.account: [tuple(i) for i in r["items"]] for r in got} == {k: sorted(v, reverse=True)[:5] for k, v in lists.items()}

    value = bytes(max(got, key=lambda r: len(r["items"])).value)
    parts, at = [], 4
    while at < len(value):
        size = int.from_bytes(value[at : at + 4], "big")
        parts.append(value[at : at + 4 + size])
        at += 4 + size
    turned = value[:4] + b"".join(reversed(parts))
    from logstrand.functions.ranked import read_record_lists

    both = spark.createDataFrame([(1, value), (2, turned), (3, value[:-1]), (4, None), (5, b"\0\0\0\0")], "k int, value binary")
    read = {r.k: r["items"] for r in read_record_lists(both, ["k"], notes.NOTE).collect()}
    assert set(read) == {1, 2, 5} and read[1] == read[2] and len(read[1]) == len(parts) and read[5] == []
