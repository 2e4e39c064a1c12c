"""Account profiles against a plain-Python version, at once and in updates."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from logstrand.plans import accounts as acc
from logstrand.plans import profiles
from logstrand.sources import registry as reg
from logstrand.sources.topics import ACCOUNT_CHANGES, LONG_KEY_RECORDS, NOTES_TOPIC, RANKED_LISTS, TEXT_RECORDS, read_topic
from logstrand.streaming.runner import committed_batches


def long_list(value):
    """The longs of a ranked list, largest first; False if it is broken."""
    if not value:
        return None
    n, at, out = int.from_bytes(value[:4], "big", signed=True), 4, []
    if len(value) < 4 or n < 0:
        return False
    for _ in range(n):
        if value[at : at + 4] != b"\0\0\0\x08" or len(value) < at + 12:
            return False
        out.append(int.from_bytes(value[at + 4 : at + 12], "big", signed=True))
        at += 12
    return sorted(out, reverse=True)


def expected_profiles(spark, folder):
    text = lambda b: None if b is None else bytes(b).decode("utf-8", "replace")
    rows = lambda name: {(r.topic, r.partition, r.offset): r for r in read_topic(spark, folder, name).collect()}.values()
    place = lambda r: (r.offset, r.partition)
    last, labels, amounts, written = {}, {}, {}, defaultdict(list)
    changes = acc.keyed(acc.account_changes(spark, folder)).where(~acc.is_bad())
    for r in sorted(changes.collect(), key=place):
        last[r.account] = r
    for name, found in ((LONG_KEY_RECORDS, labels), (RANKED_LISTS, amounts)):
        for r in sorted(rows(name), key=place):
            value = text(r.value) if found is labels else long_list(r.value)
            if r.key is not None and len(r.key) == 8 and value is not False:
                found[int.from_bytes(r.key, "big", signed=True)] = value
    for r in rows(TEXT_RECORDS):
        key = re.fullmatch("(?:acct-|kunde-ø)(-?[0-9]+)", (text(r.key) or "").strip(" ").lower())
        if key and r.topic == NOTES_TOPIC and r.value is not None:
            written[int(key[1])].append(r.timestamp)
    return {
        a: (r.record.name, r.record.val2, r.record.segment, labels.get(a), amounts.get(a), len(written[a]), max(written[a], default=None))
        for a, r in last.items()
        if r.value is not None
    }


def by_account(rows):
    found = rows.collect()
    assert len({r.account for r in found}) == len(found)
    return {r.account: tuple(r)[1:] for r in found}


def test_updates_give_the_profiles_of_a_whole_run(spark, sf0001, tmp_path):
    expected = expected_profiles(spark, sf0001)
    assert by_account(profiles.account_profiles(spark, sf0001)) == expected
    assert any(p[4] for p in expected.values()) and any(p[5] > 1 for p in expected.values())

    topics = {name: read_topic(spark, sf0001, name) for name in profiles.TOPICS}
    registry, table = reg.load(spark, sf0001), str(tmp_path)
    half = {name: t.where(F.col("offset") < t.agg(F.max("offset")).first()[0] // 2) for name, t in topics.items()}
    assert by_account(profiles.update_profiles(spark, half, registry, table)) != expected
    # The second update sees the old records again, as landing copies.
    assert by_account(profiles.update_profiles(spark, topics, registry, table)) == expected
    assert by_account(profiles.update_profiles(spark, topics, registry, table)) == expected
    assert committed_batches(spark, f"{table}/profiles") == [0, 1]
