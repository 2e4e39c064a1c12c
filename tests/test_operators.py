"""Order-dependent operators against brute force, and topic queries on small built tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logstrand.operators.ordering import number_rows, with_previous, with_running_max_before
from logstrand.operators.ranking import top_k
from logstrand.plans import audits, ingest, windows
from tests.helpers import long_bytes, registry_df, topic_df, ts, write_tables


def skewed_rows(n: int = 400, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.5 else f"g{rnd.randint(0, 5)}"
        rows.append((g, rnd.randint(0, 2), i * 3 + rnd.randint(0, 2), rnd.randint(-50, 50)))
    return rows


def test_number_rows_has_no_gap_or_repeat(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, p int, offset long, v long")
    out = number_rows(df, ["offset", "p"], "seq", width=40).collect()
    expected = sorted(rows, key=lambda r: (r[2], r[1]))
    got = sorted(out, key=lambda r: r.seq)
    assert [r.seq for r in got] == list(range(1, len(rows) + 1))
    assert [(r.offset, r.p) for r in got] == [(r[2], r[1]) for r in expected]


def test_only_wanted_rows_are_numbered(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, p int, offset long, v long")
    out = number_rows(df, ["offset", "p"], "seq", start=5, width=40, where=F.col("g") == "hot").collect()
    hot = sorted((r for r in rows if r[0] == "hot"), key=lambda r: (r[2], r[1]))
    assert len(out) == len(rows) and {r.g for r in out if r.seq is None} == {r[0] for r in rows} - {"hot"}
    numbered = sorted((r for r in out if r.seq is not None), key=lambda r: r.seq)
    assert [(r.seq, r.offset, r.p) for r in numbered] == [(i, r[2], r[1]) for i, r in enumerate(hot, 5)]


def test_numbering_ranges_stay_small_when_one_partition_is_far_ahead(spark):
    ahead = 10**12
    rows = [(0, o) for o in range(300)] + [(1, ahead + 7 * o) for o in range(300)]
    df = spark.createDataFrame(rows, "p int, offset long")
    out = number_rows(df, ["offset", "p"], "seq", width=16).collect()
    assert [(r.p, r.offset) for r in sorted(out, key=lambda r: r.seq)] == rows
    assert sorted(r.seq for r in out) == list(range(1, 601))


def test_number_rows_continues_from_a_start(spark):
    df = spark.createDataFrame([(5,), (1,), (9,)], "offset long")
    assert sorted(r.seq for r in number_rows(df, ["offset"], "seq", start=101).collect()) == [101, 102, 103]


def test_previous_and_next_across_bucket_edges(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, p int, offset long, v long")
    prev = with_previous(df, ["g"], ["offset"], {"v": F.col("v")}, "prev", width=5).collect()
    nxt = with_previous(df, ["g"], ["offset"], {"v": F.col("v")}, "nxt", width=5, following=True).collect()
    by_group = {}
    for r in sorted(rows, key=lambda r: r[2]):
        by_group.setdefault(r[0], []).append(r)
    want_prev, want_next = {}, {}
    for g, rs in by_group.items():
        for i, r in enumerate(rs):
            want_prev[(g, r[2])] = rs[i - 1][3] if i else None
            want_next[(g, r[2])] = rs[i + 1][3] if i + 1 < len(rs) else None
    assert {(r.g, r.offset): (r.prev.v if r.prev else None) for r in prev} == want_prev
    assert {(r.g, r.offset): (r.nxt.v if r.nxt else None) for r in nxt} == want_next


def test_running_max_before(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, p int, offset long, v long")
    out = with_running_max_before(df, ["g"], ["offset"], F.col("v"), "m", width=4).collect()
    want = {}
    for g in {r[0] for r in rows}:
        best = None
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[2]):
            want[(g, r[2])] = best
            best = r[3] if best is None else max(best, r[3])
    assert {(r.g, r.offset): r.m for r in out} == want


def test_top_k_with_a_hot_group(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, p int, offset long, v long")
    out = top_k(df, ["g"], [F.desc("v"), F.asc("offset")], 3, salt=F.col("offset"), salts=5).collect()
    want = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[3], r[2]))[:3]
        want.update({(g, i + 1): r[2] for i, r in enumerate(ranked)})
    assert {(r.g, r.rank): r.offset for r in out} == want


WINDOW_TOPIC = "accounts.changes.hourly"


def wkey(text: bytes, hour: int) -> bytes:
    return text + (hour * 3_600_000).to_bytes(8, "big")


@pytest.fixture(scope="module")
def window_folder(spark, tmp_path_factory):
    h0 = 493_000  # an hour number near 2026
    # Made-up records for the test, including deliberately malformed keys and values.
    rows = [
        (wkey(b"acct-1", h0), long_bytes(1), WINDOW_TOPIC, 0, 1, ts(0)),
        (wkey(b"acct-1", h0), long_bytes(3), WINDOW_TOPIC, 0, 5, ts(1)),
        (wkey(b"acct-1", h0), long_bytes(3), WINDOW_TOPIC, 0, 5, ts(1)),
        (wkey(b"acct-1", h0 + 1), long_bytes(2), WINDOW_TOPIC, 0, 6, ts(2)),
        (wkey(b"ACCT-1", h0), long_bytes(7), WINDOW_TOPIC, 1, 2, ts(0)),
        (wkey(b"acct-2", h0), long_bytes(4), WINDOW_TOPIC, 1, 3, ts(0)),
        (wkey(b"acct-2", h0), None, WINDOW_TOPIC, 1, 9, ts(3)),
        (wkey(b"acct-3", h0), long_bytes(3), WINDOW_TOPIC, 2, 4, ts(0)),
        (b"acc", long_bytes(9), WINDOW_TOPIC, 2, 7, ts(0)),
        (None, long_bytes(9), WINDOW_TOPIC, 2, 8, ts(0)),
        (wkey(b"acct-4", h0), b"\x00\x00\x00\x05", WINDOW_TOPIC, 2, 10, ts(0)),
    ]
    d = str(tmp_path_factory.mktemp("windows"))
    return write_tables(spark, d, {"windowed_counts": topic_df(spark, rows)}), h0


def test_final_windows_and_rollups(spark, window_folder):
    folder, h0 = window_folder
    final = {(r.key, r.window_start.hour): (r["count"], r.offset) for r in windows.windowed_counts_final(spark, folder).collect()}
    assert len(final) == 4
    assert sorted(v for v in final.values()) == sorted([(3, 5), (2, 6), (7, 2), (3, 4)])
    top = windows.top_keys_per_window_from_counts(spark, folder).collect()
    by_start = {len(r["keys"]): (list(r["keys"]), list(r["counts"])) for r in top}
    assert by_start[3] == (["ACCT-1", "acct-1", "acct-3"], [7, 3, 3])
    daily = windows.daily_rollup_of_hourly_counts(spark, folder).collect()
    # Hours h0 and h0 + 1 fall on the same UTC day (h0 is hour 16 of its day).
    assert sorted((r.key, r.total, r.windows) for r in daily) == [("ACCT-1", 7, 1), ("acct-1", 5, 2), ("acct-3", 3, 1)]
    bad = {r.offset: r.reason for r in ingest.windowed_topic_quarantine(spark, folder).collect()}
    assert bad == {7: "key_size", 8: "null_key", 10: "value_size"}


def ranked(*vals: int) -> bytes:
    return len(vals).to_bytes(4, "big") + b"".join(b"\x00\x00\x00\x08" + long_bytes(v) for v in vals)


def test_ranked_lists(spark, tmp_path_factory):
    topic = "accounts.top_amounts"
    # Made-up lists for the test; offset 5 is deliberately cut short.
    rows = [
        (long_bytes(1), ranked(5, 9, 9, 1), topic, 0, 1, ts(0)),
        (long_bytes(1), ranked(2, 8), topic, 0, 4, ts(1)),
        (long_bytes(2), ranked(3), topic, 0, 2, ts(0)),
        (long_bytes(2), b"", topic, 0, 6, ts(2)),
        (long_bytes(3), ranked(4, 6), topic, 1, 3, ts(0)),
        (long_bytes(3), ranked(7)[:-3], topic, 1, 5, ts(1)),
        (long_bytes(4), None, topic, 1, 7, ts(0)),
        (long_bytes(5), ranked(), topic, 1, 8, ts(0)),
    ]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("ranked")), {"ranked_lists": topic_df(spark, rows)})
    ing = {(r.offset, r.rank): r.item for r in ingest.ranked_list_ingest(spark, folder).collect()}
    assert ing == {(1, 1): 9, (1, 2): 9, (1, 3): 5, (1, 4): 1, (4, 1): 8, (4, 2): 2, (2, 1): 3, (3, 1): 6, (3, 2): 4}
    latest = {(r.key, r.rank): r.item for r in windows.ranked_list_latest(spark, folder).collect()}
    assert latest == {(1, 1): 8, (1, 2): 2, (3, 1): 6, (3, 2): 4}
    assert {r.offset for r in ingest.ranked_list_quarantine(spark, folder).collect()} == {5}


def test_invalid_utf8_counts_inserted_replacements(spark, tmp_path_factory):
    # Made-up text for the test, with deliberately invalid UTF-8 sequences.
    rows = [
        (b"acct-1", b"ok \xef\xbf\xbd kept", "web.notes.in", 0, 1, ts(0)),
        (b"bad\xff", b"x\xe2\x82y\xc0\xaf", "web.notes.in", 0, 2, ts(0)),
    ]
    folder = write_tables(
        spark,
        str(tmp_path_factory.mktemp("utf8")),
        {"text_records": topic_df(spark, rows), "long_key_records": topic_df(spark, [(long_bytes(1), b"\xf0\x80\x80", "n", 0, 1, ts(0))])},
    )
    got = {(r.topic, r.offset, r.field): r.bad_sequences for r in audits.invalid_utf8_report(spark, folder).collect()}
    assert got == {("web.notes.in", 2, "key"): 1, ("web.notes.in", 2, "value"): 3, ("n", 1, "value"): 3}


def test_schema_compatibility(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("registry")), {"schema_registry": registry_df(spark)})
    got = {(r.subject, r.version): (r.previous_version, r.backward, r.forward) for r in audits.schema_compatibility_check(spark, folder).collect()}
    assert got == {("crm.accounts.cdc-value", 2): (1, True, False), ("crm.accounts.cdc-value", 3): (2, False, True)}
