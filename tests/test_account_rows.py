"""Database rows as accounts, their comparison with the changelog, erasure and hourly ranges, against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from logstrand.functions.binary import long_from_bytes, long_to_bytes
from logstrand.functions import windowed as wk
from logstrand.plans import account_rows, audits, windows
from logstrand.plans import accounts as acc
from logstrand.plans.ingest import windowed_rows
from logstrand.sources.topics import ENVELOPE_COLUMNS, TOPIC_TABLES, read_records
from tests.helpers import account_v1, long_bytes, registry_df, topic_df, ts, write_tables
from tests.test_states import account_of, decoded

ROW = re.compile(r"id=(-?[0-9]+);name=(.*);val2=(-?[0-9]+)", re.DOTALL)


def records(spark, folder, table):
    return read_records(spark, folder, table).select(*ENVELOPE_COLUMNS).collect()


def text(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def parsed(row):
    found = ROW.fullmatch(text(row.value) or "")
    values = found and (int(found[1]), found[2], int(found[3]))
    return values if values and all(-(2**63) <= values[i] < 2**63 for i in (0, 2)) else None


def test_rows_become_framed_accounts(spark, sf0001):
    rows = [(r, parsed(r)) for r in records(spark, sf0001, "text_records") if r.topic == "jdbc.accounts.rows"]
    expected = {(r.partition, r.offset, long_bytes(p[0]), account_v1(p[1], p[2])) for r, p in rows if p}
    got = account_rows.jdbc_rows_to_account_topic(spark, sf0001).collect()
    assert len(got) == len(expected) and {(r.partition, r.offset, bytes(r.key), bytes(r.value)) for r in got} == expected


def test_row_forms(spark):
    # Made-up rows, good and bad.
    values = ["id=1;name=a;val2=b;val2=-2", "id=-0;name=;val2=07", "id=1;name=a\nb;val2=1", "id=1;name=a;val2=1\n", "ID=1;name=a;val2=1",
              "id=9223372036854775808;name=a;val2=1", "", None]
    rows = spark.createDataFrame([(i, None if v is None else v.encode()) for i, v in enumerate(values)], "i int, value binary")
    got = [(r.account, r.name, r.val2) if r._bad is None else None for r in account_rows.parsed_rows(rows).orderBy("i").collect()]
    assert got == [(1, "a;val2=b", -2), (0, "", 7), (1, "a\nb", 1), None, None, None, None, None]


def test_sources_are_reconciled(spark, sf0001):
    latest = {}
    for r in records(spark, sf0001, "text_records"):
        if r.topic == "jdbc.accounts.rows" and (p := parsed(r)):
            latest[p[0]] = max(latest.get(p[0], (-1,)), (r.offset, r.partition, p[1], p[2]))
    log = {}
    for c in decoded(spark, sf0001):
        log[c.account] = max(log.get(c.account, c), c, key=lambda c: (c.offset, c.partition))
    left = {k: v[2:] for k, v in latest.items()}
    right = {k: (c.record.name, c.record.val2) for k, c in log.items() if not c.gone}
    expected = set()
    for k in left.keys() | right.keys():
        if k not in right or k not in left:
            expected.add((k, "only_rows" if k in left else "only_changelog", *left.get(k, (None, None)), *right.get(k, (None, None))))
        elif left[k] != right[k] or None in left[k]:
            expected.add((k, "different", *left[k], *right[k]))
    assert {tuple(r) for r in account_rows.reconcile_account_sources(spark, sf0001).collect()} == expected


def test_equal_ranges_are_not_joined(spark):
    left = spark.range(5000).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    right = left.withColumn("v", F.when(F.col("k") == 77, "y").otherwise("x")).filter("k <> 78")
    a, b = account_rows.differing_ranges(left, right, "k")
    assert 2 <= a.count() <= 20 and a.count() == b.count() + 1
    assert {r.k for r in a.collect()} >= {77, 78}
    assert [t.count() for t in account_rows.differing_ranges(left, left, "k")] == [0, 0]


def test_deleted_accounts_are_erased(spark, tmp_path):
    # Made-up records: account 1 was deleted, 2 deleted and created again, 3 lives.
    changes = [(1, account_v1("a", 1), 1), (1, None, 5), (2, None, 1), (2, b"\x01", 7), (3, account_v1("c", 1), 2)]
    names = [(long_bytes(1), b"a"), (long_bytes(3), b"c"), (None, b"a"), (b"\0\0\0\1", b"a")]
    notes = [(b" ACCT-1 ", b"x"), (b"acct-3", b"id=1;"), (b"sess-1", None)]
    rows = [(b"acct-3", b"id=1;name=a;val2=1"), (b"kunde-\xc3\xb81", b"id=3;"), (None, b"id=2;name=b;val2=1"), (b"acct-2", None)]
    fixed = {
        "account_changes": topic_df(spark, [(long_bytes(k), v, "crm.accounts.cdc", 0, o, ts(o)) for k, v, o in changes]),
        "schema_registry": registry_df(spark),
    }
    texts = [(k, v, t, 1, o, ts(o)) for t, rs in (("web.notes.in", notes), ("jdbc.accounts.rows", rows)) for o, (k, v) in enumerate(rs)]
    folder = write_tables(spark, str(tmp_path / "in"), fixed | {
        "long_key_records": topic_df(spark, [(k, v, "crm.accounts.names", 0, o, ts(o)) for o, (k, v) in enumerate(names)] * 2),
        "text_records": topic_df(spark, texts),
    })
    out = write_tables(spark, str(tmp_path / "out"), fixed)
    got = sorted(map(tuple, account_rows.erase_deleted(spark, folder, out).collect()))
    assert got == [("crm.accounts.names", 0, 0, 1), ("jdbc.accounts.rows", 1, 0, 1), ("jdbc.accounts.rows", 1, 1, 1), ("web.notes.in", 1, 0, 1)]
    erased = {r[:3] for r in got}
    left = [tuple(r) for t in ("long_key_records", "text_records") for r in records(spark, out, t)]
    before = [tuple(r) for t in ("long_key_records", "text_records") for r in records(spark, folder, t)]
    assert sorted(map(repr, left)) == sorted(repr(r) for r in before if (r[2], r[3], r[4]) not in erased)
    assert account_rows.erase_deleted(spark, out, str(tmp_path / "again")).count() == 0


def test_hourly_ranges(spark, sf0001):
    hours = defaultdict(list)
    for c in decoded(spark, sf0001):
        if not c.gone and c.record.val2 is not None:
            hours[c.account, c.timestamp.replace(minute=0, second=0, microsecond=0)].append((c.offset, c.partition, c.record.val2))
    expected = set()
    for key, found in hours.items():
        values = [v for *_, v in sorted(found)]
        expected.add((*key, values[0], max(values), min(values), values[-1], len(values)))
    got = windows.hourly_account_value_ranges(spark, sf0001).collect()
    assert len(got) == len(expected) and {tuple(r)[:7] for r in got} == expected


def test_windowed_keys_of_other_types(spark):
    one = spark.createDataFrame([(7, ts(60), 3)], "k long, at timestamp, n long")
    topic = one.select(wk.windowed_key(long_to_bytes("k"), "at").alias("key"), long_to_bytes("n").alias("value"))
    row = windowed_rows(topic, read_key=long_from_bytes).first()
    assert (row.wkey, row["count"]) == (7, 3)


def test_heavy_hitters_keep_their_bounds(spark, sf001):
    exact = defaultdict(lambda: defaultdict(int))
    for table in TOPIC_TABLES:
        for r in read_records(spark, sf001, table, columns=["key"]).groupBy("topic", "key").count().collect():
            exact[r.topic][r.key and bytes(r.key)] += r["count"]
    got = {(r.topic, bytes(r.key)): r.est_records for r in audits.approx_heavy_hitter_keys(spark, sf001).collect()}
    for topic, counts in exact.items():
        total = sum(counts.values())
        for key, n in counts.items():
            found = got.pop((topic, key), None)
            assert found is not None or key is None or n < 0.01 * total
            assert found is None or (n >= 0.005 * total and abs(found - n) <= 0.005 * total)
    assert not got
