"""Account changelog queries on a small hand-built topic with odd rows.

The table holds a landing copy, a late record, a rename, an overflowing
val2, tombstones, a key deleted and re-created, bad magic bytes, an
unknown schema id, a cut-short payload, a null name under version 2, a
4-byte key, a null key, a key in two partitions and a name with 'ß'.
All names and values are made up for the test.
"""

from __future__ import annotations

import pytest

from logstrand.plans import changelog, ingest, jobs
from tests.helpers import (
    account_v1,
    account_v2,
    long_bytes,
    registry_df,
    sorted_rows,
    topic_df,
    ts,
    write_tables,
)

TOPIC = "crm.accounts.cdc"


def k(n: int) -> bytes:
    return long_bytes(n)


ROWS = [
    (k(1), account_v1("alice", 10), TOPIC, 0, 0, ts(0)),
    (k(1), account_v1("alice", 10), TOPIC, 0, 0, ts(0)),
    (k(1), account_v2("Alice", 2**31), TOPIC, 0, 5, ts(5)),
    (k(1), None, TOPIC, 0, 7, ts(7)),
    (k(1), account_v1("bob", 3), TOPIC, 0, 9, ts(4)),
    (k(2), account_v2(None, 5), TOPIC, 0, 1, ts(1)),
    (k(2), None, TOPIC, 0, 3, ts(3)),
    (k(3), bytes.fromhex("01000000010A616C69636514"), TOPIC, 0, 2, ts(2)),
    (k(3), account_v1("carol", -1), TOPIC, 0, 4, ts(4)),
    (k(3), bytes.fromhex("00000000630A616C69636514"), TOPIC, 0, 6, ts(6)),
    (b"\x00\x00\x00\x04", account_v1("dave", 1), TOPIC, 0, 8, ts(8)),
    (None, account_v1("eve", 1), TOPIC, 0, 10, ts(10)),
    (k(5), account_v1("x", 1), TOPIC, 0, 11, ts(11)),
    (k(6), bytes.fromhex("00000000010A616C"), TOPIC, 0, 12, ts(12)),
    (k(7), account_v1("straße", 7), TOPIC, 0, 14, ts(14)),
    (k(5), account_v1("y", 2), TOPIC, 1, 13, ts(13)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("accounts"))
    return write_tables(spark, d, {"account_changes": topic_df(spark, ROWS), "schema_registry": registry_df(spark)})


def test_snapshot_as_of(spark, folder):
    out = changelog.changelog_snapshot_as_of(spark, folder, ts(6))
    assert sorted_rows(out) == sorted_rows(
        spark.createDataFrame(
            [(1, 9, ts(4), "bob", 3), (3, 4, ts(4), "carol", -1)],
            "key long, offset long, timestamp timestamp, name string, val2 long",
        )
    )


def test_version_history(spark, folder):
    got = {(r.key, r.from_offset): r for r in changelog.account_version_history(spark, folder).collect()}
    assert set(got) == {(1, 0), (1, 5), (1, 9), (2, 1), (3, 4), (5, 11), (5, 13), (7, 14)}
    assert (got[(1, 0)].to_offset, got[(1, 0)].segment, got[(1, 0)].is_current) == (5, None, False)
    assert (got[(1, 5)].to_offset, got[(1, 5)].val2, got[(1, 5)].segment) == (7, 2**31, "")
    assert got[(1, 9)].is_current and got[(1, 9)].to_offset is None
    assert got[(2, 1)].to_offset == 3 and got[(2, 1)].name is None
    assert got[(3, 4)].is_current
    assert got[(5, 11)].to_offset == 13


def test_activity_summary(spark, folder):
    got = {r.key: tuple(r)[1:] for r in changelog.account_activity_summary(spark, folder).collect()}
    assert got[1] == (4, 1, 0, ts(0).replace(tzinfo=None), ts(7).replace(tzinfo=None), 2, 3, True)
    assert got[2][:3] == (2, 1, 0) and got[2][5:] == (0, 5, False)
    assert got[3][:3] == (3, 0, 2) and got[3][5:] == (0, -1, True)
    assert got[5][5:] == (1, 2, True)
    assert got[6][:3] == (1, 0, 1) and got[6][6] is None
    assert set(got) == {1, 2, 3, 5, 6, 7}


def test_counter_overflow(spark, folder):
    rows = sorted_rows(changelog.counter_overflow_audit(spark, folder))
    assert rows == [(0, 5, 1, 2**31, -(2**31))]


def test_bad_record_reasons(spark, folder):
    got = {(r.partition, r.offset): r.reason for r in jobs.bad_record_quarantine(spark, folder).collect()}
    assert got == {
        (0, 1): "null_field",
        (0, 2): "magic_byte",
        (0, 6): "unknown_schema",
        (0, 8): "key_size",
        (0, 10): "null_key",
        (0, 12): "payload",
    }


def test_remap_numbers_good_changes_and_keeps_tombstones(spark, folder):
    rows = {(r.partition, r.offset): r for r in jobs.remap_account_changelog(spark, folder).collect()}
    ids = {po: (r.id, r.name, r.counter) for po, r in rows.items() if r.id is not None}
    assert ids == {
        (0, 0): (1, "alice", 10),
        (0, 4): (2, "carol", -1),
        (0, 5): (3, "Alice", -(2**31)),
        (0, 9): (4, "bob", 3),
        (0, 11): (5, "x", 1),
        (1, 13): (6, "y", 2),
        (0, 14): (7, "straße", 7),
    }
    tombs = {po for po, r in rows.items() if r.id is None}
    assert tombs == {(0, 3), (0, 7)}
    assert all(rows[t].value is None for t in tombs)
    assert bytes(rows[(0, 0)].value).hex().upper() == "020A616C69636514"


def test_merge_state(spark, folder):
    rows = sorted_rows(changelog.merge_changelog_into_table(spark, folder), ["key", "name", "val2", "segment", "offset"])
    assert rows == [(1, "bob", 3, None, 9), (3, "carol", -1, None, 4), (5, "y", 2, None, 13), (7, "straße", 7, None, 14)]


def test_typed_ingest_fills_defaults_and_rejects_null_required(spark, folder):
    got = {r.offset: (r.name, r.val2, r.segment, r.opened_ms) for r in ingest.typed_topic_ingest(spark, folder).collect()}
    assert got[0] == ("alice", 10, "", None)
    assert got[5] == ("Alice", 2**31, "", None)
    assert 1 not in got and 2 not in got and 12 not in got
    assert set(got) == {0, 4, 5, 8, 9, 10, 11, 13, 14}
    bad = {r.offset: r.reason for r in ingest.typed_topic_quarantine(spark, folder).collect()}
    assert bad == {1: "null_field", 2: "magic_byte", 6: "unknown_schema", 12: "payload"}


def test_map_values_upper_cases_with_full_mapping(spark, folder):
    got = {(r.partition, r.offset): r.value for r in ingest.map_values(spark, folder).collect()}
    assert got[(0, 14)] == "STRASSE"
    assert got[(0, 7)] is None and got[(0, 3)] is None
    assert (0, 1) not in got and (0, 8) not in got and (0, 10) not in got
    assert got[(0, 0)] == "ALICE"


def test_format_values(spark, folder):
    got = {r.offset: r.text for r in ingest.format_values(spark, folder).collect()}
    assert got[0] == "name= alice\n counter= 10"
    assert got[1] == "name= null\n counter= 5"


def test_framed_publish_round_trips(spark, folder):
    from pyspark.sql import functions as F

    from logstrand.functions.avro import parse_schema
    from logstrand.functions.framing import decode_framed
    from tests.helpers import ACCOUNT_V2

    pub = ingest.framed_topic_publish(spark, folder)
    back = decode_framed(pub, "value", {2: parse_schema(ACCOUNT_V2)})
    got = {r.offset: (r.schema_id, r.record.name, r.record.val2, r.record.segment) for r in back.collect()}
    assert got[0] == (2, "alice", 10, "")
    assert got[1] == (2, None, 5, "")
    assert pub.filter(F.col("offset") == 0).select(F.hex(F.substr("value", F.lit(1), F.lit(5)))).first()[0] == "0000000002"


def test_latest_by_key_keeps_malformed_values(spark, folder):
    got = {r.key: (r.partition, r.offset) for r in changelog.latest_by_key(spark, folder).collect()}
    assert got == {1: (0, 9), 3: (0, 6), 5: (1, 13), 6: (0, 12), 7: (0, 14)}


def test_key_lifecycle(spark, folder):
    got = {r.key: tuple(r)[1:] for r in changelog.key_lifecycle_report(spark, folder).collect()}
    assert got == {
        1: (0, 1, 1, 9, True),
        2: (1, 1, 0, 3, False),
        3: (4, 0, 0, 4, True),
        5: (11, 0, 0, 13, True),
        7: (14, 0, 0, 14, True),
    }
