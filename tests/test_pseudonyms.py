"""Pseudonymous copies of the account topics against a plain-Python version, byte for byte."""

from __future__ import annotations

import hashlib
import re

import pytest

from logstrand.plans import accounts as acc
from logstrand.plans import pseudonyms
from logstrand.sources.topics import ACCOUNT_CHANGES, LONG_KEY_RECORDS, TEXT_RECORDS, read_topic
from tests.helpers import account_v1, account_v2, avro_str, framed, long_bytes, registry_df, topic_df, ts, write_tables, zigzag


def digest(raw: bytes) -> bytes:
    return hashlib.sha256(b"change-me" + raw).digest()


def account(n: int) -> int:
    return int.from_bytes(digest(long_bytes(n))[:8], "big") & ((1 << 63) - 1)


def name(raw: bytes) -> bytes:
    return digest(raw).hex()[:16].encode()


def plain_text_key(key: bytes) -> bytes | None:
    found = re.fullmatch("( *(?:acct-|kunde-ø))(-?[0-9]+)( *)", key.decode("utf-8", "replace"), re.IGNORECASE)
    return found and f"{found[1]}{account(int(found[2]))}{found[3]}".encode()


LONG_NAME = b"n" * 300
# Invented records: (key, value, new key, new value), or no new ones for records of another form.
CHANGES = [
    (long_bytes(7), account_v1("Ann", 5), long_bytes(account(7)), account_v1(name(b"Ann").decode(), 5)),
    (long_bytes(-1), account_v2(None, None, "x"), long_bytes(account(-1)), account_v2(None, None, "x")),
    (long_bytes(7), account_v2("Ann", -3, "é") + b"later", long_bytes(account(7)), account_v2(name(b"Ann").decode(), -3, "é")),
    (long_bytes(8), framed(1, b"\x04\xff\xfe" + zigzag(1)), long_bytes(account(8)), account_v1(name(b"\xff\xfe").decode(), 1)),
    (long_bytes(8), framed(2, b"\x00\x00\x02\xff"), long_bytes(account(8)), framed(2, b"\x00\x00\x02\xff")),
    (long_bytes(9), None, long_bytes(account(9)), None),
    (None, account_v1(LONG_NAME.decode(), 1 << 40), None, account_v1(name(LONG_NAME).decode(), 1 << 40)),
    # A number in more bytes than it needs.
    (long_bytes(7), framed(1, avro_str("Ann") + b"\x8c\x00"), long_bytes(account(7)), framed(1, avro_str(name(b"Ann").decode()) + b"\x8c\x00")),
    (b"1234", account_v1("Ann", 5)),
    (long_bytes(7), account_v1("Ann", 5)[:-1]),
    (long_bytes(7), framed(99, avro_str("Ann"))),
    (long_bytes(7), b""),
]
NAMES = [
    (long_bytes(7), b"Ann", long_bytes(account(7)), name(b"Ann")),
    (long_bytes(7), b"\xff", long_bytes(account(7)), name(b"\xff")),
    (None, b"", None, name(b"")),
    (long_bytes(7), None, long_bytes(account(7)), None),
    (b"", b"Ann"),
]
ROWS = [
    (b"acct-7", b"id=7;name=Ann;val2=-5", plain_text_key(b"acct-7"), b"id=%d;name=%s;val2=-5" % (account(7), name(b"Ann"))),
    (" KUNDE-Ø-7 ".encode(), None, f" KUNDE-Ø{account(-7)} ".encode(), None),
    (None, b"id=007;name=a;val2=1;\n\xff;val2=02", None, b"id=%d;name=%s;val2=02" % (account(7), name(b"a;val2=1;\n\xff"))),
    (b"sess-7", b"id=7;name=Ann;val2=5"),
    (b"acct-7", b"id=7;name=Ann"),
    (b"acct-7", b"id=7;name=Ann;val2=99999999999999999999"),
    (b"acct-99999999999999999999", None),
    (b"acct-7\n", None),
]
TOPICS = {ACCOUNT_CHANGES: ("crm.accounts.cdc", CHANGES), LONG_KEY_RECORDS: ("names", NAMES), TEXT_RECORDS: ("jdbc.accounts.rows", ROWS)}


@pytest.fixture(scope="module")
def copied(spark, tmp_path_factory):
    source, out = (str(tmp_path_factory.mktemp(n)) for n in ("source", "copies"))
    tables = {"schema_registry": registry_df(spark)}
    for table, (topic, records) in TOPICS.items():
        rows = [(r[0], r[1], topic, i % 2, i, ts(i)) for i, r in enumerate(records)]
        tables[table] = topic_df(spark, rows + rows[:3] + [(b"acct-1", b"a note", "web.notes.in", 0, 0, ts(0))] * (table == TEXT_RECORDS))
    write_tables(spark, source, tables)
    pseudonyms.pseudonymize_topics(spark, source, f"{out}/topics", f"{out}/quarantine")
    return source, out


@pytest.mark.parametrize("table", TOPICS)
def test_ids_and_names_are_replaced_and_all_else_stays(spark, copied, table):
    topic, records = TOPICS[table]
    raw = lambda b: None if b is None else bytes(b)
    got = read_topic(spark, f"{copied[1]}/topics", table).collect()
    assert {(r.topic, r.partition, r.offset): (raw(r.key), raw(r.value)) for r in got} == {
        (topic, i % 2, i): (r[2], r[3]) for i, r in enumerate(records) if len(r) == 4
    }
    bad = spark.read.parquet(f"{copied[1]}/quarantine/{table}.parquet").collect()
    assert {(r.offset, raw(r.key), raw(r.value)) for r in bad} == {(i, *r) for i, r in enumerate(records) if len(r) == 2}
    assert len(got) + len(bad) == len(records)


def test_copies_are_read_by_the_account_jobs(spark, copied):
    found = acc.account_changes(spark, f"{copied[1]}/topics").where("account is not null and record.val2 = 5").collect()
    assert [(r.account, r.record.name) for r in found] == [(account(7), name(b"Ann").decode())]
    times = read_topic(spark, f"{copied[1]}/topics", ACCOUNT_CHANGES).collect()
    originals = {r.offset: r.timestamp for r in read_topic(spark, copied[0], ACCOUNT_CHANGES).collect()}
    assert all(r.timestamp == originals[r.offset] for r in times)
