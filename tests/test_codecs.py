"""Byte codecs against fixed vectors, in both directions, and round-trip properties."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from logstrand.functions import ranked as rl
from logstrand.functions import windowed as wk
from logstrand.functions.avro import decode_raw, encode_record, encode_varint, parse_schema
from logstrand.functions.binary import int_to_bytes, long_from_bytes, long_to_bytes, low32, utf8_text
from logstrand.functions.framing import decode_framed
from tests.helpers import ACCOUNT_V1, ACCOUNT_V2, NAME_COUNTER, TRIPLE, zigzag

NAME_COUNTER_VECTORS = [
    ("alice", 1, "0A616C69636502"),
    ("bob", 2, "06626F6204"),
    ("", 3, "0006"),
    ("città", 4, "0C63697474C3A008"),
    ("x", 64, "02788001"),
]
TRIPLE_VECTORS = [
    ("a", "b", 1, "0261026202"),
    ("", "", 0, "000000"),
    ("foo", "bar", -65, "06666F6F066261728101"),
]


def test_name_counter_encoding_matches_vectors(spark):
    schema = parse_schema(NAME_COUNTER)
    df = spark.createDataFrame([(n, c) for n, c, _ in NAME_COUNTER_VECTORS], "name string, counter int")
    got = df.select(F.hex(encode_record(schema, {"name": F.col("name"), "counter": F.col("counter")}))).collect()
    assert [r[0] for r in got] == [h for _, _, h in NAME_COUNTER_VECTORS]


def test_name_counter_decoding_matches_vectors(spark):
    schema = parse_schema(NAME_COUNTER)
    df = spark.createDataFrame([(h,) for _, _, h in NAME_COUNTER_VECTORS], "h string").withColumn("v", F.unhex("h"))
    rows = decode_raw(df, "v", schema).orderBy("h").collect()
    got = {r.h: (r.record.name, r.record.counter, r.decode_error) for r in rows}
    assert got == {h: (n, c, None) for n, c, h in NAME_COUNTER_VECTORS}


def test_triple_both_directions(spark):
    schema = parse_schema(TRIPLE)
    df = spark.createDataFrame([(a, b, i, h) for a, b, i, h in TRIPLE_VECTORS], "str1 string, str2 string, int1 int, h string")
    enc = df.select("h", F.hex(encode_record(schema, {f: F.col(f) for f in ("str1", "str2", "int1")})).alias("e"))
    assert all(r.h == r.e for r in enc.collect())
    dec = decode_raw(df.withColumn("v", F.unhex("h")), "v", schema).collect()
    assert sorted((r.record.str1, r.record.str2, r.record.int1) for r in dec) == sorted((a, b, i) for a, b, i, _ in TRIPLE_VECTORS)


def test_changelog_vectors_decode_and_remap(spark):
    # (offset, key, framed input hex, remapped output hex)
    vectors = [
        (0, 1, "00000000010A616C69636514", "020A616C69636514"),
        (1, 2, "000000000106626F6201", "0406626F6201"),
        (2, 1, "00000000010C616C69636532D804", "060C616C69636532D804"),
        (4, 3, "00000000010A6361726F6C8080808010", "080A6361726F6CFFFFFFFF0F"),
        (5, 4, "0000000002020864617665028280808020084155544F", "0A086461766502"),
    ]
    schemas = {1: parse_schema(ACCOUNT_V1), 2: parse_schema(ACCOUNT_V2)}
    target = parse_schema('{"type":"record","name":"r","fields":[{"name":"id","type":"int"},'
                          '{"name":"name","type":"string"},{"name":"counter","type":"int"}]}')
    df = spark.createDataFrame([(o, k, i, out) for o, k, i, out in vectors], "o long, k long, i string, out string")
    dec = decode_framed(df.withColumn("v", F.unhex("i")), "v", schemas)
    numbered = dec.withColumn("id", F.row_number().over(Window.orderBy("o")))
    enc = numbered.select(
        "out",
        F.hex(encode_record(target, {"id": F.col("id"), "name": F.col("record.name"), "counter": low32("record.val2")})).alias("e"),
    )
    assert all(r.out == r.e for r in enc.collect())


def test_fixed_width_vectors(spark):
    df = spark.createDataFrame([(1,), (-1,), (-(2**63),)], "n long")
    got = [r[0] for r in df.select(F.hex(long_to_bytes("n"))).collect()]
    assert got == ["0000000000000001", "FFFFFFFFFFFFFFFF", "8000000000000000"]
    back = df.select(long_from_bytes(long_to_bytes("n")).alias("m"), "n").collect()
    assert all(r.m == r.n for r in back)
    assert df.select(F.hex(int_to_bytes(F.lit(3)))).first()[0] == "00000003"


def test_long_varint_extremes(spark):
    df = spark.createDataFrame([(2**63 - 1,), (-(2**63),)], "n long")
    got = [r[0] for r in df.select(F.hex(encode_varint(F.col("n")))).collect()]
    assert got == ["FEFFFFFFFFFFFFFFFF01", "FFFFFFFFFFFFFFFFFF01"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=30))
def test_varint_round_trip(spark, values):
    schema = parse_schema('{"type":"record","name":"r","fields":[{"name":"n","type":"long"}]}')
    df = spark.createDataFrame([(v,) for v in values], "n long")
    enc = df.select("n", encode_record(schema, {"n": F.col("n")}).alias("b"))
    rows = enc.collect()
    assert all(bytes(r.b) == zigzag(r.n) for r in rows)
    dec = decode_raw(enc, "b", schema).collect()
    assert all(r.record.n == r.n for r in dec)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.binary(max_size=24), min_size=1, max_size=20))
def test_utf8_text_replaces_maximal_subparts(spark, blobs):
    df = spark.createDataFrame([(b,) for b in blobs], "b binary")
    got = [r.t for r in df.select(utf8_text("b").alias("t")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in blobs]


def test_windowed_key_vectors(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(b"click", start), (b"", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))],
                               "k binary, s timestamp")
    got = [r[0] for r in df.select(F.hex(wk.windowed_key("k", "s"))).collect()]
    assert got == ["636C69636B0000018CC251F400", "0000000000000000"]
    back = df.select(wk.windowed_key("k", "s").alias("w")).select(
        wk.window_key_text("w").alias("t"), wk.window_start("w").alias("s")
    ).collect()
    assert [(r.t, r.s.replace(tzinfo=None)) for r in back] == [("click", dt.datetime(2024, 1, 1)), ("", dt.datetime(1970, 1, 1))]
    short = spark.createDataFrame([(bytes.fromhex("010203"),)], "k binary").select(wk.window_key_error("k")).first()[0]
    assert short == "key_size"


def test_ranked_list_vectors(spark):
    df = spark.createDataFrame(
        [
            ("000000030000000161000000026262" "0000000163", 3),
            ("00000003000000016100000001630000000262 62".replace(" ", ""), 3),
            ("00000000", 0),
            ("0000000100000000", 1),
        ],
        "h string, n int",
    ).withColumn("v", F.unhex("h"))
    dec = df.select("n", rl.decode_elements("v").alias("d")).collect()
    assert [len(r.d["items"]) for r in dec] == [3, 3, 0, 1]
    assert all(r.d["ok"] for r in dec)
    assert sorted(bytes(x) for x in dec[1].d["items"]) == [b"a", b"bb", b"c"]
    cut = spark.createDataFrame([(bytes.fromhex("000000010000000561"),)], "v binary")
    items, err = rl.decode_long_list("v")
    assert cut.select(err).first()[0] == "truncated"


def test_long_list_round_trip(spark):
    df = spark.createDataFrame([([5, 3, 3],), ([],), ([-1],)], "items array<bigint>")
    enc = df.select("items", rl.encode_long_list("items").alias("v"))
    items, err = rl.decode_long_list("v")
    rows = enc.select("items", items.alias("back"), err.alias("err")).collect()
    assert all(list(r.items) == list(r.back) and r.err is None for r in rows)
    assert enc.select(F.hex("v")).first()[0] == "00000003" + "".join("00000008" + f"{x & (2**64 - 1):016X}" for x in [5, 3, 3])


@pytest.mark.parametrize(
    "hexval,reason",
    [
        ("0100000001" "0A616C69636514", "magic_byte"),
        ("0000000063" "0A616C69636514", "unknown_schema"),
        ("00000000010A616C", "payload"),
        ("00000000", "magic_byte"),
    ],
)
def test_bad_framed_values(spark, hexval, reason):
    schemas = {1: parse_schema(ACCOUNT_V1), 2: parse_schema(ACCOUNT_V2)}
    df = spark.createDataFrame([(hexval,)], "h string").withColumn("v", F.unhex("h"))
    assert decode_framed(df, "v", schemas).first().decode_error == reason


def test_null_name_under_version_two_decodes_as_null(spark):
    schemas = {1: parse_schema(ACCOUNT_V1), 2: parse_schema(ACCOUNT_V2)}
    df = spark.createDataFrame([("000000000200020200",)], "h string").withColumn("v", F.unhex("h"))
    row = decode_framed(df, "v", schemas).first()
    assert row.decode_error is None and row.record.name is None and row.record.val2 == 1 and row.record.segment == ""


FLOATING = (
    '{"type":"record","name":"r","fields":[{"name":"d","type":"double"},{"name":"f","type":"float"},'
    '{"name":"o","type":["null","double"]}]}'
)


def _float32(x: float) -> float:
    import struct

    return struct.unpack("<f", struct.pack("<f", x))[0]


def _check_floating(spark, values):
    import math
    import struct

    schema = parse_schema(FLOATING)
    rows = [(d, _float32(f) if not math.isnan(f) else f, o) for d, f, o in values]
    df = spark.createDataFrame(rows, "d double, f float, o double")
    enc = df.select("d", "f", "o", encode_record(schema, {"d": F.col("d"), "f": F.col("f"), "o": F.col("o")}).alias("b"))
    for r in enc.collect():
        want = struct.pack("<d", r.d) + struct.pack("<f", r.f) + (b"\x00" if r.o is None else b"\x02" + struct.pack("<d", r.o))
        if not (math.isnan(r.d) or math.isnan(r.f)):
            assert bytes(r.b) == want
    dec = decode_raw(enc, "b", schema).collect()
    for r in dec:
        assert r.decode_error is None
        for got, exp in ((r.record.d, r.d), (r.record.f, r.f), (r.record.o, r.o)):
            if exp is None:
                assert got is None
            elif math.isnan(exp):
                assert math.isnan(got)
            else:
                assert got == exp and math.copysign(1, got) == math.copysign(1, exp)


def test_floating_edges_both_directions(spark):
    inf = float("inf")
    values = [
        (0.0, 0.0, None), (-0.0, -0.0, 1.5), (1.0, 1.0, -2.25), (-1.5, -1.5, None), (inf, inf, -inf),
        (-inf, -inf, 5e-324), (float("nan"), float("nan"), None), (5e-324, 1e-45, 2.2250738585072014e-308),
        (1.7976931348623157e308, 3.4028234663852886e38, 0.1), (2.2250738585072014e-308, 1.1754943508222875e-38, 1e300),
    ]
    _check_floating(spark, values)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.floats(allow_nan=False), st.floats(width=32, allow_nan=False),
                          st.one_of(st.none(), st.floats(allow_nan=False))), min_size=1, max_size=20))
def test_floating_round_trip(spark, values):
    _check_floating(spark, values)


def test_truncated_double_is_a_payload_error(spark):
    schema = parse_schema('{"type":"record","name":"r","fields":[{"name":"d","type":"double"}]}')
    df = spark.createDataFrame([(bytes.fromhex("000000000000F0"),)], "b binary")
    assert decode_raw(df, "b", schema).first().decode_error == "payload"
