"""Nested Avro records against byte vectors written out by hand, both ways, and odd bytes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from logstrand.functions.avro import decode_raw, parse_schema
from logstrand.functions.framing import decode_framed
from logstrand.functions.nested import encode_nested
from tests.helpers import ACCOUNT_V1, account_v1, framed

SCHEMA = {
    "type": "record",
    "name": "all",
    "fields": [
        {"name": "xs", "type": {"type": "array", "items": ["null", "long"]}},
        {"name": "m", "type": {"type": "map", "values": {"type": "array", "items": "string"}}},
        {"name": "u", "type": ["null", "long", "string", {"type": "enum", "name": "e", "symbols": ["A", "B"]}]},
        {"name": "r", "type": {"type": "record", "name": "inner", "fields": [
            {"name": "f", "type": "float"}, {"name": "d", "type": "double"}, {"name": "b", "type": "boolean"},
            {"name": "x", "type": {"type": "fixed", "name": "two", "size": 2}}, {"name": "i", "type": "int"}]}},
    ],
}
INNER = "0000c03f" "00000000000004c0" "01" "abcd" "01"
VALUES = "xs array<long>, m map<string,array<string>>, u struct<member0:long,member1:string,member2:string>, " \
    "r struct<f:float,d:double,b:boolean,x:binary,i:int>"
R = (1.5, -2.5, True, b"\xab\xcd", -1)
CASES = [
    (([1, None, -64], {"b": ["y"], "a": []}, (None, "hé", None), R),
     "06" "0202" "00" "027f" "00" + "04" "0261" "00" "0262" "02" "0279" "00" "00" + "04" "0668c3a9" + INNER),
    (([], {}, None, R), "00" "00" "00" + INNER),
    (([2**63 - 1], {}, (-(2**63), None, None), R), "02" "02" "feffffffffffffffff01" "00" "00" "02" "ffffffffffffffffff01" + INNER),
    (([], {}, (None, None, "B"), R), "00" "00" "0602" + INNER),
]


def plain(x):
    if isinstance(x, tuple):
        return tuple(map(plain, x))
    if isinstance(x, list):
        return [plain(y) for y in x]
    if isinstance(x, dict):
        return {k: plain(v) for k, v in x.items()}
    return bytes(x) if isinstance(x, bytearray) else x


def test_vectors_both_ways(spark):
    schema = parse_schema(json.dumps(SCHEMA))
    rows = spark.createDataFrame([c for c, _ in CASES], VALUES)
    written = encode_nested(rows, schema)
    assert sorted(bytes(r.value).hex() for r in written.collect()) == sorted(v for _, v in CASES)
    back = decode_raw(written.select("value"), "value", schema)
    assert all(r.decode_error is None for r in back.collect())
    key = lambda r: repr(plain(tuple(r)))
    assert sorted(map(key, back.select("record.*").collect())) == sorted(map(key, rows.collect()))


@pytest.mark.parametrize(
    "value, xs, error",
    [
        ("02" "02" "01" "02" "04" "02" "06" "00", [1, 2, 3], None),
        ("03" "04" "02" "04" "00", [1, 2], None),
        ("04" "02", None, "payload"),
        ("fe" * 12, None, "payload"),
        ("feffffff0f" "02", None, "payload"),
        ("", None, "payload"),
    ],
)
def test_blocks_and_cut_values(spark, value, xs, error):
    schema = parse_schema('{"type": "record", "name": "a", "fields": [{"name": "xs", "type": {"type": "array", "items": "long"}}]}')
    row = decode_raw(spark.createDataFrame([(bytes.fromhex(value),)], "value binary"), "value", schema).first()
    assert (row.record and row.record.xs, row.decode_error) == (xs, error)


def test_flat_and_nested_versions_in_one_topic(spark):
    tagged = ACCOUNT_V1[:-2] + ', {"name": "tags", "type": {"type": "array", "items": "string"}}]}'
    values = [(1, account_v1("x", 5)), (2, framed(7, account_v1("y", 6)[5:] + b"\x02\x02t\x00")), (3, None), (4, framed(9, b"")), (5, b"\x01")]
    df = spark.createDataFrame(values, "id int, value binary")
    got = decode_framed(df, "value", {1: parse_schema(ACCOUNT_V1), 7: parse_schema(tagged)}).orderBy("id").collect()
    assert [(r.record.name, r.record.val2, r.record.tags) for r in got[:2]] == [("x", 5, None), ("y", 6, ["t"])]
    assert [r.decode_error for r in got] == [None, None, "null_value", "unknown_schema", "magic_byte"]


def test_values_that_do_not_fit_give_null(spark):
    schema = parse_schema('{"type": "record", "name": "a", "fields": [{"name": "x", "type": "string"}, {"name": "y", "type": ["null", "int"]}]}')
    rows = spark.createDataFrame([("a", None), (None, 1)], "x string, y int")
    assert [r.v for r in encode_nested(rows, schema, "v").orderBy(F.col("x").desc()).collect()] == [b"\x02a\x00", None]
