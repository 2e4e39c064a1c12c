"""A schema that cannot be decoded stops only its own records; odd window keys stop none."""

from __future__ import annotations

from logstrand.functions import windowed as wk
from logstrand.plans.accounts import decode_accounts
from logstrand.sources.registry import load_registry, writer_schemas
from tests.helpers import REGISTRY_ROWS, account_v1, account_v2, long_bytes, registry_df, topic_df, ts

LONG_RECORD = '{"type": "record", "name": "a", "fields": [{"name": "x", "type": "long"}]}'
LIST_RECORD = '{"type": "record", "name": "b", "fields": [{"name": "x", "type": {"type": "array", "items": "long"}}]}'


def test_unreadable_schemas_are_left_out(spark):
    rows = [(1, "a", 1, False, LONG_RECORD), (2, "b", 1, False, LIST_RECORD), (3, "c", 1, False, '"string"')]
    table = spark.createDataFrame(rows, "schema_id int, subject string, version int, deleted boolean, schema_json string")
    registry = load_registry(table)
    assert set(registry) == {1, 2, 3}
    assert set(writer_schemas(registry)) == {1, 2}


def test_text_keys_are_no_windowed_keys(spark):
    keys = spark.createDataFrame([(b"acct-12345678",), (b"k" + (3_600_000).to_bytes(8, "big"),)], "key binary")
    got = keys.select(wk.window_key_error("key").alias("e"), wk.window_start("key").isNull().alias("none")).collect()
    assert [(r.e, r.none) for r in got] == [("window_start", True), (None, False)]


def test_unrelated_schemas_stay_out_of_the_plan(spark):
    fields = ", ".join(f'{{"name": "f{i}", "type": "long"}}' for i in range(10))
    record = f'{{"type": "record", "name": "r", "fields": [{fields}]}}'
    others = [(1000 + i, f"other-{i}", 1, record, False, ts(0)) for i in range(500)] + [(2000, "nested", 1, LIST_RECORD, False, ts(0))]
    values = [account_v1("a", 1), account_v2("b", 2), None, b"\x00\x00\x00\x00\x63"]
    changes = topic_df(spark, [(long_bytes(i), v, "t", 0, i, ts(i)) for i, v in enumerate(values)])
    used = [r for r in REGISTRY_ROWS if r[0] in (1, 2)]
    few, many = (decode_accounts(changes, load_registry(registry_df(spark, rows))) for rows in (used, used + others))
    size = lambda df: len(df._jdf.queryExecution().analyzed().toString())
    assert size(many) < 1.05 * size(few)
    assert sorted(map(repr, few.collect())) == sorted(map(repr, many.collect()))
