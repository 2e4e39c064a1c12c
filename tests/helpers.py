"""Helpers for tests that build their own small topic tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from logstrand.sources.topics import ENVELOPE

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC)

REGISTRY_DDL = (
    "schema_id int, subject string, version int, schema_json string, deleted boolean, registered_at timestamp"
)
COMMITS_DDL = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string"

ACCOUNT_V1 = '{"type":"record","name":"account","fields":[{"name":"name","type":"string"},{"name":"val2","type":"long"}]}'
ACCOUNT_V2 = (
    '{"type":"record","name":"account","fields":[{"name":"name","type":["null","string"]},'
    '{"name":"val2","type":["null","long"]},{"name":"segment","type":"string","default":""}]}'
)
ACCOUNT_V3 = (
    '{"type":"record","name":"account","fields":[{"name":"name","type":"string"},{"name":"val2","type":"long"},'
    '{"name":"segment","type":"string","default":""},{"name":"opened_ms","type":["null","long"],"default":null}]}'
)
NAME_COUNTER = (
    '{"type":"record","name":"name_counter","fields":[{"name":"name","type":"string"},{"name":"counter","type":"int"}]}'
)
ID_NAME_COUNTER = (
    '{"type":"record","name":"id_name_counter","fields":[{"name":"id","type":"int"},{"name":"name","type":"string"},'
    '{"name":"counter","type":"int"}]}'
)
TRIPLE = (
    '{"type":"record","name":"triple","fields":[{"name":"str1","type":"string"},{"name":"str2","type":"string"},'
    '{"name":"int1","type":"int"}]}'
)

REGISTRY_ROWS = [
    (1, "crm.accounts.cdc-value", 1, ACCOUNT_V1, False, T0),
    (2, "crm.accounts.cdc-value", 2, ACCOUNT_V2, False, T0),
    (3, "crm.accounts.cdc-value", 3, ACCOUNT_V3, False, T0),
    (11, "names.numbered-value", 1, NAME_COUNTER, False, T0),
    (12, "accounts.remapped-value", 1, ID_NAME_COUNTER, False, T0),
    (13, "ops.triples-value", 1, TRIPLE, False, T0),
]


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def long_bytes(n: int) -> bytes:
    return n.to_bytes(8, "big", signed=True)


def zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        if z < 0x80:
            out.append(z)
            return bytes(out)
        out.append((z & 0x7F) | 0x80)
        z >>= 7


def avro_str(s: str) -> bytes:
    raw = s.encode("utf-8")
    return zigzag(len(raw)) + raw


def framed(schema_id: int, payload: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + payload


def account_v1(name: str, val2: int) -> bytes:
    return framed(1, avro_str(name) + zigzag(val2))


def account_v2(name: str | None, val2: int | None, segment: str = "") -> bytes:
    n = b"\x00" if name is None else b"\x02" + avro_str(name)
    v = b"\x00" if val2 is None else b"\x02" + zigzag(val2)
    return framed(2, n + v + avro_str(segment))


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def topic_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (key, value, topic, partition, offset, timestamp)."""
    return spark.createDataFrame(rows, ENVELOPE)


def registry_df(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or REGISTRY_ROWS, REGISTRY_DDL)


def sorted_rows(df: DataFrame, cols: list[str] | None = None) -> list[tuple]:
    rows = [tuple(r) for r in df.select(*(cols or df.columns)).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))
