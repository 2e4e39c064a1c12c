"""Registry-framed Avro: byte 0x00, a 4-byte big-endian schema id, then raw Avro.

Each value names its writer schema, so several versions mix in one topic.
Decoding plans one cursor walk per known schema id and lets each row run
only the walk of its own id (the others are guarded off), then aligns the
versions on field names into one struct.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrand.functions.avro import (
    RecordSchema,
    encode_record,
    decode_versions,
    is_flat,
    seal,
)
from logstrand.functions.binary import byte_at, int_from_bytes
from logstrand.functions.nested import decode_nested

MAGIC = 0
HEADER_BYTES = 5

# Schemas that go into a decode plan unasked.
FEW = 12

# Reasons a framed value is rejected, in the order they are checked.
REASON_MAGIC = "magic_byte"
REASON_UNKNOWN_SCHEMA = "unknown_schema"


def frame_schema_id(value: Column | str) -> Column:
    """Writer schema id of a framed value; null unless it has a valid header."""
    v = F.col(value) if isinstance(value, str) else value
    ok = (F.octet_length(v) >= HEADER_BYTES) & (byte_at(v, 1) == MAGIC)
    return F.when(ok, int_from_bytes(v, 2))


def frame_header(schema_id: int) -> bytes:
    return bytes([MAGIC]) + int(schema_id).to_bytes(4, "big", signed=True)


def encode_framed(schema_id: int, schema: RecordSchema, values: dict[str, Column]) -> Column:
    """Framed value: header for ``schema_id`` then the raw Avro record."""
    return F.concat(F.lit(frame_header(schema_id)), encode_record(schema, values))


def schemas_in_use(
    df: DataFrame, value_col: str, schemas: dict[int, RecordSchema], few: int = FEW
) -> dict[int, RecordSchema]:
    """The schemas that the decode of ``df`` needs.

    Every schema in a decode plan makes it larger, so with more than ``few`` of them, or one that
    is not flat, the ids that the values name are looked up first. A stream keeps all schemas.
    """
    if df.isStreaming or (len(schemas) <= few and all(map(is_flat, schemas.values()))):
        return schemas
    ids = df.select(frame_schema_id(value_col).alias("id")).where(F.col("id").isin(list(schemas))).distinct()
    named = {r.id for r in ids.collect()}
    return {k: s for k, s in schemas.items() if k in named} or dict([*schemas.items()][:1])


def replace_field(
    df: DataFrame,
    value_col: str,
    schemas: dict[int, RecordSchema],
    name: str,
    encoded: Callable[[Column], Column],
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the framed value with field ``name`` replaced; null if it does not decode.

    ``encoded`` turns the field's value into the Avro encoding of the new one. Nulls and all other
    bytes of the record stay as they are, so nothing else is encoded anew. Later bytes are dropped.
    """
    sid, v = F.col("_fr_sid"), F.col(value_col)
    df = df.withColumn("_fr_sid", frame_schema_id(v))
    df, plan = decode_versions(df, value_col, schemas, "_fr_sid", HEADER_BYTES + 1, prefix="_fr_", cursors=True)
    found = [(k, plan.values[k][name], *spans[name]) for k, spans in plan.spans.items() if name in spans]
    old, first, after = (F.coalesce(F.lit(None), *[F.when(sid == f[0], f[i]) for f in found]) for i in (1, 2, 3))
    part = lambda start, end: F.substring(v, start.cast("int"), (end - start).cast("int"))
    one = F.lit(1)
    new = F.when(old.isNull(), part(one, plan.end)).otherwise(F.concat(part(one, first), encoded(old), part(after, plan.end)))
    return seal(df, {out_col: F.when(plan.error.isNull() & plan.end.isNotNull(), new)}, ["_fr_sid", *plan.temp_columns])


def aligned_fields(schemas: dict[int, RecordSchema]) -> list[tuple[str, str]]:
    """Field names across versions in order of first appearance, with a common Spark type."""
    order: list[str] = []
    types: dict[str, set[str]] = {}
    for sid in sorted(schemas):
        for f in schemas[sid].fields:
            if f.name not in types:
                order.append(f.name)
                types[f.name] = set()
            types[f.name].add(f.type.spark_type())
    out = []
    for name in order:
        ts = types[name]
        if ts <= {"int", "bigint"}:
            out.append((name, "bigint" if "bigint" in ts else "int"))
        elif len(ts) == 1:
            out.append((name, next(iter(ts))))
        else:
            out.append((name, "string"))
    return out


def decode_framed(
    df: DataFrame,
    value_col: str,
    schemas: dict[int, RecordSchema],
    fields: list[tuple[str, str]] | None = None,
    record_col: str = "record",
    id_col: str = "schema_id",
    error_col: str = "decode_error",
    keep_per_version: bool = False,
) -> DataFrame:
    """Decode framed values into ``id_col``, an aligned ``record_col`` struct and ``error_col``.

    ``fields`` is a list of ``(name, spark type)`` for the struct; by default
    all fields of all versions. A field the writer lacks is null. The error is
    null for decoded rows, else the first that applies of 'null_value',
    'magic_byte', 'unknown_schema', 'payload' or 'int_range'. Bytes after the
    record are ignored.

    With ``keep_per_version`` the per-version field presence is kept as
    ``{record_col}_present``: an array of the field names the writer has.
    """
    fields = fields if fields is not None else aligned_fields(schemas)
    sid = "_fr_sid"
    v = F.col(value_col)
    df = df.withColumn(sid, frame_schema_id(v))
    sid_c = F.col(sid)
    decode = decode_versions if all(map(is_flat, schemas.values())) else decode_nested
    df, plan = decode(df, value_col, schemas, sid, HEADER_BYTES + 1, prefix="_fr_")
    err = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(sid_c.isNull(), F.lit(REASON_MAGIC))
        .when(~sid_c.isin(list(schemas)), F.lit(REASON_UNKNOWN_SCHEMA))
        .otherwise(plan.error)
    )
    df = df.withColumn("_fr_e", err)
    err = F.col("_fr_e")
    members = []
    for name, typ in fields:
        e = None
        for k, vals in plan.values.items():
            if name in vals:
                x = vals[name].cast(typ)
                e = F.when(sid_c == k, x) if e is None else e.when(sid_c == k, x)
        members.append((e if e is not None else F.lit(None)).cast(typ).alias(name))
    rec = F.when(err.isNull(), F.struct(*members))
    out = {id_col: sid_c, record_col: rec, error_col: err}
    if keep_per_version:
        present = None
        for k, s in schemas.items():
            arr = F.array(*[F.lit(n) for n in s.field_names])
            present = F.when(sid_c == k, arr) if present is None else present.when(sid_c == k, arr)
        out[f"{record_col}_present"] = present
    return seal(df, out, [sid, "_fr_e", *plan.temp_columns])
