"""Avro binary encoding as Spark column expressions.

Topic values hold single Avro records in the binary encoding (no container
header). This module turns a record schema into Catalyst expressions:

* decoding compiles each schema to a short list of read operations and walks
  the value with a byte cursor held in a column; rows of all schema versions
  walk in lockstep, one projection step per operation, so the plan grows with
  the longest schema, not with the number of versions, and runs as generated
  JVM code (see ``decode_versions``);
* encoding concatenates per-field binary pieces.

This covers flat records, whose fields are null, boolean, int, long, float,
double, string, bytes, enum, fixed or unions of null with one of these.
``logstrand.functions.nested`` reads and writes all others.

Varints are zigzag-encoded, little-endian groups of 7 bits with the high bit
set on every byte but the last (at most 10 bytes for a long).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrand.functions.binary import utf8_text

NO_DEFAULT = object()

# Decode failure reasons.
REASON_PAYLOAD = "payload"
REASON_INT_RANGE = "int_range"

_PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
_SPARK_TYPES = {
    "null": "string",
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
    "enum": "string",
    "fixed": "binary",
}


@dataclass(frozen=True)
class AvroType:
    kind: str
    branches: tuple["AvroType", ...] = ()
    symbols: tuple[str, ...] = ()
    size: int = 0
    name: str = ""
    fields: tuple["AvroField", ...] = ()

    @property
    def nullable(self) -> bool:
        return self.kind == "union" and any(b.kind == "null" for b in self.branches)

    @property
    def value_type(self) -> "AvroType":
        """The non-null type a value takes: the single non-null branch of a union."""
        if self.kind != "union":
            return self
        others = [b for b in self.branches if b.kind != "null"]
        if len(others) != 1:
            raise NotImplementedError(f"union {self.describe()} has several non-null branches")
        return others[0]

    @property
    def members(self) -> list[tuple[int, "AvroType"]]:
        """The branches of a union that hold values, with their places."""
        return [(i, b) for i, b in enumerate(self.branches) if b.kind != "null"]

    def spark_type(self) -> str:
        """The Spark type: a union with several kinds of values is a struct of member0, member1, ..."""
        if self.kind == "union" and len(self.members) != 1:
            inner = ",".join(f"member{i}:{b.spark_type()}" for i, (_, b) in enumerate(self.members))
            return f"struct<{inner}>" if inner else _SPARK_TYPES["null"]
        t = self.value_type
        if t.kind == "array":
            return f"array<{t.branches[0].spark_type()}>"
        if t.kind == "map":
            return f"map<string,{t.branches[0].spark_type()}>"
        if t.kind == "record":
            return "struct<" + ",".join(f"{f.name}:{f.type.spark_type()}" for f in t.fields) + ">"
        return _SPARK_TYPES[t.kind]

    def describe(self) -> str:
        if self.kind == "union":
            return "[" + ",".join(b.describe() for b in self.branches) + "]"
        return self.name or self.kind


@dataclass(frozen=True)
class AvroField:
    name: str
    type: AvroType
    default: Any = field(default=NO_DEFAULT, compare=False)

    @property
    def has_default(self) -> bool:
        return self.default is not NO_DEFAULT


@dataclass(frozen=True)
class RecordSchema:
    name: str
    fields: tuple[AvroField, ...]

    def field(self, name: str) -> AvroField | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def spark_ddl(self) -> str:
        return ",".join(f"{f.name}:{f.type.spark_type()}" for f in self.fields)


def _parse_type(node: Any, named: dict[str, AvroType]) -> AvroType:
    if isinstance(node, str):
        if node in _PRIMITIVES:
            return AvroType(node)
        if node in named:
            return named[node]
        raise ValueError(f"unknown Avro type {node!r}")
    if isinstance(node, list):
        return AvroType("union", branches=tuple(_parse_type(b, named) for b in node))
    if isinstance(node, dict):
        kind = node["type"]
        if kind in _PRIMITIVES:
            return AvroType(kind)
        name = node.get("name", "")
        if kind == "enum":
            t = AvroType("enum", symbols=tuple(node["symbols"]), name=name)
        elif kind == "fixed":
            t = AvroType("fixed", size=int(node["size"]), name=name)
        elif kind == "record":
            fields = tuple(
                AvroField(f["name"], _parse_type(f["type"], named), f.get("default", NO_DEFAULT))
                for f in node["fields"]
            )
            t = AvroType("record", name=name, fields=fields)
        elif kind in ("array", "map"):
            t = AvroType(kind, branches=(_parse_type(node.get("items", node.get("values")), named),))
        else:
            raise ValueError(f"unknown Avro type {kind!r}")
        if name:
            named[name] = t
        return t
    raise ValueError(f"bad Avro schema node {node!r}")


def parse_schema(text: str) -> RecordSchema:
    """Parse the JSON text of an Avro record schema."""
    t = _parse_type(json.loads(text), {})
    if t.kind != "record":
        raise ValueError("a topic value schema must be a record")
    return RecordSchema(t.name, t.fields)


# --------------------------------------------------------------------------
# Encoding


def encode_varint(n: Column) -> Column:
    """Zigzag varint bytes of a long, in shortest form (null stays null)."""
    x = n.cast("bigint")
    z = F.shiftleft(x, 1).bitwiseXOR(F.shiftright(x, 63))
    parts = []
    for i in range(10):
        group = F.shiftrightunsigned(z, 7 * i).bitwiseAND(F.lit(127))
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0 if i < 9 else F.lit(False)
        byte = F.when(more, group.bitwiseOR(F.lit(128))).otherwise(group)
        hex2 = F.lpad(F.hex(byte), 2, "0")
        if i == 0:
            parts.append(hex2)
        else:
            parts.append(F.when(F.shiftrightunsigned(z, 7 * i) != 0, hex2).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def ieee_bits(x: Column, exp_bits: int, mant_bits: int) -> Column:
    """The IEEE-754 bit pattern of ``x`` (a double holding the value) as a long."""
    bias = (1 << (exp_bits - 1)) - 1
    a = F.abs(x)
    negative = (x < 0) | (x.cast("string") == "-0.0")
    sign = F.when(negative, F.shiftleft(F.lit(1).cast("bigint"), mant_bits + exp_bits)).otherwise(F.lit(0).cast("bigint"))
    guess = F.floor(F.log2(a)).cast("bigint")
    e = F.when(F.pow(F.lit(2.0), guess) > a, guess - 1).when(F.pow(F.lit(2.0), guess + 1) <= a, guess + 1).otherwise(guess)
    normal = F.shiftleft((e + bias).cast("bigint"), mant_bits).bitwiseOR(
        ((a / F.pow(F.lit(2.0), e) - 1) * F.lit(float(1 << mant_bits))).cast("bigint")
    )
    subnormal = (a / F.lit(2.0 ** (1 - bias - mant_bits))).cast("bigint")
    top = (1 << exp_bits) - 1
    body = (
        F.when(F.isnan(x), F.lit((top << mant_bits) | (1 << (mant_bits - 1))).cast("bigint"))
        .when(a == float("inf"), F.lit(top << mant_bits).cast("bigint"))
        .when(a == 0, F.lit(0).cast("bigint"))
        .when(e < 1 - bias, subnormal)
        .otherwise(normal)
    )
    return F.when(x.isNotNull(), sign.bitwiseOR(body))


def _le_bytes(bits: Column, width: int) -> Column:
    """The low ``width`` bytes of a long, least significant first."""
    swapped = F.shiftrightunsigned(_bswap(bits), 64 - 8 * width) if width < 8 else _bswap(bits)
    return F.unhex(F.lpad(F.hex(swapped), 2 * width, "0"))


def encode_value(t: AvroType, v: Column) -> Column:
    """Binary encoding of one value of type ``t``; null when ``v`` cannot be encoded."""
    k = t.kind
    if k == "null":
        return F.lit(b"")
    if k == "boolean":
        return F.when(v, F.lit(b"\x01")).when(~v, F.lit(b"\x00"))
    if k in ("int", "long"):
        return encode_varint(v)
    if k == "double":
        return _le_bytes(ieee_bits(v.cast("double"), 11, 52), 8)
    if k == "float":
        return _le_bytes(ieee_bits(v.cast("float").cast("double"), 8, 23), 4)
    if k == "string":
        raw = v.cast("binary")
        return F.concat(encode_varint(F.octet_length(raw)), raw)
    if k == "bytes":
        return F.concat(encode_varint(F.octet_length(v)), v)
    if k == "fixed":
        return F.when(F.octet_length(v) == t.size, v)
    if k == "enum":
        idx = F.array_position(F.array(*[F.lit(s) for s in t.symbols]), v) - 1
        return F.when(idx >= 0, encode_varint(idx))
    if k == "union":
        vt = t.value_type
        branch = t.branches.index(vt)
        null_idx = next((i for i, b in enumerate(t.branches) if b.kind == "null"), None)
        present = F.concat(encode_varint(F.lit(branch)), encode_value(vt, v))
        if null_idx is None:
            return present
        return F.when(v.isNull(), encode_varint(F.lit(null_idx))).otherwise(present)
    raise NotImplementedError(f"encoding Avro {k} is not supported")


def encode_record(schema: RecordSchema, values: dict[str, Column]) -> Column:
    """Avro binary encoding of a record whose fields come from ``values``.

    A field missing from ``values`` takes its schema default. The result is
    null when a required (non-union) field is null.
    """
    pieces = []
    for f in schema.fields:
        if f.name in values:
            v = values[f.name]
        elif f.has_default:
            v = F.lit(f.default)
        else:
            raise ValueError(f"no value for field {f.name!r} and it has no default")
        pieces.append(encode_value(f.type, v))
    return F.concat(*pieces) if pieces else F.lit(b"")


# --------------------------------------------------------------------------
# Decoding


def _zigzag(z: Column) -> Column:
    return F.shiftrightunsigned(z, 1).bitwiseXOR(F.lit(0) - z.bitwiseAND(F.lit(1)))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= (1 << 63) else x


def _lit(x: int) -> Column:
    return F.lit(_signed(x)).cast("bigint")


def _bswap(x: Column) -> Column:
    """Reverse the byte order of a long."""
    m8, m16 = _lit(0x00FF00FF00FF00FF), _lit(0x0000FFFF0000FFFF)
    x = F.shiftrightunsigned(x, 8).bitwiseAND(m8).bitwiseOR(F.shiftleft(x.bitwiseAND(m8), 8))
    x = F.shiftrightunsigned(x, 16).bitwiseAND(m16).bitwiseOR(F.shiftleft(x.bitwiseAND(m16), 16))
    return F.shiftrightunsigned(x, 32).bitwiseOR(F.shiftleft(x, 32))


def le_word(b: Column, pos: Column) -> Column:
    """The 8 bytes at ``pos`` as a little-endian long; bytes past the end read as zero."""
    be = F.conv(F.rpad(F.hex(F.substr(b, pos, F.lit(8))), 16, "0"), 16, -10).cast("bigint")
    return _bswap(be)


def _squeeze(x: Column) -> Column:
    """Drop the top bit of each byte of a little-endian word, packing the 7-bit groups."""
    x = x.bitwiseAND(_lit(0x7F7F7F7F7F7F7F7F))
    x = x.bitwiseAND(_lit(0x007F007F007F007F)).bitwiseOR(
        F.shiftrightunsigned(x.bitwiseAND(_lit(0x7F007F007F007F00)), 1)
    )
    x = x.bitwiseAND(_lit(0x00003FFF00003FFF)).bitwiseOR(
        F.shiftrightunsigned(x.bitwiseAND(_lit(0x3FFF00003FFF0000)), 2)
    )
    return x.bitwiseAND(_lit(0x000000000FFFFFFF)).bitwiseOR(
        F.shiftrightunsigned(x.bitwiseAND(_lit(0x0FFFFFFF00000000)), 4)
    )


def varint_length(w: Column, b8: Column, b9: Column) -> Column:
    """Byte length of the varint whose first 8 bytes are ``w`` (little-endian), then ``b8``, ``b9``.

    Null when no byte of the first ten ends it.
    """
    # Bit 8i is set where byte i has no continuation bit; shifting first keeps
    # the word positive, so isolating the lowest set bit cannot overflow.
    stops = F.shiftrightunsigned(F.bitwise_not(w).bitwiseAND(_lit(0x8080808080808080)), 7)
    lowest = stops.bitwiseAND(F.lit(0).cast("bigint") - stops)
    first_stop = F.bit_count(lowest - 1)
    return (
        F.when(stops != 0, F.shiftright(first_stop, 3) + 1)
        .when(b8 < 128, F.lit(9))
        .when(b9 < 128, F.lit(10))
    )


def varint_value(w: Column, b8: Column, b9: Column, length: Column) -> Column:
    """Zigzag-decoded value of a varint of ``length`` bytes (see ``varint_length``)."""
    # Masks keeping the first 1 to 7 bytes of a little-endian word.
    masks = F.array(*[F.lit((1 << (8 * n)) - 1).cast("bigint") for n in range(1, 8)])
    mask = F.when(length >= 8, F.lit(-1).cast("bigint")).otherwise(F.element_at(masks, length))
    z = _squeeze(w.bitwiseAND(mask))
    z = z.bitwiseOR(F.when(length >= 9, F.shiftleft(b8.cast("bigint").bitwiseAND(F.lit(127)), 56)).otherwise(0))
    z = z.bitwiseOR(F.when(length >= 10, F.shiftleft(b9.cast("bigint").bitwiseAND(F.lit(1)), 63)).otherwise(0))
    return _zigzag(z)


# Read operations a schema compiles to. Every Avro value of a supported
# type is one of these, or a union index followed by the value's operation.
OP_LONG, OP_INT, OP_INDEX, OP_BYTES, OP_FIXED, OP_BOOL, OP_FLOAT, OP_DOUBLE = 1, 2, 3, 4, 5, 6, 7, 8
_VARINT_OPS = (OP_LONG, OP_INT, OP_INDEX, OP_BYTES)


@dataclass(frozen=True)
class _Op:
    kind: int
    size: int = 0  # fixed: byte count
    branches: int = 0  # union index: branch count
    value_branch: int = -1  # union index: branch that carries a value
    guards_next: bool = False  # union index: the next op runs only for value_branch


@dataclass(frozen=True)
class _Slot:
    """Where a field's value lands: the op index and how to present it."""

    op: int
    kind: str  # long, int, text, bytes, bool, enum
    symbols: tuple[str, ...] = ()


def compile_schema(schema: RecordSchema) -> tuple[list[_Op], dict[str, _Slot | None]]:
    """Compile a record schema into read ops and the slot of each field (None: always null)."""
    ops: list[_Op] = []
    slots: dict[str, _Slot | None] = {}
    for f in schema.fields:
        t = f.type
        if t.kind == "union":
            vt = t.value_type if any(b.kind != "null" for b in t.branches) else None
            if vt is None:
                ops.append(_Op(OP_INDEX, branches=len(t.branches)))
                slots[f.name] = None
                continue
            ops.append(_Op(OP_INDEX, branches=len(t.branches), value_branch=t.branches.index(vt), guards_next=True))
            t = vt
        k = t.kind
        if k == "null":
            slots[f.name] = None
            continue
        if k == "long":
            ops.append(_Op(OP_LONG))
            slots[f.name] = _Slot(len(ops) - 1, "long")
        elif k == "int":
            ops.append(_Op(OP_INT))
            slots[f.name] = _Slot(len(ops) - 1, "int")
        elif k == "enum":
            ops.append(_Op(OP_INT))
            slots[f.name] = _Slot(len(ops) - 1, "enum", t.symbols)
        elif k in ("string", "bytes"):
            ops.append(_Op(OP_BYTES))
            slots[f.name] = _Slot(len(ops) - 1, "text" if k == "string" else "bytes")
        elif k == "fixed":
            ops.append(_Op(OP_FIXED, size=t.size))
            slots[f.name] = _Slot(len(ops) - 1, "bytes")
        elif k == "boolean":
            ops.append(_Op(OP_BOOL))
            slots[f.name] = _Slot(len(ops) - 1, "bool")
        elif k in ("float", "double"):
            ops.append(_Op(OP_FLOAT if k == "float" else OP_DOUBLE))
            slots[f.name] = _Slot(len(ops) - 1, k)
        else:
            raise NotImplementedError(f"decoding Avro {k} is not supported")
    return ops, slots


def is_flat(schema: RecordSchema) -> bool:
    """Whether column expressions can decode the schema's records."""
    try:
        compile_schema(schema)
    except NotImplementedError:
        return False
    return True


def _sql_long(x: int) -> str:
    """A bigint SQL literal for a 64-bit pattern."""
    v = _signed(x)
    return f"({v}L)" if v >= 0 else f"(-{-v}L)"


def _sql_lit(v: object) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(int(v))


def _sql_ieee(bits: str, exp_bits: int, mant_bits: int) -> str:
    """SQL for the IEEE-754 value whose bit pattern is the integer ``bits``.

    Normal numbers are (1 + m / 2^p) * 2^(e - bias) and subnormal ones
    m * 2^(1 - bias - p); both products are exact in a double.
    """
    bias = (1 << (exp_bits - 1)) - 1
    e = f"(shiftright({bits}, {mant_bits}) & {(1 << exp_bits) - 1}L)"
    m = f"({bits} & {(1 << mant_bits) - 1}L)"
    sign = f"(CASE WHEN (shiftright({bits}, {mant_bits + exp_bits}) & 1L) = 1 THEN -1D ELSE 1D END)"
    return (
        f"(CASE WHEN {e} = {(1 << exp_bits) - 1} THEN (CASE WHEN {m} = 0 THEN {sign} * CAST('Infinity' AS DOUBLE) "
        f"ELSE CAST('NaN' AS DOUBLE) END) "
        f"WHEN {e} = 0 THEN {sign} * (CAST({m} AS DOUBLE) * pow(2D, {1 - bias - mant_bits})) "
        f"ELSE {sign} * ((1D + CAST({m} AS DOUBLE) / pow(2D, {mant_bits})) * pow(2D, CAST({e} AS DOUBLE) - {bias})) END)"
    )


def _sql_by_version(version: str | None, per_version: dict[int, object], sql_type: str) -> str:
    """SQL for a per-row parameter: the value for the row's schema version (null where it has none).

    The versions form a constant map, so each use is one lookup.
    """
    pairs = [(k, v) for k, v in per_version.items() if v is not None]
    if not pairs:
        return f"CAST(NULL AS {sql_type})"
    if version is None:
        return f"CAST({_sql_lit(pairs[0][1])} AS {sql_type})"
    entries = ", ".join(f"{int(k)}, CAST({_sql_lit(v)} AS {sql_type})" for k, v in pairs)
    return f"element_at(map({entries}), {version})"


@dataclass
class DecodePlan:
    """The decode of one or more schema versions as a DataFrame transformation."""

    values: dict[int, dict[str, Column]]  # schema key -> field -> value column
    error: Column
    temp_columns: list[str]
    # With ``cursors``: schema key -> field -> where its bytes begin and where the next byte after them is.
    spans: dict[int, dict[str, tuple[Column, Column]]] = field(default_factory=dict)
    end: Column | None = None  # the byte after the record; null if it does not decode


def decode_versions(
    df: DataFrame,
    payload: str,
    schemas: dict[int, RecordSchema],
    version: str | None,
    start: int,
    prefix: str = "_rd_",
    cursors: bool = False,
) -> tuple[DataFrame, DecodePlan]:
    """Decode column ``payload`` from byte ``start`` under the schema that column ``version`` selects.

    Each schema compiles to a list of read ops; all rows walk in lockstep,
    step ``i`` running op ``i`` of their own schema, so the plan has as many
    steps as the longest schema has ops whatever the number of versions.
    State per row is a cursor (1-based byte position, null once a read
    fails), the first error, and whether a union index skips the next op.
    Rows whose version is unknown read nothing. With a single schema pass
    ``version=None``. Bytes after the record are ignored. With ``cursors``
    the plan also tells where the bytes of each field are.

    The walk is generated as SQL expressions, one ``selectExpr`` per step:
    each column may refer to those defined before it (lateral aliases), and
    Spark turns the list into a chain of projections. A varint is read with 64-bit
    arithmetic: the next 8 bytes as a little-endian word, the first byte
    without a continuation bit found by counting trailing zeros, and the
    7-bit groups packed by three mask-and-shift steps.
    """
    compiled = {k: compile_schema(s) for k, s in schemas.items()}
    depth = max((len(ops) for ops, _ in compiled.values()), default=0)
    b = f"`{payload}`"
    ver = f"`{version}`" if version is not None else None
    known = "true" if ver is None else f"({ver} IN ({', '.join(str(int(k)) for k in schemas)}))"
    defs: list[tuple[str, str]] = []
    temps: list[str] = []

    def define(name: str, sql: str) -> str:
        defs.append((name, sql))
        return f"`{name}`"

    c = define(f"{prefix}cur0", f"CASE WHEN {known} AND {b} IS NOT NULL THEN CAST({int(start)} AS BIGINT) END")
    err = define(f"{prefix}err0", "CAST(NULL AS STRING)")
    skip = define(f"{prefix}skip0", "false")
    needed: dict[int, set[str]] = {}
    for ops, slots in compiled.values():
        for slot in slots.values():
            if slot is not None:
                kind = "s" if slot.kind in ("text", "bytes") else "d" if slot.kind in ("float", "double") else "v"
                needed.setdefault(slot.op, set()).add(kind)
    size_b = f"octet_length({b})"
    m8, m16 = _sql_long(0x00FF00FF00FF00FF), _sql_long(0x0000FFFF0000FFFF)
    masks = "array(" + ", ".join(_sql_long((1 << (8 * n)) - 1) for n in range(1, 8)) + ")"
    for i in range(depth):

        def param(attr: str, sql_type: str = "INT", step: int = i) -> str:
            per = {k: (getattr(ops[step], attr) if step < len(ops) else None) for k, (ops, _) in compiled.items()}
            return _sql_by_version(ver, per, sql_type)

        def n(tag: str, step: int = i) -> str:
            return f"{prefix}{tag}{step}"

        # Level 1: per-version parameters, the next 8 bytes as a little-endian
        # word, and bytes 9 and 10. The word's byte swap is written inline;
        # Spark evaluates its repeated parts once (subexpression elimination).
        k = define(n("kind"), param("kind"))
        branches = define(n("branches"), param("branches"))
        size = define(n("size"), param("size"))
        guards = define(n("guards"), param("guards_next", "BOOLEAN"))
        vbranch = define(n("vbranch"), param("value_branch"))
        be = f"CAST(conv(rpad(hex(substr({b}, {c}, 8)), 16, '0'), 16, -10) AS BIGINT)"
        x1 = f"((shiftrightunsigned({be}, 8) & {m8}) | shiftleft({be} & {m8}, 8))"
        x2 = f"((shiftrightunsigned({x1}, 16) & {m16}) | shiftleft({x1} & {m16}, 16))"
        w = define(n("w"), f"(shiftrightunsigned({x2}, 32) | shiftleft({x2}, 32))")
        b8 = define(n("b8_"), f"ascii(decode(substr({b}, {c} + 8, 1), 'ISO-8859-1'))")
        b9 = define(n("b9_"), f"ascii(decode(substr({b}, {c} + 9, 1), 'ISO-8859-1'))")
        # Level 2: the varint's length.
        act = define(n("act"), f"({c} IS NOT NULL AND {k} IS NOT NULL AND NOT {skip})")
        stops = f"shiftrightunsigned((~{w}) & {_sql_long(0x8080808080808080)}, 7)"
        ln = define(
            n("len"),
            f"CASE WHEN {stops} != 0 THEN shiftright(bit_count(({stops} & (0L - {stops})) - 1L), 3) + 1 "
            f"WHEN {b8} < 128 THEN 9 WHEN {b9} < 128 THEN 10 END",
        )
        # Level 3: its value, the 7-bit groups packed and zigzag-decoded.
        q0 = f"({w} & (CASE WHEN {ln} >= 8 THEN -1L ELSE element_at({masks}, {ln}) END) & {_sql_long(0x7F7F7F7F7F7F7F7F)})"
        q1 = f"(({q0} & {_sql_long(0x007F007F007F007F)}) | shiftrightunsigned({q0} & {_sql_long(0x7F007F007F007F00)}, 1))"
        q2 = f"(({q1} & {_sql_long(0x00003FFF00003FFF)}) | shiftrightunsigned({q1} & {_sql_long(0x3FFF00003FFF0000)}, 2))"
        z = (
            f"(({q2} & {_sql_long(0x000000000FFFFFFF)}) | shiftrightunsigned({q2} & {_sql_long(0x0FFFFFFF00000000)}, 4)"
            f" | (CASE WHEN {ln} >= 9 THEN shiftleft(CAST({b8} AS BIGINT) & 127L, 56) ELSE 0L END)"
            f" | (CASE WHEN {ln} >= 10 THEN shiftleft(CAST({b9} AS BIGINT) & 1L, 63) ELSE 0L END))"
        )
        val = define(n("val"), f"(shiftrightunsigned({z}, 1) ^ (0L - ({z} & 1L)))")
        found = f"({ln} IS NOT NULL AND {c} + {ln} - 1 <= {size_b})"
        after = f"({c} + {ln})"
        int_ok = f"({val} BETWEEN -2147483648 AND 2147483647)"
        small_ok = f"({found} AND {ln} <= 5 AND {int_ok})"
        byte0 = f"({w} & 255L)"
        ok = define(
            n("ok"),
            f"CASE WHEN {k} = {OP_LONG} THEN {found} "
            f"WHEN {k} = {OP_INT} THEN {found} AND {int_ok} "
            f"WHEN {k} = {OP_INDEX} THEN {small_ok} AND {val} >= 0 AND {val} < {branches} "
            f"WHEN {k} = {OP_BYTES} THEN {small_ok} AND {val} >= 0 AND {after} + {val} - 1 <= {size_b} "
            f"WHEN {k} = {OP_FIXED} THEN {c} + {size} - 1 <= {size_b} "
            f"WHEN {k} = {OP_BOOL} THEN {c} <= {size_b} AND {byte0} <= 1 "
            f"WHEN {k} = {OP_FLOAT} THEN {c} + 3 <= {size_b} "
            f"WHEN {k} = {OP_DOUBLE} THEN {c} + 7 <= {size_b} END",
        )
        good = f"({act} AND {ok})"
        if "v" in needed.get(i, ()):
            define(n("v"), f"CASE WHEN {good} THEN (CASE WHEN {k} = {OP_BOOL} THEN {byte0} ELSE {val} END) END")
        if "d" in needed.get(i, ()):
            define(
                n("d"),
                f"CASE WHEN {good} THEN (CASE WHEN {k} = {OP_DOUBLE} THEN {_sql_ieee(w, 11, 52)} "
                f"WHEN {k} = {OP_FLOAT} THEN {_sql_ieee(f'({w} & 4294967295L)', 8, 23)} END) END",
            )
        if "s" in needed.get(i, ()):
            define(
                n("s"),
                f"CASE WHEN {good} THEN (CASE WHEN {k} = {OP_BYTES} THEN substr({b}, {after}, {val}) "
                f"WHEN {k} = {OP_FIXED} THEN substr({b}, {c}, {size}) END) END",
            )
        moved = (
            f"CASE WHEN {k} IN ({OP_LONG}, {OP_INT}, {OP_INDEX}) THEN {after} WHEN {k} = {OP_BYTES} THEN {after} + {val} "
            f"WHEN {k} = {OP_FIXED} THEN {c} + {size} WHEN {k} = {OP_BOOL} THEN {c} + 1 "
            f"WHEN {k} = {OP_FLOAT} THEN {c} + 4 WHEN {k} = {OP_DOUBLE} THEN {c} + 8 END"
        )
        reason = (
            f"CASE WHEN {k} = {OP_INT} AND {found} AND NOT {int_ok} THEN '{REASON_INT_RANGE}' ELSE '{REASON_PAYLOAD}' END"
        )
        c_next = define(n("cur", i + 1), f"CASE WHEN NOT {act} THEN {c} WHEN {ok} THEN {moved} END")
        err = define(n("err", i + 1), f"coalesce({err}, CASE WHEN {act} AND NOT {ok} THEN {reason} END)")
        skip = define(
            n("skip", i + 1), f"coalesce({act} AND {k} = {OP_INDEX} AND {guards} AND {val} != {vbranch}, false)"
        )
        c = c_next
        # One select per step keeps each chain of lateral aliases short; the
        # step's scratch columns are dropped after it, so few columns stay
        # live and Spark can generate each projection as its own method.
        df = df.selectExpr("*", *[f"{sql} AS `{name}`" for name, sql in defs])
        keep = {n("cur", i + 1), n("err", i + 1), n("skip", i + 1), n("v"), n("s"), n("d")}
        if cursors:
            keep.add(n("cur"))
        scratch = [name for name, _ in defs if name not in keep]
        scratch += [x for x in (n("cur"), n("err"), n("skip")) if x in df.columns and x not in keep]
        df = df.drop(*scratch)
        temps.extend(name for name, _ in defs if name in keep)
        defs.clear()
    if defs:
        df = df.selectExpr("*", *[f"{sql} AS `{name}`" for name, sql in defs])
        temps.extend(name for name, _ in defs)
    values: dict[int, dict[str, Column]] = {}
    for key, (ops, slots) in compiled.items():
        fields: dict[str, Column] = {}
        for name, slot in slots.items():
            if slot is None:
                fields[name] = F.lit(None)
                continue
            vcol, scol = F.col(f"{prefix}v{slot.op}"), F.col(f"{prefix}s{slot.op}")
            if slot.kind == "long":
                fields[name] = vcol
            elif slot.kind == "int":
                fields[name] = vcol.cast("int")
            elif slot.kind == "bool":
                fields[name] = vcol == 1
            elif slot.kind in ("float", "double"):
                fields[name] = F.col(f"{prefix}d{slot.op}").cast(slot.kind)
            elif slot.kind == "enum":
                symbols = F.array(*[F.lit(x) for x in slot.symbols])
                fields[name] = F.element_at(symbols, (vcol + 1).cast("int"))
            elif slot.kind == "text":
                fields[name] = utf8_text(scol)
            else:
                fields[name] = scol
        values[key] = fields
    plan = DecodePlan(values, F.col(err.strip("`")), temps)
    if cursors:
        at = lambda i: F.col(f"{prefix}cur{i}")
        plan.spans = {k: {f: (at(s.op), at(s.op + 1)) for f, s in slots.items() if s} for k, (_, slots) in compiled.items()}
        plan.end = at(depth)
    return df, plan


def seal(df: DataFrame, outputs: dict[str, Column], drop: list[str]) -> DataFrame:
    """Add ``outputs`` behind a one-row generator and drop the work columns.

    A filter on a decoded column would otherwise be pushed down through
    every projection step and inline the walk into one expression; the
    generator keeps predicates on decoded columns above the decode.
    """
    keep = [c for c in df.columns if c not in set(drop) and c not in outputs]
    packed = F.array(F.struct(*[e.alias(n) for n, e in outputs.items()]))
    return df.select(*keep, F.inline(packed))


def decode_raw(
    df: DataFrame,
    value_col: str,
    schema: RecordSchema,
    out_col: str = "record",
    error_col: str = "decode_error",
) -> DataFrame:
    """Decode a raw Avro value column into a struct column plus an error column.

    A null value gives the error 'null_value'; a payload that ends early or is
    malformed gives 'payload'; an int beyond 32 bits gives 'int_range'.
    """
    from logstrand.functions.nested import decode_nested

    decode = decode_versions if is_flat(schema) else decode_nested
    df, plan = decode(df, value_col, {0: schema}, None, 1, prefix="_av_")
    df = df.withColumn("_av_e", F.when(F.col(value_col).isNull(), F.lit("null_value")).otherwise(plan.error))
    err = F.col("_av_e")
    members = [plan.values[0][f.name].cast(f.type.spark_type()).alias(f.name) for f in schema.fields]
    rec = F.when(err.isNull(), F.struct(*members))
    return seal(df, {out_col: rec, error_col: err}, [*plan.temp_columns, "_av_e"])
