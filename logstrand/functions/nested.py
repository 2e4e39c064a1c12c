"""Avro records that hold arrays, maps, nested records or wide unions.

Column expressions cannot loop over blocks whose number only the bytes tell, so these records
are read and written by a small function per type inside Arrow batches. Flat records never come
here; see ``logstrand.functions.avro``.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from logstrand.functions.avro import REASON_INT_RANGE, REASON_PAYLOAD, AvroType, DecodePlan, RecordSchema

#: Reads a value at a position of the bytes; returns it and the position after it.
Reader = Callable[[bytes, int], tuple[Any, int]]
#: Appends a value to the bytes.
Writer = Callable[[bytearray, Any], None]


class IntRange(ValueError):
    """An int that needs more than 32 bits."""


def read_long(data: bytes, at: int) -> tuple[int, int]:
    bits = shift = 0
    while True:
        byte = data[at]
        at += 1
        bits |= (byte & 127) << shift
        if byte < 128:
            bits &= (1 << 64) - 1
            return (bits >> 1) ^ -(bits & 1), at
        shift += 7
        if shift > 63:
            raise ValueError("a varint of more than ten bytes")


def _int(data: bytes, at: int) -> tuple[int, int]:
    n, at = read_long(data, at)
    if not -(1 << 31) <= n < 1 << 31:
        raise IntRange
    return n, at


def _chunk(data: bytes, at: int, size: int) -> tuple[bytes, int]:
    if not 0 <= size <= len(data) - at:
        raise ValueError("the value ends early")
    return data[at : at + size], at + size


def _bytes(data: bytes, at: int) -> tuple[bytes, int]:
    size, at = read_long(data, at)
    return _chunk(data, at, size)


def _text(data: bytes, at: int) -> tuple[str, int]:
    raw, at = _bytes(data, at)
    return raw.decode("utf-8", "replace"), at


def _boolean(data: bytes, at: int) -> tuple[bool, int]:
    if data[at] > 1:
        raise ValueError("a boolean is 0 or 1")
    return data[at] == 1, at + 1


def _number(layout: str, size: int) -> Reader:
    def read(data: bytes, at: int) -> tuple[float, int]:
        raw, at = _chunk(data, at, size)
        return struct.unpack(layout, raw)[0], at

    return read


def _picked(choices: tuple) -> Reader:
    def read(data: bytes, at: int) -> tuple[Any, int]:
        i, at = read_long(data, at)
        if not 0 <= i < len(choices):
            raise ValueError("no such symbol or branch")
        return choices[i], at

    return read


def _blocks(item: Reader) -> Reader:
    """Items in blocks: a count, then so many items, until a count of 0. After a negative count comes the block's size."""

    def read(data: bytes, at: int) -> tuple[list, int]:
        found = []
        while True:
            n, at = read_long(data, at)
            if n == 0:
                return found, at
            if n < 0:
                _, at = read_long(data, at)
            if abs(n) > len(data) - at:
                raise ValueError("more items than bytes")
            for _ in range(abs(n)):
                value, at = item(data, at)
                found.append(value)

    return read


def _record(names: list[str], readers: list[Reader]) -> Reader:
    def read(data: bytes, at: int) -> tuple[dict, int]:
        out = {}
        for name, field in zip(names, readers, strict=True):
            out[name], at = field(data, at)
        return out, at

    return read


def _union(branches: tuple[AvroType, ...]) -> Reader:
    """The value itself if one branch has values, else a struct with a member for each such branch."""
    readers = [reader(b) for b in branches]
    places = [i for i, b in enumerate(branches) if b.kind != "null"]
    pick = _picked(tuple(range(len(branches))))

    def read(data: bytes, at: int) -> tuple[Any, int]:
        branch, at = pick(data, at)
        value, at = readers[branch](data, at)
        if len(places) > 1 and branch in places:
            value = {f"member{places.index(branch)}": value}
        return value, at

    return read


_PLAIN: dict[str, Reader] = {
    "null": lambda data, at: (None, at),
    "boolean": _boolean,
    "int": _int,
    "long": read_long,
    "float": _number("<f", 4),
    "double": _number("<d", 8),
    "bytes": _bytes,
    "string": _text,
}


def reader(t: AvroType) -> Reader:
    """The reader of a type."""
    if t.kind in _PLAIN:
        return _PLAIN[t.kind]
    if t.kind == "enum":
        return _picked(t.symbols)
    if t.kind == "fixed":
        return lambda data, at: _chunk(data, at, t.size)
    if t.kind == "array":
        return _blocks(reader(t.branches[0]))
    if t.kind == "map":
        entry = _record(["key", "value"], [_text, reader(t.branches[0])])

        def pair(data: bytes, at: int) -> tuple[tuple, int]:
            found, at = entry(data, at)
            return (found["key"], found["value"]), at

        return _blocks(pair)
    if t.kind == "union":
        return _union(t.branches)
    return _record([f.name for f in t.fields], [reader(f.type) for f in t.fields])


def decode_nested(
    df: DataFrame, payload: str, schemas: dict[int, RecordSchema], version: str | None, start: int, prefix: str = "_nr_"
) -> tuple[DataFrame, DecodePlan]:
    """As ``decode_versions``, for schemas with any types.

    Decodes column ``payload`` from byte ``start`` (1-based) under the schema that column
    ``version`` selects. Arrays and maps may come in several blocks. Bytes after the record are
    ignored; rows with an unknown version or a null payload read nothing.
    """
    types = [
        StructField(f"{prefix}{k}", StructType.fromDDL(f"r {AvroType('record', fields=s.fields).spark_type()}")[0].dataType)
        for k, s in schemas.items()
    ]
    error = StructField(f"{prefix}error", StringType())
    arrow = [to_arrow_type(f.dataType) for f in types]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {k: reader(AvroType("record", fields=s.fields)) for k, s in schemas.items()}
        only = next(iter(schemas)) if version is None else None
        for batch in batches:
            ids = batch[version].to_pylist() if version else [only] * batch.num_rows
            found: dict[int, list] = {k: [None] * batch.num_rows for k in schemas}
            errors: list[str | None] = [None] * batch.num_rows
            for i, (k, data) in enumerate(zip(ids, batch[payload], strict=True)):
                if k in readers and data.is_valid:
                    try:
                        found[k][i] = readers[k](data.as_py(), start - 1)[0]
                    except IntRange:
                        errors[i] = REASON_INT_RANGE
                    except (IndexError, ValueError):
                        errors[i] = REASON_PAYLOAD
            columns = [pa.array(found[k], kind) for k, kind in zip(schemas, arrow, strict=True)]
            names = [*batch.schema.names, *[f.name for f in types], error.name]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns, pa.array(errors, pa.string())], names)

    out = df.mapInArrow(decode, StructType([*df.schema.fields, *types, error]))
    values = {k: {f.name: F.col(f"{prefix}{k}")[f.name] for f in s.fields} for k, s in schemas.items()}
    return out, DecodePlan(values, F.col(error.name), [*[f.name for f in types], error.name])


def write_long(out: bytearray, n: int) -> None:
    bits = (n << 1) ^ (n >> 63)
    while bits > 127:
        out.append(bits & 127 | 128)
        bits >>= 7
    out.append(bits)


def _write_bytes(out: bytearray, raw: bytes) -> None:
    write_long(out, len(raw))
    out += raw


def _write_fixed(size: int) -> Writer:
    def write(out: bytearray, raw: bytes) -> None:
        if len(raw) != size:
            raise ValueError(f"a fixed value has {size} bytes")
        out += raw

    return write


def _write_blocks(item: Writer, ordered: Callable[[Any], list] = list) -> Writer:
    """All items as one block with a positive count, then the closing 0."""

    def write(out: bytearray, items: list) -> None:
        if items:
            write_long(out, len(items))
            for x in ordered(items):
                item(out, x)
        out.append(0)

    return write


def _write_union(t: AvroType) -> Writer:
    kinds = [b.kind for b in t.branches]
    members = [(i, writer(b)) for i, b in t.members]

    def write(out: bytearray, value: Any) -> None:
        if value is not None and len(members) > 1:
            given = [(m, value[f"member{k}"]) for k, m in enumerate(members)]
            (branch, encode), value = next(((m, x) for m, x in given if x is not None), (members[0], None))
        elif members:
            branch, encode = members[0]
        if value is None:
            write_long(out, kinds.index("null"))
        else:
            write_long(out, branch)
            encode(out, value)

    return write


_PLAIN_WRITERS: dict[str, Writer] = {
    "null": lambda out, x: None,
    "boolean": lambda out, x: out.append(int(x)),
    "int": write_long,
    "long": write_long,
    "float": lambda out, x: out.extend(struct.pack("<f", x)),
    "double": lambda out, x: out.extend(struct.pack("<d", x)),
    "bytes": _write_bytes,
    "string": lambda out, x: _write_bytes(out, x.encode()),
}


def writer(t: AvroType) -> Writer:
    """The writer of a type. It raises TypeError or ValueError for values that the type does not take."""
    if t.kind in _PLAIN_WRITERS:
        return _PLAIN_WRITERS[t.kind]
    if t.kind == "enum":
        return lambda out, x: write_long(out, t.symbols.index(x))
    if t.kind == "fixed":
        return _write_fixed(t.size)
    if t.kind == "array":
        return _write_blocks(writer(t.branches[0]))
    if t.kind == "map":
        value = writer(t.branches[0])

        def entry(out: bytearray, pair: tuple) -> None:
            _write_bytes(out, pair[0].encode())
            value(out, pair[1])

        return _write_blocks(entry, lambda pairs: sorted(pairs, key=lambda p: p[0].encode()))
    if t.kind == "union":
        return _write_union(t)
    fields = [(f.name, writer(f.type)) for f in t.fields]

    def record(out: bytearray, x: dict) -> None:
        for name, write in fields:
            write(out, x[name])

    return record


def encode_nested(df: DataFrame, schema: RecordSchema, out_col: str = "value", header: bytes = b"") -> DataFrame:
    """``df`` with the raw Avro record of its columns, after ``header``, in ``out_col``.

    The columns carry the names and Spark types of the schema's fields. A row with a null that the
    schema does not allow, or with another value that it does not take, gets a null. Arrays and
    maps are one block each; map entries ascend by the bytes of their keys.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = writer(AvroType("record", fields=schema.fields))
        for batch in batches:
            values: list[bytes | None] = []
            for row in batch.select(schema.field_names).to_pylist():
                out = bytearray(header)
                try:
                    write(out, row)
                    values.append(bytes(out))
                except (AttributeError, TypeError, ValueError):
                    values.append(None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())], [*batch.schema.names, out_col])

    return df.mapInArrow(encode, StructType([*df.schema.fields, StructField(out_col, BinaryType())]))
