"""Avro schema resolution between a writer and a reader schema.

The rules follow the Avro specification: record fields match by name; a
reader field the writer lacks takes the reader's default (and must have
one); writer-only fields are skipped; int promotes to long, float and
double, long to float and double, float to double, string and bytes to each
other; a non-union writer type resolves to a reader union holding a branch
it resolves to. A writer union resolves to a non-union reader type only for
the branches that do: statically only if every branch does, at run time
per record by the branch the writer chose.

These functions work on parsed schemas, on the driver, while a plan is
built; records are then resolved by column expressions.
"""

from __future__ import annotations

from logstrand.functions.avro import AvroType, RecordSchema

_PROMOTIONS = {
    "int": {"int", "long", "float", "double"},
    "long": {"long", "float", "double"},
    "float": {"float", "double"},
    "double": {"double"},
    "string": {"string", "bytes"},
    "bytes": {"bytes", "string"},
}


def type_resolves(writer: AvroType, reader: AvroType) -> bool:
    """Whether every value of ``writer`` can be read as ``reader``."""
    if writer.kind == "union":
        return all(type_resolves(b, reader) for b in writer.branches)
    if reader.kind == "union":
        return any(type_resolves(writer, b) for b in reader.branches)
    if writer.kind in _PROMOTIONS:
        return reader.kind in _PROMOTIONS[writer.kind]
    if writer.kind != reader.kind:
        return False
    if writer.kind in ("enum", "fixed", "record") and writer.name and reader.name and writer.name != reader.name:
        return False
    if writer.kind == "enum":
        return set(writer.symbols) <= set(reader.symbols)
    if writer.kind == "fixed":
        return writer.size == reader.size
    if writer.kind == "record":
        return schema_resolves(RecordSchema(writer.name, writer.fields), RecordSchema(reader.name, reader.fields))
    if writer.kind in ("array", "map"):
        return type_resolves(writer.branches[0], reader.branches[0])
    return writer.kind == reader.kind


def schema_resolves(writer: RecordSchema, reader: RecordSchema) -> bool:
    """Whether a reader with ``reader`` can read every record written with ``writer``."""
    for rf in reader.fields:
        wf = writer.field(rf.name)
        if wf is None:
            if not rf.has_default:
                return False
        elif not type_resolves(wf.type, rf.type):
            return False
    return True


def field_resolves_at_runtime(writer: AvroType, reader: AvroType) -> bool:
    """Whether a field can resolve for some records: a writer union needs one branch that does."""
    if writer.kind == "union":
        return any(type_resolves(b, reader) for b in writer.branches)
    return type_resolves(writer, reader)


def writer_can_feed(writer: RecordSchema, reader: RecordSchema) -> bool:
    """Whether some records of ``writer`` resolve to ``reader`` (the rest fail per record)."""
    for rf in reader.fields:
        wf = writer.field(rf.name)
        if wf is None:
            if not rf.has_default:
                return False
        elif not field_resolves_at_runtime(wf.type, rf.type):
            return False
    return True


def is_compatible(writer_json: str, reader_json: str) -> bool:
    from logstrand.functions.avro import parse_schema

    return schema_resolves(parse_schema(writer_json), parse_schema(reader_json))
