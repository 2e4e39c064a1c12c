"""Ranked lists: a 4-byte big-endian count n, then n elements, each a 4-byte
big-endian length and that many bytes.

The wire order carries no meaning; readers sort by their comparator.
Decoding walks the elements with ``aggregate`` over a cursor, which stays
in the JVM. The count is checked against the value size first, so a corrupt
count cannot make the walk longer than the value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrand.functions.avro import RecordSchema, decode_raw
from logstrand.functions.binary import col_of, int_from_bytes, long_from_bytes

REASON_TRUNCATED = "truncated"
REASON_ELEMENT_SIZE = "element_size"


def encode_long_list(items: Column | str) -> Column:
    """Encode an array of longs: count, then per element the length 8 and its 8 bytes."""
    arr = col_of(items)
    elems = F.transform(arr, lambda x: F.concat(F.lit("00000008"), F.lpad(F.hex(x), 16, "0")))
    return F.unhex(F.concat(F.lpad(F.hex(F.size(arr)), 8, "0"), F.array_join(elems, "")))


def decode_elements(value: Column | str) -> Column:
    """``struct<items: array<binary>, ok: boolean>`` for a non-empty value.

    ``ok`` is false when the value ends before its last element. Bytes after
    the last element are ignored.
    """
    v = col_of(value)
    size = F.octet_length(v)
    n = int_from_bytes(v, 1)
    count_fits = (size >= 4) & (n >= 0) & (n.cast("bigint") * 4 <= size - 4)
    start = F.struct(
        F.lit(5).alias("pos"),
        F.array().cast("array<binary>").alias("items"),
        F.lit(True).alias("ok"),
    )

    def step(acc: Column, _: Column) -> Column:
        pos = acc["pos"]
        length = int_from_bytes(v, pos)
        fits = acc["ok"] & (pos + 3 <= size) & (length >= 0) & (pos + 3 + length <= size)
        return F.struct(
            F.when(fits, pos + 4 + length).otherwise(pos).alias("pos"),
            F.when(fits, F.array_append(acc["items"], F.substr(v, pos + 4, length))).otherwise(acc["items"]).alias(
                "items"
            ),
            fits.alias("ok"),
        )

    walked = F.aggregate(F.array_repeat(F.lit(0), F.when(count_fits, n).otherwise(F.lit(0))), start, step)
    return F.when(
        count_fits,
        F.struct(walked["items"].alias("items"), walked["ok"].alias("ok")),
    ).otherwise(F.struct(F.array().cast("array<binary>").alias("items"), F.lit(False).alias("ok")))


def decode_long_list(value: Column | str) -> tuple[Column, Column]:
    """``(items array<bigint> in wire order, error)`` for a ranked list of 8-byte longs.

    Null or zero-length values give an empty list and no error.
    """
    v = col_of(value)
    dec = decode_elements(v)
    empty = v.isNull() | (F.octet_length(v) == 0)
    sizes_ok = F.forall(dec["items"], lambda e: F.octet_length(e) == 8)
    err = (
        F.when(empty, F.lit(None).cast("string"))
        .when(~dec["ok"], F.lit(REASON_TRUNCATED))
        .when(~sizes_ok, F.lit(REASON_ELEMENT_SIZE))
    )
    items = F.when(empty, F.array().cast("array<bigint>")).otherwise(
        F.transform(dec["items"], lambda e: long_from_bytes(e))
    )
    return items, err


def encode_list(elements: Column | str) -> Column:
    """Encode an array of binary elements: count, then each element's length and bytes."""
    arr = col_of(elements)
    parts = F.transform(arr, lambda x: F.concat(F.lpad(F.hex(F.octet_length(x)), 8, "0"), F.hex(x)))
    return F.unhex(F.concat(F.lpad(F.hex(F.size(arr)), 8, "0"), F.array_join(parts, "")))


def read_record_lists(
    df: DataFrame,
    key_cols: list[str],
    schema: RecordSchema,
    order: Callable[[Column], Column] = lambda items: F.sort_array(items, asc=False),
    value_col: str = "value",
) -> DataFrame:
    """The ranked lists of raw Avro records in ``df``: ``key_cols`` and items in the reader's order.

    ``order`` sorts the array of records, by default descending by their fields; the order of the
    elements in the bytes does not matter. ``key_cols`` tell the lists apart. Lists that end early
    or hold an element that does not decode are left out, as are null and zero-length values.
    """
    lists = df.select(*key_cols, decode_elements(value_col).alias("_list")).where("_list.ok")
    rows = decode_raw(lists.select(*key_cols, F.explode_outer("_list.items").alias("_item")), "_item", schema)
    bad = F.max(F.col("_item").isNotNull() & F.col("decode_error").isNotNull())
    found = rows.groupBy(*key_cols).agg(F.collect_list("record").alias("items"), bad.alias("_bad"))
    return found.where("not _bad").select(*key_cols, order(F.col("items")).alias("items"))
