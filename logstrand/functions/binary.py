"""Byte-level column functions for topic keys and values.

Everything here builds Catalyst expressions, so decoding runs inside the
JVM under whole-stage code generation; no row leaves for Python.

Conventions: positions are 1-based byte positions, as in Spark's
``substring`` on binary columns. Fixed-width integers are big-endian.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(b: Column | str) -> Column:
    """Decode UTF-8 bytes to text; each maximal invalid subsequence becomes U+FFFD.

    Null stays null and empty bytes give ''. Nothing is trimmed or normalized.
    """
    return F.make_valid_utf8(col_of(b).cast("string"))


def utf8_bytes(s: Column | str) -> Column:
    """Encode text as UTF-8 bytes (null stays null)."""
    return col_of(s).cast("binary")


def is_valid_utf8(b: Column | str) -> Column:
    return F.is_valid_utf8(col_of(b).cast("string"))


def latin1(b: Column | str) -> Column:
    """One character per byte, code point equal to the byte value."""
    return F.decode(col_of(b), "ISO-8859-1")


def byte_at(b: Column | str, pos: Column | int) -> Column:
    """Unsigned value (0-255) of the byte at 1-based ``pos``; 0 past the end."""
    return F.ascii(latin1(_substr(col_of(b), pos, 1)))


def _substr(b: Column, pos: Column | int, length: Column | int) -> Column:
    pos_c = pos if isinstance(pos, Column) else F.lit(pos)
    len_c = length if isinstance(length, Column) else F.lit(length)
    return F.substr(b, pos_c, len_c)


def fixed_hex(b: Column | str, pos: Column | int, width: int) -> Column:
    return F.hex(_substr(col_of(b), pos, width))


def long_from_bytes(b: Column | str, pos: Column | int = 1) -> Column:
    """Read 8 bytes at ``pos`` as a big-endian two's-complement long.

    The caller checks that 8 bytes are present.
    """
    return F.conv(fixed_hex(b, pos, 8), 16, -10).cast("bigint")


def int_from_bytes(b: Column | str, pos: Column | int = 1) -> Column:
    """Read 4 bytes at ``pos`` as a big-endian two's-complement int."""
    u = F.conv(fixed_hex(b, pos, 4), 16, 10).cast("bigint")
    return F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u).cast("int")


def long_to_bytes(n: Column | str) -> Column:
    """8-byte big-endian two's-complement encoding of a long (null stays null)."""
    return F.unhex(F.lpad(F.hex(col_of(n).cast("bigint")), 16, "0"))


def int_to_bytes(n: Column | str) -> Column:
    """4-byte big-endian encoding of an int or small long (low 32 bits)."""
    low = col_of(n).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(low), 8, "0"))


def low32(n: Column | str) -> Column:
    """The low 32 bits of a long read as a signed int (Java's long-to-int narrowing)."""
    x = col_of(n).cast("bigint")
    return F.shiftright(F.shiftleft(x, 32), 32).cast("int")


def long_key(b: Column | str) -> Column:
    """The long key of an 8-byte key; null for null keys or keys of another size."""
    c = col_of(b)
    return F.when(F.octet_length(c) == 8, long_from_bytes(c))


def is_long_key(b: Column | str) -> Column:
    return F.coalesce(F.octet_length(col_of(b)) == 8, F.lit(False))


def epoch_ms(ts: Column | str) -> Column:
    return F.unix_millis(col_of(ts))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour that contains ``ts``, independent of the session time zone."""
    ms = epoch_ms(ts)
    return F.timestamp_millis(F.floor(ms / F.lit(HOUR_MS)).cast("bigint") * F.lit(HOUR_MS))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, independent of the session time zone."""
    ms = epoch_ms(ts)
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))
