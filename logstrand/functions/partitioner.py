"""The topic partition that a producer sends a key to: 32-bit MurmurHash2 of its bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrand.functions.binary import byte_at, col_of

SEED, FACTOR = 0x9747B28C, 0x5BD1E995
_LOW32 = 0xFFFFFFFF


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _times(x: Column) -> Column:
    # Both factors are below 2**32 and 2**31, so the product fits a long.
    return (x * F.lit(FACTOR)).bitwiseAND(F.lit(_LOW32))


def _fold(x: Column, bits: int) -> Column:
    return _with(x, lambda v: v.bitwiseXOR(F.shiftright(v, bits)))


def murmur2(key: Column | str) -> Column:
    """The unsigned 32-bit hash of a binary column as a long; null for null."""
    b = col_of(key)
    size = F.octet_length(b)
    words = F.floor(size / 4).cast("int")

    def little_endian(word: Column, width: int) -> Column:
        parts = [F.shiftleft(byte_at(b, word * 4 + i + 1).cast("bigint"), 8 * i) for i in range(width)]
        return sum(parts[1:], parts[0])

    def mix(h: Column, word: Column) -> Column:
        return _times(h).bitwiseXOR(_times(_fold(_times(little_endian(word, 4)), 24)))

    start = F.lit(SEED).bitwiseXOR(size.cast("bigint"))
    full = F.when(words > 0, F.aggregate(F.sequence(F.lit(0), words - 1), start, mix)).otherwise(start)
    # Bytes past the end read as 0.
    whole = _with(full, lambda h: F.when(size % 4 == 0, h).otherwise(_times(h.bitwiseXOR(little_endian(words, 3)))))
    return F.when(b.isNotNull(), _fold(_times(_fold(whole, 13)), 15))


def key_partition(key: Column | str, partitions: int) -> Column:
    """The partition of a key among ``partitions``; null for null keys."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
