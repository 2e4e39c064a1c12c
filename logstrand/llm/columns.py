"""Column expressions over the words of a text, evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The separators of plain words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def plain_words(text: Column) -> Column:
    """The maximal runs of characters that are no separators; an empty array for null."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[\\x20\\x09-\\x0D]+")).otherwise(
        F.array().cast("array<string>")
    )


def shingle_hashes(words: Column, n: int) -> Column:
    """A 64-bit hash of every run of ``n`` consecutive words, in order; empty below ``n`` words."""
    return bind(
        words,
        lambda w: F.when(
            F.size(w) >= n,
            F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*[w[i + k] for k in range(n)])),
        ).otherwise(F.array().cast("array<bigint>")),
    )
