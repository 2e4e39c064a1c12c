"""Exact medians per key in bounded memory, however many rows a key holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DIGITS = ["_d0", "_d1", "_d2", "_d3"]


def lower_medians(rows: DataFrame, keys: list[str], value: str, out_col: str = "median") -> DataFrame:
    """``keys`` and the median of ``value``, the smaller middle one if their number is even.

    ``value`` holds whole numbers from 0 to 2**64 - 1; nulls don't count, and a key without
    values gives no row. Key columns must not be null.

    The median is found digit by digit, most significant first, in base 65,536. Each step counts
    the values by their next digit, so no task sees more than 65,536 rows of a key.
    """
    number = F.col(value).cast("decimal(20,0)")
    half = F.lit(1 << 32).cast("decimal(20,0)")
    low = (number % half).cast("bigint")
    high = ((number - number % half) / half).cast("bigint")
    digit = lambda x: [F.shiftright(x, 16), x.bitwiseAND(F.lit(0xFFFF))]
    split = rows.where(F.col(value).isNotNull()).select(
        *keys, *[d.alias(name) for d, name in zip(digit(high) + digit(low), _DIGITS, strict=True)]
    )
    place = split.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / 2).alias("_rank"))
    for i, name in enumerate(_DIGITS):
        known = [*keys, *_DIGITS[:i]]
        counts = split.groupBy(*known, name).agg(F.count(F.lit(1)).alias("_n")).join(place, known)
        up_to = F.sum("_n").over(Window.partitionBy(*known).orderBy(name).rowsBetween(Window.unboundedPreceding, 0))
        place = (
            counts.withColumn("_up_to", up_to)
            .where("_rank <= _up_to and _rank > _up_to - _n")
            .select(*known, name, (F.col("_rank") - F.col("_up_to") + F.col("_n")).alias("_rank"))
        )
    upper, lower = (F.shiftleft(a, 16).bitwiseOR(F.col(b)).cast("decimal(20,0)") for a, b in (_DIGITS[:2], _DIGITS[2:]))
    return place.select(*keys, (upper * F.lit(1 << 32).cast("decimal(10,0)") + lower).cast("decimal(20,0)").alias(out_col))
