"""Top-k per group without sending a whole group to one task.

Rows are first ranked within ``(group, salt)`` sub-groups, where the salt
spreads a hot group over ``salts`` tasks, and only each sub-group's first
``k`` rows survive; a second ranking over at most ``salts * k`` rows per
group picks the final ``k``. Ties are broken by the given order, which must
be total for the result to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt: Column | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    ``salt`` defaults to a hash of all columns; pass a cheaper column (such
    as an offset) when rows have one.
    """
    s = salt if salt is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_tk_salt", F.pmod(s, F.lit(salts)))
    w1 = Window.partitionBy(*group_cols, "_tk_salt").orderBy(*order)
    pre = salted.withColumn("_tk_rn", F.row_number().over(w1)).filter(F.col("_tk_rn") <= k).drop("_tk_rn", "_tk_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)


def collect_ranked(df: DataFrame, group_cols: list[str], rank_col: str, items: dict[str, Column]) -> DataFrame:
    """One row per group with arrays of ``items`` in rank order (groups hold at most k rows)."""
    packed = F.struct(F.col(rank_col).alias("_r"), *[c.alias(n) for n, c in items.items()])
    agg = df.groupBy(*group_cols).agg(F.array_sort(F.collect_list(packed)).alias("_ranked"))
    return agg.select(*group_cols, *[F.col(f"_ranked.{n}").alias(n) for n in items])
