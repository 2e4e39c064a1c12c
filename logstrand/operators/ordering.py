"""Order-dependent operators that stay parallel under skew.

A window partitioned by key sends every row of a key to one task, and a
window partitioned by a topic partition sends the whole partition there.
With one account holding a large share of a topic, that task would hold it
all. These operators split each group further by an offset bucket:

1. inside a bucket, a window over ``(group, bucket)`` does the work;
2. a small table with one row per non-empty ``(group, bucket)`` carries
   what crosses bucket edges (the last row, a running maximum, a count);
3. that table is joined back on ``(group, bucket)``.

The edge table has one row per non-empty bucket of a group: few for a hot
group, up to one per record where a group's records lie far apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Offsets per bucket for per-group ordering.
DEFAULT_WIDTH = 1 << 16
# Offsets per bucket of a global numbering, and buckets whose counts one task adds up.
NUMBERING_WIDTH, SPAN = 1 << 14, 1 << 12

_B = "_ord_bucket"


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def with_previous(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    carry: dict[str, Column],
    out_col: str = "prev",
    width: int = DEFAULT_WIDTH,
    following: bool = False,
) -> DataFrame:
    """Add ``out_col``: a struct of ``carry`` taken from the previous row of the group.

    Rows are ordered by ``order_cols`` (the first is a non-negative offset
    used for bucketing). The first row of a group gets null. With
    ``following`` the struct comes from the next row instead, and the last
    row gets null. Group columns must not be null.
    """
    packed = F.struct(*[e.alias(n) for n, e in carry.items()])
    order = [F.col(c) for c in order_cols]
    rank_key = F.struct(*order)
    d = df.withColumns({_B: _bucket(order_cols[0], width), "_ord_v": packed})
    w = Window.partitionBy(*group_cols, _B).orderBy(*order)
    near = F.lead("_ord_v").over(w) if following else F.lag("_ord_v").over(w)
    d = d.withColumn("_ord_near", near)
    edge_row = F.min_by("_ord_v", rank_key) if following else F.max_by("_ord_v", rank_key)
    edges = d.groupBy(*group_cols, _B).agg(edge_row.alias("_ord_edge_row"))
    wb = Window.partitionBy(*group_cols).orderBy(_B)
    cross = F.lead("_ord_edge_row").over(wb) if following else F.lag("_ord_edge_row").over(wb)
    edges = edges.withColumn("_ord_edge", cross).select(*group_cols, _B, "_ord_edge")
    out = d.join(edges, on=[*group_cols, _B], how="left")
    return out.withColumn(out_col, F.coalesce("_ord_near", "_ord_edge")).drop(_B, "_ord_v", "_ord_near", "_ord_edge")


def with_running_max_before(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value: Column,
    out_col: str,
    width: int = DEFAULT_WIDTH,
    split: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value`` among earlier rows of the group (null for the first).

    With ``split``, a condition on the group, only groups for which it holds are split into buckets.
    The others are ordered whole and need no edge rows.
    """
    order = [F.col(c) for c in order_cols]
    bucket = _bucket(order_cols[0], width)
    d = df.withColumns({_B: bucket if split is None else F.when(split, bucket), "_rm_v": value})
    w = Window.partitionBy(*group_cols, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_rm_in", F.max("_rm_v").over(w))
    edges = d if split is None else d.where(split)
    edges = edges.groupBy(*group_cols, _B).agg(F.max("_rm_v").alias("_rm_bmax"))
    wb = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("_rm_edge", F.max("_rm_bmax").over(wb)).select(*group_cols, _B, "_rm_edge")
    out = d.join(edges, on=[*group_cols, _B], how="left")
    return out.withColumn(out_col, F.greatest("_rm_in", "_rm_edge")).drop(_B, "_rm_v", "_rm_in", "_rm_edge")


def number_rows(
    df: DataFrame,
    order_cols: list[str],
    out_col: str = "seq",
    start: int | Column = 1,
    width: int = NUMBERING_WIDTH,
    group_cols: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ``order_cols`` order, with no gap or repeat.

    The first order column must be a non-negative offset. Each range of ``width`` offsets is
    numbered by a window of its own and shifted by the count of rows before it, so a task
    sees at most ``width`` rows of each topic partition, however the offsets are spread.
    With ``group_cols``, which must not be null, every group is numbered from ``start``.
    With ``where``, only rows for which it holds are numbered; the others stay and get null.
    """
    groups = group_cols or []

    def before(n: str, w: WindowSpec) -> Column:
        return F.coalesce(F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    one = F.lit(1) if where is None else F.when(where, 1)
    d = df.withColumn(_B, _bucket(order_cols[0], width))
    counts = d.groupBy(*groups, _B).agg(F.count(one).alias("_nb_n")).withColumn("_nb_span", _bucket(_B, SPAN))
    # The join below asks this of one side only; asked of both, they are alike and counted once.
    counts = counts.where("_nb_span is not null")
    within = counts.withColumn("_nb_within", before("_nb_n", Window.partitionBy(*groups, "_nb_span").orderBy(_B)))
    spans = counts.groupBy(*groups, "_nb_span").agg(F.sum("_nb_n").alias("_nb_total"))
    earlier = before("_nb_total", Window.partitionBy(*groups).orderBy("_nb_span"))
    spans = spans.select(*groups, "_nb_span", earlier.alias("_nb_earlier"))
    prefix = within.join(spans, [*groups, "_nb_span"])
    prefix = prefix.select(*groups, _B, (F.col("_nb_within") + F.col("_nb_earlier")).alias("_nb_before"))
    w = Window.partitionBy(*groups, _B).orderBy(*[F.col(c) for c in order_cols])
    nth = F.row_number().over(w) if where is None else F.when(where, F.count(one).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    base = start if isinstance(start, Column) else F.lit(start)
    out = d.join(prefix, on=[*groups, _B]).withColumn(
        out_col, (base.cast("bigint") + F.col("_nb_before") + nth - 1).cast("bigint")
    )
    return out.drop(_B, "_nb_before")
