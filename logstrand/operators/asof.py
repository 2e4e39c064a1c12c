"""The state that a keyed changelog had at given times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrand.operators.ordering import with_running_max_before

#: Microseconds that one task orders for a key with many rows: 10 minutes.
SPAN = 600_000_000
# Rows that a time line may hold uncut; and how many are cut at most, the longest first, so that
# the list of them stays small however many keys there are.
MANY, MOST_CUT = 1 << 10, 10_000


def state_at(
    facts: DataFrame, changes: DataFrame, key: str, order: list[str], carry: list[str], out_col: str = "state", span: int = SPAN,
    many: int = MANY,
) -> DataFrame:
    """``facts`` with ``out_col``, the change that counted for the fact's key at its ``timestamp``.

    Both sides have the columns ``key`` and ``timestamp``. Among the changes stamped no later than
    the fact, the one with the greatest ``order`` counts, which need not be the last one stamped.
    ``out_col`` is a struct of ``order`` and ``carry``, null if there is no such change or no key.

    Facts and changes are laid in one time line per key, on which the greatest change so far is
    carried along. A time line of more than ``many`` rows is cut into spans that different tasks
    work on, so a key may hold any share of the rows. Rows are counted first, so both sides are read
    more than once and should be cheap to read.
    """
    change = F.struct(*order, *carry)
    kind = changes.select(change.alias("c")).schema["c"].dataType
    at = F.unix_micros("timestamp").alias("_at")
    fact = F.struct(*facts.columns)
    line = facts.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), at, F.lit(1).alias("_side"), fact.alias("_fact"), F.lit(None).cast(kind).alias("_change")
    )
    shape = line.schema["_fact"].dataType
    line = line.union(
        changes.where(F.col(key).isNotNull()).select(
            F.col(key), at, F.lit(0), F.lit(None).cast(shape), F.when(F.lit(True), change).cast(kind)
        )
    )
    long = line.groupBy("_key").count().where(F.col("count") > many).orderBy(F.desc("count")).limit(MOST_CUT)
    line = line.join(F.broadcast(long.select("_key", F.lit(True).alias("_long"))), "_key", "left")
    # Changes come before facts of the same time.
    line = with_running_max_before(line, ["_key"], ["_at", "_side"], F.col("_change"), out_col, span, F.col("_long"))
    found = line.where("_side = 1").select("_fact.*", out_col)
    return found.union(facts.where(F.col(key).isNull()).select("*", F.lit(None).cast(kind).alias(out_col)))
