"""Account changes whose value jumps far beyond what is usual for the account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.operators.medians import lower_medians
from logstrand.operators.ordering import with_previous
from logstrand.plans import accounts as acc

#: A jump is flagged if it is greater than this many typical ones.
FACTOR = 100


def value_jumps(changes: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Changes whose val2 is further from the one before than ``factor`` typical jumps of the account.

    ``changes`` has partition, offset, account and val2, none of them null. The typical jump is
    the median size of all the account's jumps. Differences are exact beyond 64 bits.
    """
    rows = with_previous(changes, ["account"], ["offset", "partition"], {"val2": F.col("val2")})
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    rows = rows.where("prev is not null").select(
        "partition", "offset", "account", F.col("prev.val2").alias("previous_val2"), "val2",
        (exact("val2") - exact("prev.val2")).cast("decimal(20,0)").alias("jump"),
    )
    jumps = acc.materialize(rows, "value-jumps")
    typical = lower_medians(jumps.select("account", F.abs("jump").alias("size")), ["account"], "size", "typical")
    return jumps.join(typical, "account").where(F.abs("jump") > F.col("typical") * factor).select(*jumps.columns, "typical")


def account_value_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes to review: val2 jumped by over 100 times the account's typical jump."""
    changes = acc.keyed(acc.account_changes(spark, data_dir)).where(acc.is_decoded() & F.col("record.val2").isNotNull())
    return value_jumps(acc.materialize(changes.select("partition", "offset", "account", "record.val2"), "account-values"))
