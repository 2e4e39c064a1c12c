"""Good rows go on, bad records go to a dead-letter table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrand.operators import records as rec
from logstrand.session import new_run_dir


def split_bad(df: DataFrame, reason: Column | str, columns: list[Column | str], name: str) -> DataFrame:
    """``columns`` of the rows without a ``reason``; the others are stored with it and their raw bytes.

    ``df`` has the record envelope. It is computed once, into a table in a folder of this run;
    the result and the dead-letter table in the same folder are read from there.
    """
    run = new_run_dir(df.sparkSession, name)
    why = F.col(reason) if isinstance(reason, str) else reason
    flagged = df.withColumn("_reason", why)
    raw = lambda c: F.when(F.col("_reason").isNotNull(), F.col(c)).alias(c)
    rows = flagged.select(
        "topic", "partition", "offset", F.col("_reason").alias("reason"), raw("key"), raw("value"),
        F.when(F.col("_reason").isNull(), F.struct(*columns)).alias("row"),
    )
    rows.write.parquet(f"{run}/rows")
    back = df.sparkSession.read.schema(rows.schema).parquet(f"{run}/rows")
    rec.quarantine(back, "reason").write.parquet(f"{run}/quarantine")
    return back.filter(F.col("reason").isNull()).select("row.*")
