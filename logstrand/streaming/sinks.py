"""Sinks for topics, text dumps and dead letters.

Batch writers lay a topic out as one folder per topic partition with files
in offset order. Range partitioning on (partition, offset) keeps a large
topic partition spread over many tasks instead of one.

Stream writers run inside ``foreachBatch``. Each micro-batch writes into a
folder named by its batch id with overwrite, so a replayed batch replaces
its own output and never duplicates it. ``fan_out`` computes a batch once,
persisted, and feeds every sink from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_topic(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write records as a topic folder: by topic partition, in offset order."""
    (
        df.repartitionByRange("partition", "offset")
        .sortWithinPartitions("partition", "offset")
        .write.mode(mode)
        .partitionBy("partition")
        .parquet(path)
    )


def write_text(df: DataFrame, line_col: str, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row (a value may itself hold line breaks)."""
    df.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"


def write_batch_parquet(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def write_batch_text(df: DataFrame, line_col: str, path: str, batch_id: int) -> None:
    df.select(F.col(line_col).alias("value")).write.mode("overwrite").text(batch_path(path, batch_id))


def fan_out(batch: DataFrame, sinks: list[Callable[[DataFrame], None]]) -> None:
    """Feed one computed batch to several sinks, computing it once."""
    batch.persist()
    try:
        for sink in sinks:
            sink(batch)
    finally:
        batch.unpersist()
