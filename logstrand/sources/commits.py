"""Consumer-group positions from a history of offset commits.

A group's position in a topic partition is the offset of its latest commit
(largest ``committed_at``, ties to the larger offset); a later commit may
move it backwards. Partitions a group never committed have no position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.sources.topics import CONSUMER_COMMITS, read_table

POSITION_KEY = ["group_id", "topic", "partition"]


def commits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CONSUMER_COMMITS)


def group_positions(commits: DataFrame, group_id: str | None = None, topic: str | None = None) -> DataFrame:
    """``(group_id, topic, partition, position, committed_at)`` of the latest commit of each."""
    c = commits
    if group_id is not None:
        c = c.filter(F.col("group_id") == group_id)
    if topic is not None:
        c = c.filter(F.col("topic") == topic)
    latest = F.max(F.struct("committed_at", F.col("committed_offset").cast("bigint").alias("position"))).alias("latest")
    return c.groupBy(*POSITION_KEY).agg(latest).select(*POSITION_KEY, "latest.position", "latest.committed_at")


def records_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or above their partition's position; partitions without a position give nothing.

    ``positions`` has one row per (topic, partition) and is joined by those
    keys; positions are bounded by the topic's partition count, so they go to
    the records. Dealt by these keys, each topic partition would be one task.
    """
    p = positions.select("topic", "partition", "position")
    return (
        records.join(F.broadcast(p), on=["topic", "partition"], how="inner")
        .filter(F.col("offset") >= F.col("position"))
        .drop("position")
    )


class PositionStore:
    """A consumer group's positions per topic partition, saved after each run.

    Each run writes the whole position table of the group under ``run=<n>``; the newest complete
    run counts. With each position goes the latest commit known by then (``seen``), so a commit
    that is made later, such as a reset, decides over the stored position. A run that reads
    nothing new writes the same positions again, so a rerun reads nothing.
    """

    PREFIX = "run="

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _runs(self) -> list[int]:
        from logstrand.streaming.runner import committed_batches

        return committed_batches(self.spark, self.path, self.PREFIX)

    def current(self, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
        """``(group_id, topic, partition, position, seen)``, where ``seen`` is the latest commit."""
        committed = group_positions(commits, group_id, topic)
        committed = committed.select(*POSITION_KEY, F.struct("committed_at", "position").alias("latest"))
        runs = self._runs()
        if not runs:
            return committed.select(*POSITION_KEY, "latest.position", F.col("latest").alias("seen"))
        stored = self.spark.read.parquet(f"{self.path}/{self.PREFIX}{runs[-1]}")
        stored = stored.filter((F.col("group_id") == group_id) & (F.col("topic") == topic))
        is_new = F.col("latest").isNotNull() & (F.col("seen").isNull() | (F.col("latest") > F.col("seen")))
        return stored.join(committed, POSITION_KEY, "full").select(
            *POSITION_KEY,
            F.when(is_new, F.col("latest.position")).otherwise(F.col("position")).alias("position"),
            F.when(is_new, F.col("latest")).otherwise(F.col("seen")).alias("seen"),
        )

    def advance(self, positions: DataFrame, records: DataFrame, group_id: str) -> None:
        """Store the end of the log of every partition, or its position where that lies further on.

        A partition that the group never committed is thereby read from the next run on.
        """
        runs = self._runs()
        ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
        merged = ends.join(positions.select("topic", "partition", "position", "seen"), ["topic", "partition"], "full").select(
            F.lit(group_id).alias("group_id"),
            "topic",
            "partition",
            F.greatest("_end", "position").cast("bigint").alias("position"),
            "seen",
        )
        merged.write.mode("overwrite").parquet(f"{self.path}/{self.PREFIX}{(runs[-1] + 1) if runs else 0}")
