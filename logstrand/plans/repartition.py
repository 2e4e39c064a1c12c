"""Rebuild a topic with another number of partitions and move its consumer groups along."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.functions.partitioner import key_partition
from logstrand.operators.ordering import number_rows
from logstrand.session import new_run_dir
from logstrand.sources.commits import commits_table, group_positions
from logstrand.sources.topics import ACCOUNT_CHANGES, ACCOUNTS_TOPIC, CONSUMER_COMMITS, read_records, table_path
from logstrand.streaming.sinks import write_topic

PARTITIONS = 24
#: Old offsets in a block; a group's place is searched record by record in one block only.
BLOCK = 1 << 16


def repartitioned(records: DataFrame, partitions: int) -> DataFrame:
    """Records under their new partition and offset; ``old_partition`` and ``old_offset`` say where each was.

    Equal keys share a partition; records without a key keep theirs modulo the new number.
    Offsets count from 0 without gaps, in the order of the old offsets.
    """
    rows = records.withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"})
    rows = rows.withColumn("partition", F.coalesce(key_partition("key", partitions), F.col("old_partition") % partitions))
    return number_rows(rows, ["old_offset", "old_partition"], "offset", start=0, group_cols=["partition"])


def moved_positions(moved: DataFrame, positions: DataFrame, partitions: int) -> DataFrame:
    """Each group's position per new partition: its first unread record there, or the end.

    ``moved`` comes from ``repartitioned``, ``positions`` from ``group_positions``. A record is
    unread from its old partition's position on; a partition without one has none unread. The
    result has the columns of a commit, made when the group last committed.
    """
    block = lambda c: F.floor(F.col(c) / BLOCK)
    groups = positions.select("group_id", "topic", F.col("partition").alias("old_partition"), "position", block("position").alias("block"))
    ids = moved.select("old_partition", "old_offset", "partition", "offset", block("old_offset").alias("block"))
    firsts = ids.groupBy("old_partition", "block", "partition").agg(F.min("offset").alias("offset"))
    later = firsts.withColumnRenamed("block", "at").join(groups, "old_partition").where("at > block")
    near = ids.join(groups, ["old_partition", "block"]).where("old_offset >= position")
    target = ["group_id", "topic", "partition"]
    unread = later.select(*target, "offset").union(near.select(*target, "offset")).groupBy(*target).agg(F.min("offset").alias("unread"))
    ends = ids.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("partition")
    latest = positions.groupBy("group_id", "topic").agg(F.max("committed_at").alias("committed_at"))
    rows = latest.select("group_id", "topic", "committed_at", everywhere).join(ends, "partition", "left").join(unread, target, "left")
    position = F.coalesce("unread", "end", F.lit(0)).cast("bigint")
    return rows.select(*target, position.alias("committed_offset"), "committed_at", F.lit(None).cast("string").alias("metadata"))


def repartition_topic(spark: SparkSession, data_dir: str, out_dir: str, partitions: int = PARTITIONS) -> DataFrame:
    """Write the account topic and its groups' commits to ``out_dir``, under the names they have in ``data_dir``.

    Returns the new topic's records, which also carry their old partition and offset.
    """
    topic = table_path(out_dir, ACCOUNT_CHANGES)
    records = read_records(spark, data_dir, ACCOUNT_CHANGES, columns=["key", "value", "timestamp"])
    write_topic(repartitioned(records, partitions), topic)
    moved = spark.read.parquet(topic)
    positions = group_positions(commits_table(spark, data_dir), topic=ACCOUNTS_TOPIC)
    moved_positions(moved, positions, partitions).write.parquet(table_path(out_dir, CONSUMER_COMMITS))
    return moved


def repartition_account_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account topic with 24 partitions; returns where each record went."""
    moved = repartition_topic(spark, data_dir, new_run_dir(spark, "repartitioned"))
    return moved.select(
        F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"), "key", "value", "timestamp",
    )
