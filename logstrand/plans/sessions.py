"""Sessions of account activity over several topics, kept up to date from streams.

Records within one slot as long as the gap always belong to the same session. Each batch
therefore stores one row per account and slot, a plain aggregation that no busy account can
overload, and the stored rows merge to the same sessions in whatever order records arrived.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrand.functions.binary import long_key
from logstrand.plans.notes import text_account
from logstrand.session import new_run_dir
from logstrand.sources.topics import (
    ACCOUNT_CHANGES,
    LONG_KEY_RECORDS,
    NOTES_TOPIC,
    RECORD_ID,
    TEXT_RECORDS,
    read_topic_stream,
)
from logstrand.streaming.runner import read_batches, run_batches
from logstrand.streaming.sinks import write_batch_parquet

GAP_MINUTES = 30
KINDS = ["changes", "names", "notes"]


def activity(changes: DataFrame, names: DataFrame, texts: DataFrame) -> DataFrame:
    """The records of the three topics that belong to an account, with ``kind``, one of ``KINDS``."""
    sources = zip(KINDS, (changes, names, texts.where(F.col("topic") == NOTES_TOPIC)), strict=True)
    rows = [
        t.select(*RECORD_ID, "timestamp", (text_account if kind == "notes" else long_key)("key").alias("account"), F.lit(kind).alias("kind"))
        for kind, t in sources
    ]
    return reduce(DataFrame.unionByName, rows).where("account is not null")


def slots(records: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """First and last time and the records of each kind per account and slot of the gap's length."""
    at = F.unix_micros("timestamp")
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS]
    slot = (at - F.pmod(at, F.lit(gap_minutes * 60_000_000))).alias("slot")
    return records.groupBy("account", slot).agg(F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), *counts)


def merged_sessions(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The sessions behind the slots of any number of batches; a silence longer than the gap ends one."""
    totals = [F.min("started").alias("started"), F.max("ended").alias("ended"), *[F.sum(k).alias(k) for k in KINDS]]
    line = Window.partitionBy("account").orderBy("slot")
    silence = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(line))
    starts = F.coalesce(silence > gap_minutes * 60_000_000, F.lit(True)).cast("int")
    rows = parts.groupBy("account", "slot").agg(*totals).withColumn("_starts", starts)
    rows = rows.withColumn("_session", F.sum("_starts").over(line))
    return rows.groupBy("account", "_session").agg(*totals).drop("_session")


def run_sessions_stream(records: DataFrame, run_dir: str, gap_minutes: int = GAP_MINUTES, available_now: bool = True):
    """Store the slots of a stream of ``activity``; a later run goes on where the last one stopped."""
    return run_batches(
        records.dropDuplicates(RECORD_ID),
        lambda batch, i: write_batch_parquet(slots(batch, gap_minutes), f"{run_dir}/slots", i),
        f"{run_dir}/checkpoint",
        available_now,
    )


def account_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's changes, names and notes in sessions that end after 30 minutes of silence."""
    run = new_run_dir(spark, "activity-sessions")
    topics = (read_topic_stream(spark, data_dir, t) for t in (ACCOUNT_CHANGES, LONG_KEY_RECORDS, TEXT_RECORDS))
    run_sessions_stream(activity(*topics), run)
    return merged_sessions(read_batches(spark, f"{run}/slots"))
