"""Assign records to weighted shards by rendezvous hashing.

Every shard draws a score from the record's key and the shard's number; the
highest score wins. A key therefore stays where it is unless its own shard goes
or a new shard outbids it: growing from n to n + 1 equal shards moves about one
key in n + 1, all of them into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, on average.
ROWS_PER_BUCKET = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard number (from 0) of a key under the shards' weights.

    The score of shard i is ``-weight / ln(u)`` with u uniform in (0, 1), so a shard
    receives keys in proportion to its weight. A weight of 0 closes a shard while the
    others keep their numbers. All null keys share one shard.
    """
    text = F.coalesce(key.cast("string"), F.lit(""))

    def score(i: int, weight: float) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(text, F.lit(i)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.lit(-float(weight)) / F.ln(u)).alias("score"), F.lit(i).alias("shard"))

    open_shards = [score(i, w) for i, w in enumerate(weights) if w > 0]
    if not open_shards:
        raise ValueError("at least one shard needs a weight above 0")
    return (open_shards[0] if len(open_shards) == 1 else F.greatest(*open_shards))["shard"]


def number_within_shards(df: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard 0, 1, 2, ... without gaps.

    Each shard is cut into hash buckets whose number follows the row count, so no task
    sorts a whole shard. Only the buckets' counts are summed up across buckets.
    ``order`` names the columns whose values tell rows apart; equal rows get different
    numbers.
    """
    n_buckets = 1 + df.count() // ROWS_PER_BUCKET
    cut = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(n_buckets)))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(shard, "_bucket")
        .agg(F.count("*").alias("_n"))
        .select(shard, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(shard, "_bucket").orderBy(*order)
    return (
        cut.join(starts, [shard, "_bucket"])
        .withColumn(slot, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_start", "_bucket")
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document with its shard, its slot there and its shard if one more were added.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has none, and the checksum of
    no bytes, 0. Repeated rows go to the same shard and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_within_shards(rows, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
