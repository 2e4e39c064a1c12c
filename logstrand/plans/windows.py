"""Windowed counts and ranked lists: final windows, rollups, per-window and per-hour rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.functions import ranked as rl
from logstrand.functions import windowed as wk
from logstrand.functions.avro import decode_raw, encode_record, parse_schema
from logstrand.functions.binary import hour_start, is_long_key, long_key, long_to_bytes, utc_day
from logstrand.operators import changelog as cl
from logstrand.operators.ranking import collect_ranked, top_k
from logstrand.plans import accounts as acc
from logstrand.plans.ingest import ranked_rows, windowed_rows
from logstrand.session import new_run_dir
from logstrand.sources.topics import ACCOUNT_CHANGES, RANKED_LISTS, WINDOWED_COUNTS, read_records, read_topic
from logstrand.streaming.sinks import batch_path, write_batch_parquet

TOP_PER_WINDOW = 3
TOP_ACCOUNTS_PER_HOUR = 5
TOP_AMOUNTS = 3


def final_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (key text, window start) the update with the largest offset decides; deleted windows dropped.

    Landing copies cannot change which update is latest, so no deduplication is needed.
    """
    d = windowed_rows(read_topic(spark, data_dir, WINDOWED_COUNTS)).filter(F.col("_bad").isNull())
    d = d.select(F.col("wkey").alias("key"), "window_start", "count", "offset", "partition", "value")
    return cl.live_latest(d, ["key", "window_start"], ["count", "offset"])


def windowed_counts_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final count of each hourly window, deleted windows removed."""
    return final_windows(spark, data_dir).select("key", "window_start", "count", "offset")


def daily_rollup_of_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hourly counts summed per key and UTC day, with the number of windows."""
    fw = final_windows(spark, data_dir)
    return fw.groupBy("key", utc_day("window_start").alias("day")).agg(
        F.sum("count").cast("bigint").alias("total"), F.count(F.lit(1)).cast("bigint").alias("windows")
    )


def top_keys_per_window_from_counts(spark: SparkSession, data_dir: str, k: int = TOP_PER_WINDOW) -> DataFrame:
    """Per window start, the k keys with the largest final counts (ties to the smaller key)."""
    fw = final_windows(spark, data_dir)
    top = top_k(fw, ["window_start"], [F.desc("count"), F.asc("key")], k)
    return collect_ranked(top, ["window_start"], "rank", {"keys": F.col("key"), "counts": F.col("count")})


def ranked_list_latest(spark: SparkSession, data_dir: str, k: int = TOP_AMOUNTS) -> DataFrame:
    """Each account's current top k amounts: its latest well-formed list replaces earlier ones."""
    d = ranked_rows(read_topic(spark, data_dir, RANKED_LISTS)).filter(is_long_key("key") & F.col("_bad").isNull())
    d = d.select(long_key("key").alias("key"), "offset", "partition", "items")
    latest = cl.latest_per_key(d, ["key"], ["items"])
    return latest.select("key", F.posexplode("items")).select(
        "key", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col").alias("item")
    ).filter(F.col("rank") <= k)


VALUE_RANGE = parse_schema(
    '{"type": "record", "name": "value_range", "fields": ['
    + ", ".join(f'{{"name": "{f}", "type": "long"}}' for f in ("open", "high", "low", "close", "changes")) + "]}"
)


def hourly_ranges(changes: DataFrame) -> DataFrame:
    """First, greatest, least and last val2 of each account and UTC hour, with the number of changes.

    ``changes`` has account, timestamp, offset, partition and val2. First and last follow the
    order of arrival, so late records count in their own hour.
    """
    order = F.struct("offset", "partition")
    return changes.groupBy("account", hour_start("timestamp").alias("window_start")).agg(
        F.min_by("val2", order).alias("open"), F.max("val2").alias("high"), F.min("val2").alias("low"),
        F.max_by("val2", order).alias("close"), F.count(F.lit(1)).alias("changes"),
    )


def hourly_account_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly value ranges of all accounts as a topic keyed by account and hour; returns the topic's rows."""
    changes = acc.keyed(acc.account_changes(spark, data_dir)).filter(acc.is_decoded())
    changes = changes.select("account", "timestamp", "offset", "partition", "record.val2").filter("val2 is not null")
    ranges = hourly_ranges(changes)
    key = wk.windowed_key(long_to_bytes("account"), "window_start")
    value = encode_record(VALUE_RANGE, {f: F.col(f) for f in VALUE_RANGE.field_names})
    topic = f"{new_run_dir(spark, 'hourly-ranges')}/topic"
    write_batch_parquet(ranges.select(key.alias("key"), value.alias("value")), topic, 0)
    back = decode_raw(spark.read.parquet(batch_path(topic, 0)), "value", VALUE_RANGE)
    return back.select(
        long_key(wk.window_key_bytes("key")).alias("account"), wk.window_start("key").alias("window_start"), "record.*", "key", "value"
    )


def top_accounts_per_hour_ranked(spark: SparkSession, data_dir: str, k: int = TOP_ACCOUNTS_PER_HOUR) -> DataFrame:
    """Per UTC hour, the k accounts with the most changes, published as a ranked list."""
    ch = read_records(spark, data_dir, ACCOUNT_CHANGES, columns=["key", "timestamp"]).filter(is_long_key("key"))
    counts = ch.groupBy(long_key("key").alias("account"), hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    top = top_k(counts, ["hour"], [F.desc("n"), F.asc("account")], k)
    lists = collect_ranked(top, ["hour"], "rank", {"items": F.col("account")})
    return lists.select("hour", "items", rl.encode_long_list("items").alias("value"))
