"""Jobs over the account changelog: compaction, snapshots, histories, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrand.functions.binary import is_long_key, long_key, low32, utc_day
from logstrand.operators import changelog as cl
from logstrand.operators.ordering import with_previous
from logstrand.plans import accounts as acc
from logstrand.plans import jobs
from logstrand.session import new_run_dir
from logstrand.sources import registry as reg
from logstrand.sources.topics import ACCOUNT_CHANGES, read_records, read_topic, read_topic_stream
from logstrand.streaming.merge import read_current
from logstrand.streaming.sinks import write_topic

SNAPSHOT_TIME = dt.datetime(2026, 3, 8, 0, 0, 0, tzinfo=dt.timezone.utc)


def compact_changelog_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (partition, key bytes) the latest record, tombstones kept; values untouched.

    Landing copies are identical, so the latest record is the same with or
    without them: the reduction needs no deduplication shuffle.
    """
    return cl.compact(read_topic(spark, data_dir, ACCOUNT_CHANGES)).select(
        "partition", "key", "value", "offset", "timestamp"
    )


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the account topic and publish it in offset order per partition; returns the written topic."""
    out = new_run_dir(spark, "compacted")
    compacted = compact_changelog_frame(spark, data_dir)
    write_topic(compacted, out)
    return spark.read.schema(compacted.schema).parquet(out).select("partition", "key", "value", "offset", "timestamp")


def changelog_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """The account table as it stood at ``as_of``: latest change stamped at or before it, deletes removed."""
    ch = acc.keyed(acc.account_changes(spark, data_dir))
    ch = ch.filter((F.col("timestamp") <= F.lit(as_of)) & ~acc.is_bad())
    ch = ch.select(
        F.col("account").alias("key"), "offset", "partition", "timestamp", "value",
        F.col("record.name").alias("name"), F.col("record.val2").alias("val2"),
    )
    return cl.live_latest(ch, ["key"], ["offset", "timestamp", "name", "val2"])


def account_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account version with its validity interval (a slowly changing dimension)."""
    ch = acc.keyed(acc.decoded_changes(spark, data_dir)).filter(~acc.is_bad())
    ch = ch.select(
        F.col("account"), "offset", "partition", "timestamp", "value",
        F.col("record.name").alias("name"), F.col("record.val2").alias("val2"),
        F.col("record.segment").alias("segment"),
    )
    return cl.version_intervals(ch, "account", F.col("value").isNotNull(), ["name", "val2", "segment"])


def drop_unchanged_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog records minus those repeating their key's previous value bytes."""
    return cl.drop_repeated_values(read_records(spark, data_dir, ACCOUNT_CHANGES)).select(
        "partition", "offset", "key", "value", "timestamp"
    )


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: changes, deletes, bad records, renames, first/last time, final val2, liveness."""
    ch = acc.keyed(acc.decoded_changes(spark, data_dir))
    order = F.struct("offset", "partition")
    totals = ch.groupBy("account").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("deletes"),
        F.count(F.when(acc.is_bad(), 1)).alias("bad"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max_by(F.col("value").isNotNull(), order).alias("is_live"),
        # Ordering only decoded changes: max_by skips rows whose ordering is null.
        F.max_by(F.col("record.val2"), F.when(acc.is_decoded(), order)).alias("final_val2"),
    )
    decoded = ch.filter(acc.is_decoded()).select("account", "offset", "partition", "record")
    renames = cl.count_changes_of_field(decoded, "account", F.col("record.name")).withColumnRenamed("changed", "renames")
    out = totals.join(renames, "account", "left")
    return out.select(
        F.col("account").alias("key"),
        F.col("changes").cast("bigint"),
        F.col("deletes").cast("bigint"),
        F.col("bad").cast("bigint"),
        "first_ts",
        "last_ts",
        F.coalesce("renames", F.lit(0)).cast("bigint").alias("renames"),
        "final_val2",
        "is_live",
    )


def counter_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose val2 overflows the 32-bit counter, with the wrapped value it receives."""
    ch = acc.keyed(acc.account_changes(spark, data_dir)).filter(acc.is_decoded())
    v = F.col("record.val2")
    return ch.filter(v.isNotNull() & ((v < -(2**31)) | (v > 2**31 - 1))).select(
        "partition", "offset", F.col("account").alias("key"), v.alias("val2"), low32(v).alias("counter")
    )


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current table behind the changelog: last raw value per long key, deleted keys removed.

    A latest-wins reduction is the same with or without landing copies, so
    it reads the rows as landed and aggregates once.
    """
    ch = read_topic(spark, data_dir, ACCOUNT_CHANGES).filter(is_long_key("key"))
    ch = ch.withColumn("key", long_key("key"))
    return cl.live_latest(ch, ["key"], ["partition", "offset", "timestamp", "value"]).select(
        "key", "partition", "offset", "timestamp", "value"
    )


def merge_changelog_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the account topic, read as a stream, into a table of current accounts; returns the table."""
    run = new_run_dir(spark, "current-accounts")
    changes = read_topic_stream(spark, data_dir, ACCOUNT_CHANGES)
    jobs.run_merge_stream(spark, changes, reg.load(spark, data_dir), f"{run}/table", f"{run}/checkpoint")
    merged = read_current(spark, f"{run}/table")
    if merged is None:
        return current_accounts(spark, data_dir)
    return merged.select("key", "name", "val2", "segment", "offset", "timestamp")


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table computed at once: latest good change per key, deletes applied."""
    ch = acc.keyed(acc.account_changes(spark, data_dir))
    good = ch.filter(
        F.col("value").isNull()
        | (acc.is_decoded() & F.col("record.name").isNotNull() & F.col("record.val2").isNotNull())
    )
    good = good.select(
        F.col("account").alias("key"), "offset", "partition", "timestamp", "value",
        F.col("record.name").alias("name"), F.col("record.val2").alias("val2"),
        F.col("record.segment").alias("segment"),
    )
    return cl.live_latest(good, ["key"], ["name", "val2", "segment", "offset", "timestamp"])


def daily_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts were live in each segment at the end of each day, and the sum of their val2.

    A day that changes an account takes its earlier state out of the totals and puts the new one
    in, so the totals of all days are running sums over the changes instead of a snapshot each.
    """
    changes = acc.keyed(acc.account_changes(spark, data_dir)).filter(~acc.is_bad())
    state = F.struct(
        "offset", "partition", F.col("value").isNotNull().alias("live"), "record.segment",
        F.coalesce("record.val2", F.lit(0)).cast("decimal(20,0)").alias("val2"),
    )
    daily = acc.materialize(
        changes.groupBy("account", utc_day("timestamp").alias("day")).agg(F.max(state).alias("last")), "daily-states"
    )
    earlier = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    moved = daily.withColumn("before", F.max("last").over(earlier)).filter("before is null or last > before")
    both = F.array(
        F.struct(F.col("last").alias("state"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("state"), F.lit(-1).alias("sign"))
    )
    steps = moved.select("day", F.inline(both)).filter("state.live").groupBy("day", "state.segment").agg(
        F.sum("sign").alias("accounts"), F.sum(F.when(F.col("sign") > 0, F.col("state.val2")).otherwise(-F.col("state.val2"))).alias("total")
    )
    by_day = Window.partitionBy("segment").orderBy("day")
    totals = steps.select(
        F.col("day").alias("since"), F.lead("day").over(by_day).alias("until"), "segment",
        F.sum("accounts").over(by_day).alias("accounts"), F.sum("total").over(by_day).cast("decimal(38,0)").alias("total"),
    )
    # A segment's totals hold until they change again. Both sides have a few rows a day.
    holds = (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return daily.select("day").distinct().join(totals.filter("accounts > 0"), holds).select("day", "segment", "accounts", "total")


# Reference SQL (DuckDB, tables as views under their names) stating what the queries here return.

COMPACT_CHANGELOG_SQL = """
SELECT partition, key, value, "offset", timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn
      FROM (SELECT DISTINCT * FROM account_changes) WHERE key IS NOT NULL)
WHERE rn = 1
"""

LATEST_BY_KEY_SQL = """
SELECT CAST(CASE WHEN CAST(('0x' || hex(key)) AS UBIGINT)::HUGEINT >= 9223372036854775808 THEN CAST(('0x' || hex(key)) AS UBIGINT)::HUGEINT - 18446744073709551616 ELSE CAST(('0x' || hex(key)) AS UBIGINT)::HUGEINT END AS BIGINT) AS key, partition, "offset", timestamp, value
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
      FROM (SELECT DISTINCT * FROM account_changes) WHERE octet_length(key) = 8)
WHERE rn = 1 AND value IS NOT NULL
"""

DROP_UNCHANGED_UPDATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM account_changes),
k AS (SELECT *, lag(value) OVER w AS pv, row_number() OVER w AS rn FROM r WHERE key IS NOT NULL
      WINDOW w AS (PARTITION BY partition, key ORDER BY "offset"))
SELECT partition, "offset", key, value, timestamp FROM k WHERE rn = 1 OR pv IS DISTINCT FROM value
UNION ALL
SELECT partition, "offset", key, value, timestamp FROM r WHERE key IS NULL
"""


def key_lifecycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account key: creation, deletions, re-creations, last change and whether it is live.

    Over a key's changes in (offset, partition) order, bad changes ignored, a
    deletion is a tombstone that follows a value and a re-creation a value
    that follows a tombstone. ``created_offset`` is the offset of the first
    value (null if the key only ever saw tombstones).
    """
    ch = acc.keyed(acc.account_changes(spark, data_dir)).filter(~acc.is_bad())
    ch = ch.select("account", "offset", "partition", F.col("value").isNull().alias("tomb"))
    prev = with_previous(ch, ["account"], ["offset", "partition"], {"tomb": F.col("tomb")}, out_col="_prev")
    order = F.struct("offset", "partition")
    return prev.groupBy(F.col("account").alias("key")).agg(
        F.min(F.when(~F.col("tomb"), F.col("offset"))).alias("created_offset"),
        F.count(F.when(F.col("tomb") & (F.col("_prev.tomb") == F.lit(False)), 1)).cast("bigint").alias("deletions"),
        F.count(F.when(~F.col("tomb") & (F.col("_prev.tomb") == F.lit(True)), 1)).cast("bigint").alias("recreations"),
        F.max_by("offset", order).alias("last_offset"),
        F.max_by(~F.col("tomb"), order).alias("is_live"),
    )

