"""Operational reports over the topic dumps: offsets, lag, lateness, skew, volume, encoding.

Every report is an aggregation with map-side partial aggregation, or an
order-dependent scan split by offset buckets (see ``operators.ordering``),
so a hot key or a large topic partition never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logstrand.functions.binary import epoch_ms, hour_start, is_valid_utf8, latin1, utf8_text
from logstrand.functions.framing import frame_schema_id
from logstrand.functions.resolution import is_compatible
from logstrand.operators.ordering import with_previous, with_running_max_before
from logstrand.operators.ranking import top_k
from logstrand.sources import commits as cm
from logstrand.sources import registry as reg
from logstrand.sources.topics import (
    ACCOUNT_CHANGES,
    LONG_KEY_RECORDS,
    RECORD_ID,
    TEXT_RECORDS,
    TRIPLE_RECORDS,
    distinct_records,
    project_records,
    read_all_topics,
    read_records,
)

# Topic tables that consumer groups read.
CONSUMED_TABLES = [ACCOUNT_CHANGES, LONG_KEY_RECORDS, TEXT_RECORDS, TRIPLE_RECORDS]

HOT_KEYS = 10


def all_records(
    spark: SparkSession, data_dir: str, names: list[str] | None = None, columns: dict | list[str] | None = None
) -> DataFrame:
    """Distinct records of several topic tables, projected to ``columns`` before deduplication."""
    return distinct_records(project_records(read_all_topics(spark, data_dir, names), columns))


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and topic partition: committed position, end of the log, records still to read."""
    positions = cm.group_positions(cm.commits_table(spark, data_dir).distinct())
    recs = all_records(spark, data_dir, CONSUMED_TABLES, columns=[])
    ends = recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    behind = (
        recs.join(positions, ["topic", "partition"])
        .filter(F.col("offset") >= F.col("position"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("lag"))
    )
    out = positions.join(ends, ["topic", "partition"], "left").join(behind, ["group_id", "topic", "partition"], "left")
    return out.select(
        "group_id", "topic", "partition", "position",
        F.coalesce("end_offset", F.lit(0)).cast("bigint").alias("end_offset"),
        F.coalesce("lag", F.lit(0)).cast("bigint").alias("lag"),
    )


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: first and last offset, records, offsets missing between, landing repeats."""
    rows = read_all_topics(spark, data_dir).groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    agg = rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
    )
    return agg.select(
        "topic", "partition", "first_offset", "last_offset",
        F.col("records").cast("bigint"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).cast("bigint").alias("missing"),
        F.col("repeated_rows").cast("bigint"),
    )


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stamped earlier than some record before them in their partition, and by how much."""
    recs = all_records(spark, data_dir, columns=["timestamp"])
    seen = with_running_max_before(recs, ["topic", "partition"], ["offset"], epoch_ms("timestamp"), "_max_before")
    late = seen.filter(F.col("_max_before") > epoch_ms("timestamp"))
    return late.select(
        "topic", "partition", "offset", "timestamp",
        (F.col("_max_before") - epoch_ms("timestamp")).cast("bigint").alias("delay_ms"),
    )


def key_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys found in more than one partition of their topic, which breaks per-key ordering."""
    recs = all_records(spark, data_dir, columns=["key"]).filter(F.col("key").isNotNull())
    agg = recs.groupBy("topic", "key").agg(
        F.array_sort(F.collect_set("partition")).alias("partitions"), F.count(F.lit(1)).cast("bigint").alias("records")
    )
    return agg.filter(F.size("partitions") > 1)


def topic_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition and UTC hour: records, tombstones, null keys, bytes and the largest value."""
    sizes = {"timestamp": F.col("timestamp"), "kb": F.octet_length("key"), "vb": F.octet_length("value")}
    recs = all_records(spark, data_dir, columns=sizes)
    kb, vb = F.coalesce(F.col("kb"), F.lit(0)), F.coalesce(F.col("vb"), F.lit(0))
    return recs.groupBy("topic", "partition", hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count(F.when(F.col("vb").isNull(), 1)).cast("bigint").alias("tombstones"),
        F.count(F.when(F.col("kb").isNull(), 1)).cast("bigint").alias("null_keys"),
        F.sum(kb).cast("bigint").alias("key_bytes"),
        F.sum(vb).cast("bigint").alias("value_bytes"),
        F.max(vb).cast("bigint").alias("max_value_bytes"),
    )


def hot_key_report(spark: SparkSession, data_dir: str, k: int = HOT_KEYS) -> DataFrame:
    """Per topic, the k keys with the most records and their share of the topic."""
    recs = all_records(spark, data_dir, columns=["key"])
    totals = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    counts = recs.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    top = top_k(counts, ["topic"], [F.desc("records"), F.asc("key")], k)
    # One row per topic: a topic list is bounded by the cluster's topic count.
    out = top.join(totals, "topic")
    return out.select(
        "topic", F.col("rank").cast("int"), "key", F.col("records").cast("bigint"),
        (F.col("records") / F.col("total")).cast("double").alias("share"),
    )


def producer_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating the key, value and timestamp of the record just before them in the partition."""
    recs = all_records(spark, data_dir)
    carry = {"offset": F.col("offset"), "key": F.col("key"), "value": F.col("value"), "timestamp": F.col("timestamp")}
    prev = with_previous(recs, ["topic", "partition"], ["offset"], carry, out_col="_prev")
    same = (
        F.col("_prev").isNotNull()
        & F.col("_prev.key").eqNullSafe(F.col("key"))
        & F.col("_prev.value").eqNullSafe(F.col("value"))
        & F.col("_prev.timestamp").eqNullSafe(F.col("timestamp"))
    )
    return prev.filter(same).select("topic", "partition", "offset", F.col("_prev.offset").alias("original_offset"))


def _replacements(raw, text) -> F.Column:
    """How many U+FFFD decoding inserted: those in the text minus those spelled out in the bytes."""
    in_text = F.length(text) - F.length(F.replace(text, F.lit("\ufffd"), F.lit("")))
    # U+FFFD written validly in the input is the bytes EF BF BD, read here as Latin-1.
    spelled = F.lit("\u00ef\u00bf\u00bd")
    as_latin1 = latin1(raw)
    in_raw = (F.length(as_latin1) - F.length(F.replace(as_latin1, spelled, F.lit("")))) / 3
    return (in_text - in_raw).cast("int")


def invalid_utf8_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and values that are not valid UTF-8, with the number of maximal invalid subsequences."""
    text = read_records(spark, data_dir, TEXT_RECORDS)
    longs = read_records(spark, data_dir, LONG_KEY_RECORDS)
    fields = (
        text.select("topic", "partition", "offset", F.lit("key").alias("field"), F.col("key").alias("raw"))
        .unionByName(text.select("topic", "partition", "offset", F.lit("value").alias("field"), F.col("value").alias("raw")))
        .unionByName(longs.select("topic", "partition", "offset", F.lit("value").alias("field"), F.col("value").alias("raw")))
    )
    bad = fields.filter(F.col("raw").isNotNull() & ~is_valid_utf8("raw"))
    return bad.select("topic", "partition", "offset", "field", _replacements(F.col("raw"), utf8_text("raw")).alias("bad_sequences"))


def schema_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed records per partition and writer schema id, flagging ids missing from the registry."""
    recs = read_records(
        spark, data_dir, ACCOUNT_CHANGES, columns={"timestamp": F.col("timestamp"), "schema_id": frame_schema_id("value")}
    )
    framed = recs.filter(F.col("schema_id").isNotNull())
    counts = framed.groupBy("partition", "schema_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    ids = reg.registered_ids(reg.registry_table(spark, data_dir)).withColumn("registered", F.lit(True))
    # The registry is schema metadata, one row per registered schema.
    out = counts.join(ids, "schema_id", "left")
    return out.select(
        "partition", "schema_id", "records", F.coalesce("registered", F.lit(False)).alias("registered"), "first_ts", "last_ts"
    )


@F.udf(returnType=T.BooleanType())
def _resolves(writer_json, reader_json):
    return is_compatible(writer_json, reader_json)


def schema_compatibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live schema version against the previous one: backward and forward compatibility."""
    from pyspark.sql import Window

    live = reg.registry_table(spark, data_dir).filter(~F.col("deleted"))
    w = Window.partitionBy("subject").orderBy("version")
    pairs = live.select(
        "subject", "version", "schema_json",
        F.lag("version").over(w).alias("previous_version"),
        F.lag("schema_json").over(w).alias("previous_json"),
    ).filter(F.col("previous_version").isNotNull())
    return pairs.select(
        "subject", "version", "previous_version",
        _resolves(F.col("previous_json"), F.col("schema_json")).alias("backward"),
        _resolves(F.col("schema_json"), F.col("previous_json")).alias("forward"),
    )


# ---------------------------------------------------------------- sketches


def approx_distinct_keys_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per topic and UTC hour (HyperLogLog++).

    Landing copies repeat a key in the same hour, so they cannot change a
    distinct count; no deduplication shuffle is needed.
    """
    recs = read_all_topics(spark, data_dir).filter(F.col("key").isNotNull())
    return recs.groupBy("topic", hour_start("timestamp").alias("hour")).agg(
        F.approx_count_distinct("key", rsd).cast("bigint").alias("distinct_keys")
    )


def approx_value_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per topic: exact count and maximum of value sizes, estimated 50th, 90th and 99th percentiles."""
    recs = all_records(spark, data_dir, columns={"size": F.octet_length("value")}).filter(F.col("size").isNotNull())
    size = F.col("size")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    agg = recs.groupBy("topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"), q.alias("_q"), F.max(size).cast("bigint").alias("max_bytes")
    )
    return agg.select(
        "topic", "records",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"), "max_bytes",
    )


def approx_heavy_hitter_keys(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Per topic, the keys holding at least ``support`` of its records, with estimated counts.

    Each task keeps a summary of fixed size and the summaries are merged, so no key is shuffled. A
    summary of 10,000 keys counts to within 0.03% of the records. Keys below half of ``support``
    never appear. Landing copies are few; they are found by the record ids and taken off again.
    """
    rows = read_all_topics(spark, data_dir).select(*RECORD_ID, "key")
    top = F.expr(f"approx_top_k(hex(key), {int(4 / support)}, 10000)")
    found = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    copies = rows.groupBy(*RECORD_ID).agg((F.count(F.lit(1)) - 1).alias("extra")).filter("extra > 0")
    extra = rows.join(copies, RECORD_ID).distinct().groupBy("topic", "key").agg(F.sum("extra").alias("extra"))
    total = found.join(extra.groupBy("topic").agg(F.sum("extra").alias("extra")), "topic", "left")
    keys = total.select("topic", (F.col("total") - F.coalesce("extra", F.lit(0))).alias("total"), F.explode("top").alias("t"))
    keys = keys.filter("t.item is not null").select("topic", "total", F.unhex("t.item").alias("key"), "t.count")
    counted = keys.join(extra, ["topic", "key"], "left").withColumn("est_records", F.col("count") - F.coalesce("extra", F.lit(0)))
    return counted.filter(F.col("est_records") >= 0.75 * support * F.col("total")).select(
        "topic", "key", F.col("est_records").cast("bigint")
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the queries here return.

PARTITION_OFFSET_SUMMARY_SQL = """
WITH ids AS (SELECT topic, partition, "offset", count(*) AS n FROM (SELECT * FROM account_changes UNION ALL SELECT * FROM long_key_records
          UNION ALL SELECT * FROM text_records UNION ALL SELECT * FROM triple_records
          UNION ALL SELECT * FROM windowed_counts UNION ALL SELECT * FROM ranked_lists) GROUP BY ALL)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing, CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM ids GROUP BY ALL
"""

LATE_RECORD_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM (SELECT * FROM account_changes UNION ALL SELECT * FROM long_key_records
          UNION ALL SELECT * FROM text_records UNION ALL SELECT * FROM triple_records
          UNION ALL SELECT * FROM windowed_counts UNION ALL SELECT * FROM ranked_lists)),
m AS (SELECT topic, partition, "offset", timestamp,
             max(epoch_ms(timestamp)) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ms
      FROM t)
SELECT topic, partition, "offset", timestamp, before_ms - epoch_ms(timestamp) AS delay_ms
FROM m WHERE before_ms > epoch_ms(timestamp)
"""

KEY_PARTITION_AUDIT_SQL = """
SELECT topic, key, list_sort(list(DISTINCT partition)) AS partitions, count(*) AS records
FROM (SELECT DISTINCT * FROM (SELECT * FROM account_changes UNION ALL SELECT * FROM long_key_records
          UNION ALL SELECT * FROM text_records UNION ALL SELECT * FROM triple_records
          UNION ALL SELECT * FROM windowed_counts UNION ALL SELECT * FROM ranked_lists)) WHERE key IS NOT NULL
GROUP BY topic, key HAVING count(DISTINCT partition) > 1
"""

TOPIC_VOLUME_BY_HOUR_SQL = """
SELECT topic, partition, to_timestamp(floor(epoch_ms(timestamp) / 3600000) * 3600) AS hour,
       count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       CAST(sum(coalesce(octet_length(key), 0)) AS BIGINT) AS key_bytes,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       CAST(max(coalesce(octet_length(value), 0)) AS BIGINT) AS max_value_bytes
FROM (SELECT DISTINCT * FROM (SELECT * FROM account_changes UNION ALL SELECT * FROM long_key_records
          UNION ALL SELECT * FROM text_records UNION ALL SELECT * FROM triple_records
          UNION ALL SELECT * FROM windowed_counts UNION ALL SELECT * FROM ranked_lists)) GROUP BY ALL
"""

HOT_KEY_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM (SELECT * FROM account_changes UNION ALL SELECT * FROM long_key_records
          UNION ALL SELECT * FROM text_records UNION ALL SELECT * FROM triple_records
          UNION ALL SELECT * FROM windowed_counts UNION ALL SELECT * FROM ranked_lists)),
tot AS (SELECT topic, count(*) AS total FROM t GROUP BY topic),
c AS (SELECT topic, key, count(*) AS records FROM t WHERE key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM c)
SELECT r.topic, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share
FROM r JOIN tot USING (topic) WHERE rank <= 10
"""

PRODUCER_RETRY_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM (SELECT * FROM account_changes UNION ALL SELECT * FROM long_key_records
          UNION ALL SELECT * FROM text_records UNION ALL SELECT * FROM triple_records
          UNION ALL SELECT * FROM windowed_counts UNION ALL SELECT * FROM ranked_lists)),
p AS (SELECT topic, partition, "offset", key, value, timestamp,
             lag("offset") OVER w AS po, lag(key) OVER w AS pk, lag(value) OVER w AS pv, lag(timestamp) OVER w AS pt
      FROM t WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset"))
SELECT topic, partition, "offset", po AS original_offset FROM p
WHERE po IS NOT NULL AND pk IS NOT DISTINCT FROM key AND pv IS NOT DISTINCT FROM value
  AND pt IS NOT DISTINCT FROM timestamp
"""

CONSUMER_LAG_REPORT_SQL = """
WITH pos AS (
  SELECT group_id, topic, partition, committed_offset AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                     ORDER BY committed_at DESC, committed_offset DESC) AS rn
        FROM (SELECT DISTINCT * FROM consumer_commits))
  WHERE rn = 1),
r AS (SELECT DISTINCT topic, partition, "offset" FROM (
        SELECT topic, partition, "offset" FROM account_changes UNION ALL
        SELECT topic, partition, "offset" FROM long_key_records UNION ALL
        SELECT topic, partition, "offset" FROM text_records UNION ALL
        SELECT topic, partition, "offset" FROM triple_records)),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM r GROUP BY ALL),
behind AS (SELECT p.group_id, p.topic, p.partition, count(*) AS lag
           FROM pos p JOIN r ON r.topic = p.topic AND r.partition = p.partition AND r."offset" >= p.position
           GROUP BY ALL)
SELECT p.group_id, p.topic, p.partition, p.position, coalesce(e.end_offset, 0) AS end_offset,
       coalesce(b.lag, 0) AS lag
FROM pos p LEFT JOIN ends e USING (topic, partition) LEFT JOIN behind b USING (group_id, topic, partition)
"""

SCHEMA_VERSION_COUNTS_SQL = """
WITH f AS (
  SELECT partition, timestamp, CAST(CAST(('0x' || substr(hex(value), 3, 8)) AS UINTEGER) AS BIGINT) AS u
  FROM (SELECT DISTINCT * FROM account_changes)
  WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'),
g AS (SELECT partition, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS schema_id,
             timestamp FROM f)
SELECT partition, schema_id, count(*) AS records,
       schema_id IN (SELECT schema_id FROM schema_registry) AS registered,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM g GROUP BY partition, schema_id
"""


# ---------------------------------------------------------------- further operations reports

DAY_MS = 86_400_000


def consumer_group_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commit of every group in time order, with the step from its previous commit.

    A negative step is a reset: the group moved its position backwards.
    Commits are ordered by time, then offset; repeated commit rows count once.
    """
    commits = cm.commits_table(spark, data_dir).select(
        "group_id", "topic", "partition", "committed_offset", "committed_at"
    ).distinct()
    commits = commits.withColumn("_ms", F.unix_millis("committed_at"))
    with_prev = with_previous(
        commits, ["group_id", "topic", "partition"], ["_ms", "committed_offset"],
        {"offset": F.col("committed_offset")}, out_col="_prev", width=DAY_MS,
    )
    step = F.col("committed_offset") - F.col("_prev.offset")
    return with_prev.select(
        "group_id", "topic", "partition", "committed_at", "committed_offset",
        F.col("_prev.offset").alias("previous_offset"), step.alias("step"),
        F.coalesce(step < 0, F.lit(False)).alias("is_reset"),
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each topic's ingest would quarantine, per topic, reason and UTC hour.

    Account changes follow the remap job's checks, names the long-key check,
    triples the raw Avro decode, hourly counts the windowed-key checks and
    amount lists the ranked-list checks.
    """
    from logstrand.plans import ingest
    from logstrand.plans import jobs

    parts = [
        jobs.bad_record_quarantine(spark, data_dir).select("partition", "offset", "reason").withColumn(
            "table", F.lit(ACCOUNT_CHANGES)
        ),
        ingest.long_topic_quarantine(spark, data_dir).select("partition", "offset", "reason").withColumn(
            "table", F.lit(LONG_KEY_RECORDS)
        ),
        ingest.avro_topic_quarantine(spark, data_dir).select("partition", "offset", "reason").withColumn(
            "table", F.lit(TRIPLE_RECORDS)
        ),
        ingest.windowed_topic_quarantine(spark, data_dir).select("partition", "offset", "reason").withColumn(
            "table", F.lit("windowed_counts")
        ),
        ingest.ranked_list_quarantine(spark, data_dir).select("partition", "offset", "reason").withColumn(
            "table", F.lit("ranked_lists")
        ),
    ]
    bad = parts[0]
    for p in parts[1:]:
        bad = bad.unionByName(p)
    # Bad records are few: join them against the rows as landed and deduplicate
    # the small result, rather than deduplicating every record of every topic.
    stamps = read_all_topics(spark, data_dir).select("topic", "partition", "offset", "timestamp").withColumn(
        "table",
        F.when(F.col("topic") == "crm.accounts.cdc", F.lit(ACCOUNT_CHANGES))
        .when(F.col("topic") == "crm.accounts.names", F.lit(LONG_KEY_RECORDS))
        .when(F.col("topic") == "ops.triples", F.lit(TRIPLE_RECORDS))
        .when(F.col("topic") == "accounts.changes.hourly", F.lit("windowed_counts"))
        .when(F.col("topic") == "accounts.top_amounts", F.lit("ranked_lists")),
    )
    joined = bad.join(stamps, ["table", "partition", "offset"]).dropDuplicates(["topic", "partition", "offset", "reason"])
    return joined.groupBy("topic", "reason", hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    )


def schema_rollout_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per writer schema id and partition: first and last offset and time the id was written."""
    recs = read_records(spark, data_dir, ACCOUNT_CHANGES, columns={"timestamp": F.col("timestamp"),
                                                                    "schema_id": frame_schema_id("value")})
    framed = recs.filter(F.col("schema_id").isNotNull())
    return framed.groupBy("schema_id", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
    )


SCHEMA_ROLLOUT_TIMELINE_SQL = """
WITH f AS (
  SELECT partition, "offset", timestamp,
         CAST(CAST(('0x' || substr(hex(value), 3, 8)) AS UINTEGER) AS BIGINT) AS u
  FROM (SELECT DISTINCT * FROM account_changes)
  WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00')
SELECT CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS schema_id, partition,
       min("offset") AS first_offset, max("offset") AS last_offset, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts, count(*) AS records
FROM f GROUP BY ALL
"""

CONSUMER_GROUP_POSITION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, partition, committed_offset, committed_at FROM consumer_commits),
p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                             ORDER BY committed_at, committed_offset) AS previous_offset FROM c)
SELECT group_id, topic, partition, committed_at, committed_offset, previous_offset,
       committed_offset - previous_offset AS step, coalesce(committed_offset < previous_offset, false) AS is_reset
FROM p
"""


STALL_AFTER_MS = 3_600_000


def consumer_group_stall_report(spark: SparkSession, data_dir: str, stall_after_ms: int = STALL_AFTER_MS) -> DataFrame:
    """Per group and topic partition: whether the group stopped reading while records kept arriving.

    ``waiting`` counts records at or above the committed position and
    ``newest_ts`` is the latest producer time among them; the group is
    stalled when some record has waited longer than ``stall_after_ms``
    after the group's last commit.
    """
    commits = cm.commits_table(spark, data_dir).distinct()
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.struct("committed_offset", "committed_at"), F.struct("committed_at", "committed_offset")).alias("_c")
    ).select("group_id", "topic", "partition", F.col("_c.committed_offset").alias("position"),
             F.col("_c.committed_at").alias("committed_at"))
    recs = all_records(spark, data_dir, CONSUMED_TABLES, columns=["timestamp"])
    # One row per group and topic partition: bounded by the commit metadata.
    waiting = (
        recs.join(latest, ["topic", "partition"])
        .filter(F.col("offset") >= F.col("position"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("waiting"), F.max("timestamp").alias("newest_ts"))
    )
    out = latest.join(waiting, ["group_id", "topic", "partition"], "left")
    late = epoch_ms("newest_ts") - epoch_ms("committed_at") > stall_after_ms
    return out.select(
        "group_id", "topic", "partition", "position", "committed_at",
        F.coalesce("waiting", F.lit(0)).cast("bigint").alias("waiting"), "newest_ts",
        F.coalesce(late, F.lit(False)).alias("stalled"),
    )


CONSUMER_GROUP_STALL_REPORT_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
pos AS (SELECT group_id, topic, partition, committed_offset AS position, committed_at
        FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                           ORDER BY committed_at DESC, committed_offset DESC) AS rn FROM c)
        WHERE rn = 1),
r AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM (
        SELECT topic, partition, "offset", timestamp FROM account_changes UNION ALL
        SELECT topic, partition, "offset", timestamp FROM long_key_records UNION ALL
        SELECT topic, partition, "offset", timestamp FROM text_records UNION ALL
        SELECT topic, partition, "offset", timestamp FROM triple_records)),
w AS (SELECT p.group_id, p.topic, p.partition, count(*) AS waiting, max(r.timestamp) AS newest_ts
      FROM pos p JOIN r ON r.topic = p.topic AND r.partition = p.partition AND r."offset" >= p.position
      GROUP BY ALL)
SELECT p.group_id, p.topic, p.partition, p.position, p.committed_at, coalesce(w.waiting, 0) AS waiting,
       w.newest_ts, coalesce(epoch_ms(w.newest_ts) - epoch_ms(p.committed_at) > 3600000, false) AS stalled
FROM pos p LEFT JOIN w USING (group_id, topic, partition)
"""
