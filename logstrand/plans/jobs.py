"""End-to-end topic jobs.

Each job has a transform (``DataFrame -> DataFrame``), a per-batch step that
publishes its sinks, and two ways to run: over a whole table in batch (the
``(spark, data_dir)`` functions, which write their sinks under a fresh run
folder in the session's checkpoint folder and return the result), or over a
topic stream with ``run_*_stream`` functions that resume from a checkpoint.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logstrand.functions.avro import RecordSchema, decode_raw, encode_record
from logstrand.functions.binary import (
    hour_start,
    is_long_key,
    long_key,
    long_to_bytes,
    low32,
    utc_day,
    utf8_bytes,
    utf8_text,
)
from logstrand.functions import windowed as wk
from logstrand.operators import records as rec
from logstrand.operators.ordering import number_rows
from logstrand.plans import accounts as acc
from logstrand.session import new_run_dir, work_root
from logstrand.sources import commits as cm
from logstrand.sources import registry as reg
from logstrand.sources.topics import (
    ACCOUNT_CHANGES,
    ACCOUNTS_TOPIC,
    ENVELOPE_COLUMNS,
    JDBC_ROWS_TOPIC,
    LONG_KEY_RECORDS,
    NOTES_TOPIC,
    RECORD_ID,
    TEXT_RECORDS,
    TRIPLE_RECORDS,
    distinct_records,
    read_all_topics,
    read_records,
    read_topic,
    read_topic_stream,
)
from logstrand.streaming import sinks
from logstrand.streaming.merge import merge_batch
from logstrand.streaming.runner import SequenceStore, read_batches, run_batches

SUFFIX = "aggiuntina"
EXPORT_SUFFIX = "1"
SEEK_TIME = dt.datetime(2026, 3, 8, 0, 0, 0, tzinfo=dt.timezone.utc)
REPLAY_START, REPLAY_END = 2000, 20000

JDBC_GROUP = "export-jdbc"
TRIPLES_GROUP = "export-triples"
AUDIT_GROUP = "audit-accounts"

# ---------------------------------------------------------------- suffix jobs


def suffix_text(df: DataFrame) -> DataFrame:
    """String topic job: the value decoded and followed by the suffix; raw key bytes kept."""
    return df.select(
        "partition", "offset", "timestamp", "key",
        rec.suffixed(utf8_text("value"), SUFFIX).alias("text"),
    )


def publish_text_batch(out: DataFrame, batch_id: int, topic_dir: str, text_dir: str) -> None:
    """Fan one computed batch out to a string topic and a text dump."""
    sinks.fan_out(
        out,
        [
            lambda d: sinks.write_batch_parquet(
                d.select("partition", "offset", "timestamp", "key", utf8_bytes("text").alias("value")), topic_dir, batch_id
            ),
            lambda d: sinks.write_batch_text(d, "text", text_dir, batch_id),
        ],
    )


def run_suffix_text_stream(source: DataFrame, topic_dir: str, text_dir: str, checkpoint: str, available_now: bool = True):
    """Suffix job over a topic stream: each micro-batch is published to both sinks once."""
    return run_batches(
        distinct_records(source) if not source.isStreaming else source.dropDuplicates(RECORD_ID),
        lambda b, i: publish_text_batch(suffix_text(b), i, topic_dir, text_dir),
        checkpoint,
        available_now,
    )


def suffix_text_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes topic with 'aggiuntina' appended to every value; publishes a topic and a text dump."""
    out = suffix_text(read_records(spark, data_dir, TEXT_RECORDS, topic=NOTES_TOPIC))
    run = new_run_dir(spark, "suffix-text")
    publish_text_batch(out, 0, f"{run}/topic", f"{run}/text")
    topic = read_batches(spark, f"{run}/topic")
    return topic.select("partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suffix transform computed once per batch and delivered to a topic and a text dump."""
    out = suffix_text(read_records(spark, data_dir, TEXT_RECORDS, topic=NOTES_TOPIC))
    run = new_run_dir(spark, "fan-out")
    publish_text_batch(out, 0, f"{run}/topic", f"{run}/text")
    topic = read_batches(spark, f"{run}/topic")
    return topic.select("partition", "offset", "key", utf8_text("value").alias("value"))


def suffix_long(df: DataFrame) -> DataFrame:
    """Long-key suffix job rows; ``_bad`` marks keys that are not 8 bytes."""
    d = rec.with_long_key(df)
    return d.withColumn("text", rec.suffixed(utf8_text("value"), SUFFIX))


def publish_long_batch(d: DataFrame, batch_id: int, topic_dir: str, text_dir: str, quarantine_dir: str) -> None:
    good = d.filter(F.col("_bad").isNull())
    sinks.fan_out(
        good,
        [
            lambda g: sinks.write_batch_parquet(
                g.select("partition", "offset", "timestamp", long_to_bytes("long_key").alias("key"),
                         utf8_bytes("text").alias("value")),
                topic_dir, batch_id,
            ),
            lambda g: sinks.write_batch_text(
                g.withColumn("line", rec.key_value_line(F.col("long_key").cast("string"), F.col("text"))),
                "line", text_dir, batch_id,
            ),
        ],
    )
    sinks.write_batch_parquet(rec.quarantine(d, "_bad"), quarantine_dir, batch_id)


def run_suffix_long_stream(source: DataFrame, run_dir: str, available_now: bool = True):
    """Long-key suffix job over a topic stream; a later run goes on where the last one stopped."""
    return run_batches(
        source.dropDuplicates(RECORD_ID),
        lambda b, i: publish_long_batch(suffix_long(b), i, f"{run_dir}/topic", f"{run_dir}/text", f"{run_dir}/quarantine"),
        f"{run_dir}/checkpoint",
        available_now,
    )


def suffix_long_key_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-keyed names with 'aggiuntina' appended; publishes a topic, a 'key , value' dump and a quarantine."""
    d = suffix_long(read_records(spark, data_dir, LONG_KEY_RECORDS))
    run = new_run_dir(spark, "suffix-long")
    publish_long_batch(d, 0, f"{run}/topic", f"{run}/text", f"{run}/quarantine")
    return d.filter(F.col("_bad").isNull()).select(
        "partition", "offset", F.col("long_key").alias("key"), F.col("text").alias("value")
    )


def text_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-keyed string topic as 'key , value' text lines in a distributed text folder."""
    d = rec.with_long_key(read_records(spark, data_dir, LONG_KEY_RECORDS))
    good = d.filter(F.col("_bad").isNull()).select(
        "partition", "offset", rec.key_value_line(F.col("long_key").cast("string"), utf8_text("value")).alias("line")
    )
    run = new_run_dir(spark, "text-dump")
    sinks.write_text(good, "line", f"{run}/text")
    sinks.write_table(rec.quarantine(d, "_bad"), f"{run}/quarantine")
    return good


# ---------------------------------------------------------------- numbering


def number_names(batch: DataFrame, schema: RecordSchema, start: int = 1) -> tuple[DataFrame, DataFrame]:
    """Good records numbered from ``start`` in arrival order, wrapped as (name, counter) Avro; and the bad ones."""
    d = rec.with_long_key(batch)
    d = d.withColumn("_bad", F.coalesce(F.col("_bad"), F.when(F.col("value").isNull(), F.lit(rec.REASON_NULL_VALUE))))
    good = d.filter(F.col("_bad").isNull())
    numbered = number_rows(good, ["offset", "partition", "key", "value"], "seq", start)
    out = numbered.select(
        "partition", "offset", "timestamp", F.col("long_key").alias("key"),
        utf8_text("value").alias("name"), low32("seq").alias("counter"), "seq",
    )
    out = out.withColumn("value", encode_record(schema, {"name": F.col("name"), "counter": F.col("counter")}))
    return out, rec.quarantine(d, "_bad")


def echo_numbered(published: DataFrame, schema: RecordSchema) -> DataFrame:
    """Decode published (name, counter) records and lay them out as 'name= X\\n counter= N'."""
    dec = decode_raw(published, "value", schema)
    return dec.withColumn("echo", rec.name_counter_text(F.col("record.name"), F.col("record.counter")))


def numbered_batch(spark, batch, batch_id, schema, store: SequenceStore, topic_dir, echo_dir, quarantine_dir):
    base = store.base(batch_id)
    out, bad = number_names(batch, schema, base + 1)
    out.persist()
    try:
        end = out.agg(F.max("seq")).collect()[0][0]
        sinks.write_batch_parquet(
            out.select("partition", "offset", "timestamp", long_to_bytes("key").alias("key"), "value", "seq"),
            topic_dir, batch_id,
        )
        published = spark.read.parquet(sinks.batch_path(topic_dir, batch_id))
        sinks.write_batch_text(echo_numbered(published, schema), "echo", echo_dir, batch_id)
        sinks.write_batch_parquet(bad, quarantine_dir, batch_id)
    finally:
        out.unpersist()
    store.save(batch_id, base if end is None else int(end))


def run_number_names_stream(spark, source: DataFrame, schema: RecordSchema, run_dir: str, available_now: bool = True):
    """Numbering job over a stream: numbers continue across batches and restarts; replays repeat them."""
    store = SequenceStore(spark, f"{run_dir}/sequence")
    return run_batches(
        source.dropDuplicates(RECORD_ID),
        lambda b, i: numbered_batch(spark, b, i, schema, store, f"{run_dir}/topic", f"{run_dir}/echo",
                                    f"{run_dir}/quarantine"),
        f"{run_dir}/checkpoint",
        available_now,
    )


def number_names_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name wrapped in a raw Avro (name, counter) record numbered in arrival order.

    Publishes the topic, its echo and a quarantine; the result is read back from the topic.
    """
    schema = reg.schema_for(reg.load(spark, data_dir), reg.NAME_COUNTER_ID)
    run = new_run_dir(spark, "number-names")
    store = SequenceStore(spark, f"{run}/sequence")
    records = read_records(spark, data_dir, LONG_KEY_RECORDS)
    numbered_batch(spark, records, 0, schema, store, f"{run}/topic", f"{run}/echo", f"{run}/quarantine")
    topic = decode_raw(spark.read.parquet(sinks.batch_path(f"{run}/topic", 0)), "value", schema)
    return topic.select(
        "partition", "offset", long_key("key").alias("key"), F.col("record.name").alias("name"),
        F.col("record.counter").alias("counter"), "value",
    )


def sequence_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the names topic numbered 1, 2, 3, ... in (offset, partition) order."""
    d = read_records(spark, data_dir, LONG_KEY_RECORDS, columns=[])
    return number_rows(d, ["offset", "partition"], "seq").select("partition", "offset", "seq")


# ---------------------------------------------------------------- changelog remap


def remap_changes(changes: DataFrame, target: RecordSchema, start: int = 1,
                  order: list[str] = ("offset", "partition")) -> tuple[DataFrame, DataFrame]:
    """Decoded account changes remapped to numbered (id, name, counter) records; tombstones kept; bad ones apart."""

    bad = (
        F.when(F.col("key").isNull(), F.lit(rec.REASON_NULL_KEY))
        .when(F.octet_length("key") != 8, F.lit(rec.REASON_KEY_SIZE))
        .when(acc.is_bad(), F.col("decode_error"))
        .when(acc.is_decoded() & (F.col("record.name").isNull() | F.col("record.val2").isNull()),
              F.lit(rec.REASON_NULL_FIELD))
    )
    d = changes.withColumn("_bad", bad)
    # A good change that is not decoded is a tombstone. It goes along without a number and has no record.
    good = d.filter(F.col("_bad").isNull()).withColumn("_live", acc.is_decoded())
    out = number_rows(good, list(order), "seq", start, where=F.col("_live")).select(
        "partition", "offset", "timestamp", F.col("account").alias("key"),
        low32("seq").alias("id"), F.col("record.name").alias("name"), low32("record.val2").alias("counter"),
    )
    value = encode_record(target, {f: F.col(f) for f in ("id", "name", "counter")})
    # concat makes a tombstone's value null. Inside a condition, Spark would compute shared parts of the encoding repeatedly.
    value = F.concat(F.when(F.col("id").isNotNull(), F.lit(b"")), value)
    return out.withColumn("value", value), rec.quarantine(d, "_bad")


def remap_account_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed account changes remapped to raw Avro (id, name, counter), every change published, tombstones too.

    Publishes the topic, its echo and a quarantine; the result is read back from the topic.
    """
    registry = reg.load(spark, data_dir)
    target = reg.schema_for(registry, reg.ID_NAME_COUNTER_ID)
    run = new_run_dir(spark, "remap-accounts")
    remap_batch(spark, acc.decoded_changes(spark, data_dir, registry), 0, target, run)
    topic = decode_raw(spark.read.parquet(sinks.batch_path(f"{run}/topic", 0)), "value", target)
    return topic.select(
        "partition", "offset", long_key("key").alias("key"),
        *[F.col(f"record.{f}").alias(f) for f in ("id", "name", "counter")], "value",
    )


def remap_echo(published: DataFrame, target: RecordSchema) -> DataFrame:
    """Decode published remapped records (tombstones skipped) into 'name= X\\n counter= N' lines."""
    dec = decode_raw(published.filter(F.col("value").isNotNull()), "value", target)
    return dec.withColumn("echo", rec.name_counter_text(F.col("record.name"), F.col("record.counter")))


def remap_batch(spark, changes: DataFrame, batch_id: int, target: RecordSchema, run_dir: str) -> None:
    """Publish one batch of decoded changes: topic, echo, quarantine, and the count its ids end at."""
    store = SequenceStore(spark, f"{run_dir}/sequence")
    base = store.base(batch_id)
    out, bad = remap_changes(changes, target, base + 1)
    sinks.write_batch_parquet(
        out.select("partition", "offset", "timestamp", long_to_bytes("key").alias("key"), "value"),
        f"{run_dir}/topic", batch_id,
    )
    published = spark.read.parquet(sinks.batch_path(f"{run_dir}/topic", batch_id))
    # The numbered records are counted as their echo is written.
    numbered = Observation()
    echo = remap_echo(published, target).select("echo").observe(numbered, F.count(F.lit(1)).alias("n"))
    sinks.write_batch_text(echo, "echo", f"{run_dir}/echo", batch_id)
    sinks.write_batch_parquet(bad, f"{run_dir}/quarantine", batch_id)
    store.save(batch_id, base + numbered.get["n"])


def run_remap_stream(spark, source: DataFrame, registry, run_dir: str, available_now: bool = True):
    """Remap job over a changelog stream; ids continue across batches from the saved count."""
    target = reg.schema_for(registry, reg.ID_NAME_COUNTER_ID)
    return run_batches(
        source.dropDuplicates(RECORD_ID),
        lambda b, i: remap_batch(spark, acc.materialize(acc.decode_accounts(b, registry)), i, target, run_dir),
        f"{run_dir}/checkpoint",
        available_now,
    )


def bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account changes the remap job cannot process, with the first reason, as a dead-letter table."""
    registry = reg.load(spark, data_dir)
    changes = acc.decode_accounts(read_records(spark, data_dir, ACCOUNT_CHANGES), registry)
    bad = (
        F.when(F.col("key").isNull(), F.lit(rec.REASON_NULL_KEY))
        .when(F.octet_length("key") != 8, F.lit(rec.REASON_KEY_SIZE))
        .when(F.col("value").isNull(), F.lit(None).cast("string"))
        .when(F.col("decode_error") == "int_range", F.lit("payload"))
        .when(F.col("decode_error").isNotNull(), F.col("decode_error"))
        .when(F.col("record.name").isNull() | F.col("record.val2").isNull(), F.lit(rec.REASON_NULL_FIELD))
    )
    letters = acc.materialize(rec.quarantine(changes.withColumn("_bad", bad), "_bad"), "dead-letters")
    return letters.select("partition", "offset", "reason", "raw_key", "raw_value")


# ---------------------------------------------------------------- group exports and subscriptions


def read_from_group(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records at or above the group's committed position per partition; uncommitted partitions give none."""
    positions = cm.group_positions(commits.distinct(), group_id, topic)
    return cm.records_from_positions(records, positions)


def consume_group(
    spark: SparkSession, records: DataFrame, commits: DataFrame, group_id: str, topic: str, state_dir: str
) -> DataFrame:
    """Records a group reads on this run, written to a table before its new positions are stored in ``state_dir``."""
    read, store_positions = open_group(spark, records, commits, group_id, topic, state_dir)
    rows = acc.materialize(read, "group-read")
    store_positions()
    return rows


def open_group(
    spark: SparkSession, records: DataFrame, commits: DataFrame, group_id: str, topic: str, state_dir: str
) -> tuple[DataFrame, Callable[[], None]]:
    """The distinct records a group reads on this run, and a function that stores its new positions.

    ``records`` may hold landing copies, so only what is read is deduplicated. Records start at the stored (or else committed) positions; a partition without one starts at
    its end. A job calls the function after writing its output, so a run that fails in
    between is repeated and loses nothing.
    """
    store = cm.PositionStore(spark, state_dir)
    positions = store.current(commits, group_id, topic)
    read = distinct_records(cm.records_from_positions(records, positions))
    return read, lambda: store.advance(positions, records, group_id)


def group_dir(spark: SparkSession, data_dir: str, group_id: str, topic: str) -> str:
    """Where a group keeps its positions in a topic of ``data_dir``, the same folder on every run."""
    log = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark).rstrip('/')}/logstrand/groups/{log}/{group_id}/{topic}"


def export_text_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """JDBC rows from the group's committed position as text lines: the value followed by '1'."""
    recs = read_topic(spark, data_dir, TEXT_RECORDS).filter(F.col("topic") == JDBC_ROWS_TOPIC)
    run = new_run_dir(spark, "export-text")
    state = group_dir(spark, data_dir, JDBC_GROUP, JDBC_ROWS_TOPIC)
    read, store_positions = open_group(
        spark, recs, cm.commits_table(spark, data_dir), JDBC_GROUP, JDBC_ROWS_TOPIC, state
    )
    out = read.select("topic", "partition", "offset", rec.suffixed(utf8_text("value"), EXPORT_SUFFIX).alias("line"))
    sinks.write_text(out, "line", f"{run}/text")
    store_positions()
    return out.select("partition", "offset", "line")


def triple_line(record) -> F.Column:
    return F.concat(
        F.lit("str1= "), record["str1"], F.lit(", str2= "), record["str2"], F.lit(", int1="),
        record["int1"].cast("string"),
    )


def export_triple_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw Avro triple topic from the group's position as 'str1= a, str2= b, int1=n' lines."""
    recs = read_topic(spark, data_dir, TRIPLE_RECORDS)
    state = group_dir(spark, data_dir, TRIPLES_GROUP, "ops.triples")
    read, store_positions = open_group(
        spark, recs, cm.commits_table(spark, data_dir), TRIPLES_GROUP, "ops.triples", state
    )
    lines = export_triple_lines(spark, data_dir, read)
    store_positions()
    return lines


def export_triple_lines(spark: SparkSession, data_dir: str, read: DataFrame) -> DataFrame:
    """Decode triples read by a group into labelled lines; write them and the quarantine.

    The decode runs once into a table in the checkpoint folder; the text
    sink, the dead-letter table and the result all read from it.
    """
    schema = reg.schema_for(reg.load(spark, data_dir), reg.TRIPLE_ID)
    dec = decode_raw(read, "value", schema)
    bad = F.col("decode_error").isNotNull()
    decoded = acc.materialize(
        dec.select(
            "topic", "partition", "offset", "decode_error",
            utf8_text("key").alias("key_text"),
            triple_line(F.col("record")).alias("line"),
            F.when(bad, F.col("key")).alias("key"),
            F.when(bad, F.col("value")).alias("value"),
        ),
        "export-triples-decoded",
    )
    good = decoded.filter(F.col("decode_error").isNull()).select(
        "topic", "partition", "offset", F.col("key_text").alias("key"), "line"
    )
    run = new_run_dir(spark, "export-triples")
    sinks.write_text(good, "line", f"{run}/text")
    sinks.write_table(rec.quarantine(decoded, "decode_error"), f"{run}/quarantine")
    return good.select("partition", "offset", "key", "line")


def subscription_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account topic read under a group: each partition from its committed position; new positions stored."""
    recs = read_topic(spark, data_dir, ACCOUNT_CHANGES)
    state = group_dir(spark, data_dir, AUDIT_GROUP, ACCOUNTS_TOPIC)
    read = consume_group(spark, recs, cm.commits_table(spark, data_dir), AUDIT_GROUP, ACCOUNTS_TOPIC, state)
    return read.select(*ENVELOPE_COLUMNS)


# ---------------------------------------------------------------- write-through and seeks


def topic_write_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records written to a durable intermediate topic, and the job continues from what is read back."""
    recs = read_records(spark, data_dir, LONG_KEY_RECORDS)
    run = new_run_dir(spark, "through")
    sinks.write_batch_parquet(recs.select("partition", "offset", "key", "value", "timestamp"), f"{run}/topic", 0)
    return read_batches(spark, f"{run}/topic").select("partition", "offset", "key", "value", "timestamp")


def changelog_write_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change, tombstones included, written to a target changelog topic and read back."""
    d = rec.with_long_key(read_records(spark, data_dir, ACCOUNT_CHANGES), allow_null=False)
    good = d.filter(F.col("_bad").isNull())
    run = new_run_dir(spark, "changelog-through")
    sinks.write_batch_parquet(good.select("partition", "offset", "timestamp", "key", "value"), f"{run}/topic", 0)
    sinks.write_table(rec.quarantine(d, "_bad"), f"{run}/quarantine")
    back = read_batches(spark, f"{run}/topic")
    return back.select("partition", "offset", long_key("key").alias("key"), "value",
                       F.col("value").isNull().alias("is_delete"))


def start_from_timestamp(spark: SparkSession, data_dir: str, at: dt.datetime = SEEK_TIME) -> DataFrame:
    """Each partition from its first record stamped at or after ``at``, later records all kept.

    The records are dealt by their identity before copies are dropped, so no task holds a whole partition.
    """
    recs = read_topic(spark, data_dir, ACCOUNT_CHANGES)
    starts = recs.filter(F.col("timestamp") >= F.lit(at)).groupBy("topic", "partition").agg(
        F.min("offset").alias("position")
    )
    out = cm.records_from_positions(recs, starts).repartition(*RECORD_ID)
    return distinct_records(out).select("partition", "offset", "key", "value", "timestamp")


def replay_from_offsets(spark: SparkSession, data_dir: str, start: int = REPLAY_START, end: int = REPLAY_END) -> DataFrame:
    """Records with start <= offset < end in every partition (the range reaches the Parquet scan)."""
    recs = read_topic(spark, data_dir, LONG_KEY_RECORDS).filter((F.col("offset") >= start) & (F.col("offset") < end))
    return distinct_records(recs).select("partition", "offset", "key", "value", "timestamp")


def land(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """Append records not yet in the landed table, partitioned by topic and UTC day; reruns add nothing."""
    new = distinct_records(records).withColumn("day", utc_day("timestamp"))
    try:
        existing = spark.read.parquet(table).select("topic", "day", "partition", "offset")
        # Only the (topic, day) partitions present in the new rows are read back.
        touched = new.select("topic", "day").distinct()
        existing = existing.join(touched, ["topic", "day"], "left_semi")
        new = new.join(existing, ["topic", "day", "partition", "offset"], "left_anti")
    except Exception as e:  # the table does not exist yet
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
    new.select(*ENVELOPE_COLUMNS, "day").write.mode("append").partitionBy("topic", "day").parquet(table)
    return new


def land_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six topic dumps landed as one deduplicated table by topic and day; a second run adds nothing."""
    run = new_run_dir(spark, "landed")
    table = f"{run}/records"
    land(spark, read_all_topics(spark, data_dir), table)
    land(spark, read_all_topics(spark, data_dir), table)
    return spark.read.parquet(table).select(*ENVELOPE_COLUMNS, "day")


# ---------------------------------------------------------------- streamed counts


def hourly_change_counts(changes: DataFrame) -> DataFrame:
    """Changes with an 8-byte key counted per account and UTC hour, as windowed-key records."""
    keyed = changes.filter(is_long_key("key"))
    counts = keyed.groupBy(long_key("key").alias("account"), hour_start("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )
    return as_windowed_records(counts)


def as_windowed_records(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {"key": wk.windowed_key(long_to_bytes("account"), "window_start"), "value": long_to_bytes("count")}
    )


def hourly_change_counts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the account topic into a windowed topic of hourly counts; returns each window's last count.

    Counts only grow, so the greatest count published for a window is its last.
    """
    run = new_run_dir(spark, "hourly-counts")
    run_hourly_counts_stream(read_topic_stream(spark, data_dir, ACCOUNT_CHANGES), f"{run}/topic", f"{run}/checkpoint")
    published = spark.read.schema("account long, window_start timestamp, count long").parquet(f"{run}/topic")
    return as_windowed_records(published.groupBy("account", "window_start").agg(F.max("count").alias("count")))


def run_hourly_counts_stream(source: DataFrame, topic_dir: str, checkpoint: str, available_now: bool = True):
    """Streamed hourly counts: each update of a window is published as it changes (no record is dropped)."""
    counts = hourly_change_counts(source.dropDuplicates(RECORD_ID))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: sinks.write_batch_parquet(b, topic_dir, i))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def watermarked_counts(stream: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Changes per account and hour with a watermark: records arriving after their window closed are dropped."""
    keyed = stream.filter(is_long_key("key")).withColumn("account", long_key("key"))
    return (
        keyed.withWatermark("timestamp", watermark)
        .groupBy("account", F.window("timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .select("account", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def windowed_counts_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts per account from a stream of the topic with a one-hour watermark (append output)."""
    run = new_run_dir(spark, "watermark")
    stream = read_topic_stream(spark, data_dir, ACCOUNT_CHANGES).dropDuplicates(RECORD_ID)
    q = (
        watermarked_counts(stream).writeStream.outputMode("append").format("parquet")
        .option("path", f"{run}/counts").option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{run}/counts")


# ---------------------------------------------------------------- terminal actions


def foreach_record_action(df: DataFrame, action: Callable[[object, object], None]) -> None:
    """Run ``action(key, value)`` on every record, on the executors, partition by partition."""

    def run(rows):
        for r in rows:
            action(r["key"], r["value"])

    df.select("key", "value").foreachPartition(run)


def foreach_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs a terminal action on every change of the account changelog on the executors.

    The action here counts the changes it sees and the tombstones among
    them into accumulators; the result reports what it processed.
    """
    changes = read_records(spark, data_dir, ACCOUNT_CHANGES).filter(is_long_key("key"))
    seen = spark.sparkContext.accumulator(0)
    deletes = spark.sparkContext.accumulator(0)

    def count(key, value):
        seen.add(1)
        if value is None:
            deletes.add(1)

    foreach_record_action(changes, count)
    return spark.createDataFrame([(int(seen.value), int(deletes.value))], "records bigint, tombstones bigint")


# Reference SQL (DuckDB, tables as views under their names) stating what the queries here return.

SEQUENCE_NUMBER_SQL = """
SELECT partition, "offset", row_number() OVER (ORDER BY "offset", partition) AS seq
FROM (SELECT DISTINCT * FROM long_key_records)
"""

START_FROM_TIMESTAMP_SQL = """
WITH t AS (SELECT DISTINCT * FROM account_changes),
s AS (SELECT topic, partition, min("offset") AS start FROM t
      WHERE timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00' GROUP BY ALL)
SELECT t.partition, t."offset", t.key, t.value, t.timestamp
FROM t JOIN s ON t.topic = s.topic AND t.partition = s.partition WHERE t."offset" >= s.start
"""

REPLAY_FROM_OFFSETS_SQL = """
SELECT DISTINCT partition, "offset", key, value, timestamp FROM long_key_records
WHERE "offset" >= 2000 AND "offset" < 20000
"""

SUBSCRIPTION_RESUME_SQL = """
WITH pos AS (
  SELECT topic, partition, committed_offset AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition
                                     ORDER BY committed_at DESC, committed_offset DESC) AS rn
        FROM (SELECT DISTINCT * FROM consumer_commits)
        WHERE group_id = 'audit-accounts' AND topic = 'crm.accounts.cdc')
  WHERE rn = 1)
SELECT t.key, t.value, t.topic, t.partition, t."offset", t.timestamp
FROM (SELECT DISTINCT * FROM account_changes) t JOIN pos p ON t.topic = p.topic AND t.partition = p.partition
WHERE t."offset" >= p.position
"""


# ---------------------------------------------------------------- further stream runners


def latest_by_key_updates(stream: DataFrame) -> DataFrame:
    """A changelog stream reduced to each key's latest change, for update-mode output.

    Every micro-batch emits the keys it changed with their latest change;
    a key whose latest change is a delete is emitted with a null value (a
    tombstone), so a downstream table can drop it.
    """
    keyed = stream.filter(is_long_key("key")).withColumn("long_key", long_key("key"))
    latest = F.max_by(F.struct("partition", "offset", "timestamp", "value"), F.struct("offset", "partition"))
    return keyed.groupBy(F.col("long_key").alias("key")).agg(latest.alias("_l")).select(
        "key", "_l.partition", "_l.offset", "_l.timestamp", "_l.value"
    )


def run_latest_by_key_stream(source: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Publish per-key latest changes of a changelog stream; each batch's updates land in their own folder."""
    q = (
        latest_by_key_updates(source).writeStream.outputMode("update")
        .foreachBatch(lambda b, i: sinks.write_batch_parquet(b, out_dir, i))
        .option("checkpointLocation", checkpoint)
    )
    q = (q.trigger(availableNow=True) if available_now else q).start()
    if available_now:
        q.awaitTermination()
    return q


def run_sequence_stream(spark, source: DataFrame, run_dir: str, available_now: bool = True):
    """Number a topic stream 1, 2, 3, ... across batches and restarts; a replayed batch keeps its numbers."""
    store = SequenceStore(spark, f"{run_dir}/sequence")

    def step(batch: DataFrame, batch_id: int) -> None:
        base = store.base(batch_id)
        numbered = number_rows(batch.select("topic", "partition", "offset"), ["offset", "partition"], "seq", base + 1)
        numbered.persist()
        try:
            end = numbered.agg(F.max("seq")).collect()[0][0]
            sinks.write_batch_parquet(numbered, f"{run_dir}/numbers", batch_id)
        finally:
            numbered.unpersist()
        store.save(batch_id, base if end is None else int(end))

    return run_batches(source.dropDuplicates(RECORD_ID), step, f"{run_dir}/checkpoint", available_now)


def run_merge_stream(spark, source: DataFrame, registry, table: str, checkpoint: str, available_now: bool = True):
    """Merge a stream of account changes into a current-accounts table, one version per batch.

    Bad changes (null or non-8-byte key, undecodable value, null name or
    val2) are left out of the table and written to ``<table>_quarantine``.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        d = acc.decode_accounts(batch, registry)
        missing = F.col("record.name").isNull() | F.col("record.val2").isNull()
        bad = (
            F.when(F.col("key").isNull(), F.lit(rec.REASON_NULL_KEY))
            .when(F.octet_length("key") != 8, F.lit(rec.REASON_KEY_SIZE))
            .when(acc.is_bad(), F.col("decode_error"))
            .when(F.col("value").isNotNull() & missing, F.lit(rec.REASON_NULL_FIELD))
        )
        d = d.withColumn("_bad", bad)
        sinks.write_batch_parquet(rec.quarantine(d, "_bad"), f"{table.rstrip('/')}_quarantine", batch_id)
        good = d.filter(F.col("_bad").isNull()).select(
            F.col("account").alias("key"), F.col("record.name").alias("name"), F.col("record.val2").alias("val2"),
            F.col("record.segment").alias("segment"), "offset", "partition", "timestamp",
            F.col("value").isNull().alias("is_delete"),
        )
        merge_batch(spark, good, batch_id, table, ["key"], ["name", "val2", "segment", "timestamp"])

    return run_batches(source.dropDuplicates(RECORD_ID), step, checkpoint, available_now)
