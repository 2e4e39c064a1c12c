"""Topic conversions: binary topics to typed tables and typed tables back to topics.

Each ingest returns the rows it could type and stores the others in a
dead-letter table; the matching ``*_quarantine`` function returns those, with
their raw bytes and a reason, without storing anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.functions import ranked as rl
from logstrand.functions import windowed as wk
from logstrand.functions.avro import RecordSchema, decode_raw, encode_record
from logstrand.functions.binary import (
    HOUR_MS,
    hour_start,
    long_key,
    long_to_bytes,
    utf8_bytes,
    utf8_text,
)
from logstrand.functions.framing import decode_framed, encode_framed, schemas_in_use
from logstrand.functions.resolution import writer_can_feed
from logstrand.operators import records as rec
from logstrand.operators.ranking import top_k
from logstrand.plans import accounts as acc
from logstrand.plans.dead_letters import split_bad
from logstrand.session import new_run_dir
from logstrand.sources import registry as reg
from logstrand.sources.topics import (
    ACCOUNT_CHANGES,
    ENVELOPE_COLUMNS,
    LONG_KEY_RECORDS,
    NOTES_TOPIC,
    RANKED_LISTS,
    TEXT_RECORDS,
    TRIPLE_RECORDS,
    WINDOWED_COUNTS,
    read_records,
)

# ---------------------------------------------------------------- scans


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account topic from its earliest record: one envelope row per record, bytes untouched."""
    return read_records(spark, data_dir, ACCOUNT_CHANGES).select(*ENVELOPE_COLUMNS)


def changelog_rows(df: DataFrame) -> DataFrame:
    """Keyed upserts and deletes: long key, raw value and a delete flag; bad keys marked in ``_bad``."""
    d = rec.with_long_key(df, allow_null=False)
    return d.withColumn("is_delete", F.col("value").isNull())


def changelog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account topic as changes: one row per change with its long key and a delete flag."""
    d = changelog_rows(read_records(spark, data_dir, ACCOUNT_CHANGES))
    columns = ["partition", "offset", "timestamp", F.col("long_key").alias("key"), "value", "is_delete"]
    return split_bad(d, "_bad", columns, "changelog-scan")


def changelog_scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine(changelog_rows(read_records(spark, data_dir, ACCOUNT_CHANGES)), "_bad")


# ---------------------------------------------------------------- strings and longs


def string_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 keys and values as text; invalid sequences become U+FFFD, nothing else changes."""
    d = read_records(spark, data_dir, TEXT_RECORDS)
    return d.select("topic", "partition", "offset", "timestamp", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def long_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.with_long_key(read_records(spark, data_dir, LONG_KEY_RECORDS))


def long_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """8-byte long keys and UTF-8 values; keys of another size are quarantined."""
    columns = ["partition", "offset", "timestamp", F.col("long_key").alias("key"), utf8_text("value").alias("value")]
    return split_bad(long_records(spark, data_dir), "_bad", columns, "long-topic")


def long_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine(long_records(spark, data_dir), "_bad")


def primitive_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed long keys and text values published back as 8-byte keys and UTF-8 bytes."""
    typed = long_topic_ingest(spark, data_dir)
    return typed.select("partition", "offset", long_to_bytes("key").alias("key"), utf8_bytes("value").alias("value"))


# ---------------------------------------------------------------- raw Avro


def triple_schema(spark: SparkSession, data_dir: str) -> RecordSchema:
    return reg.schema_for(reg.load(spark, data_dir), reg.TRIPLE_ID)


def decoded_triples(spark: SparkSession, data_dir: str, records: DataFrame | None = None) -> DataFrame:
    recs = records if records is not None else read_records(spark, data_dir, TRIPLE_RECORDS)
    return decode_raw(recs, "value", triple_schema(spark, data_dir))


def avro_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw Avro triple topic as a typed table; undecodable values are quarantined."""
    columns = [
        "partition", "offset", utf8_text("key").alias("key"),
        F.col("record.str1").alias("str1"), F.col("record.str2").alias("str2"), F.col("record.int1").alias("int1"),
    ]
    return split_bad(decoded_triples(spark, data_dir), "decode_error", columns, "avro-topic")


def avro_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine(decoded_triples(spark, data_dir), "decode_error")


def avro_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed triples published as raw Avro values under their schema, keys unchanged."""
    schema = triple_schema(spark, data_dir)
    d = decoded_triples(spark, data_dir).filter(F.col("decode_error").isNull())
    value = encode_record(schema, {f: F.col(f"record.{f}") for f in schema.field_names})
    return d.select("partition", "offset", "key", value.alias("value"))


# ---------------------------------------------------------------- framed Avro


def framed_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-version framed values aligned by field name into one struct; bad values quarantined."""
    d = acc.account_changes(spark, data_dir).filter(F.col("value").isNotNull())
    return split_bad(d, "decode_error", ["partition", "offset", "key", "schema_id", "record"], "framed-topic")


def framed_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    d = acc.account_changes(spark, data_dir)
    return rec.quarantine(d, F.when(acc.is_bad(), F.col("decode_error")))


def split_by_schema_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each decoded account change to a table per writer schema id; bad changes to a quarantine.

    The tables are folders ``schema_id=<id>`` under one run folder; the result is read back from them.
    """
    rows = framed_topic_ingest(spark, data_dir).select(
        "partition", "offset", "key", F.col("schema_id").cast("int").alias("schema_id"),
        *[F.col(f"record.{f}").alias(f) for f, _ in acc.ACCOUNT_FIELDS],
    )
    tables = new_run_dir(spark, "by-version")
    rows.write.partitionBy("schema_id").parquet(tables)
    return spark.read.schema(rows.schema).parquet(tables).select(rows.columns)


def framed_topic_publish(spark: SparkSession, data_dir: str, schema_id: int = 2) -> DataFrame:
    """Decoded account changes republished framed under one registered schema (id 2 by default)."""
    registry = reg.load(spark, data_dir)
    target = reg.schema_for(registry, schema_id)
    d = acc.account_changes(spark, data_dir).filter(acc.is_decoded())
    values = {}
    for f in target.fields:
        v = F.col(f"record.{f.name}")
        if f.has_default:
            v = F.coalesce(v, F.lit(f.default))
        values[f.name] = v
    return d.select("partition", "offset", "key", encode_framed(schema_id, target, values).alias("value"))


# ---------------------------------------------------------------- declared reader schema


READER_SCHEMA_ID = 3


def resolve_accounts(spark: SparkSession, data_dir: str, reader_id: int = READER_SCHEMA_ID) -> DataFrame:
    """Account changes resolved to a declared reader schema; ``_bad`` holds why a change cannot be."""
    registry = reg.load(spark, data_dir)
    reader = reg.schema_for(registry, reader_id)
    fields = [(f.name, f.type.spark_type()) for f in reader.fields]
    changes = read_records(spark, data_dir, ACCOUNT_CHANGES)
    writers = schemas_in_use(changes, "value", reg.writer_schemas(registry))
    d = decode_framed(changes, "value", writers, fields)
    d = d.filter(F.col("value").isNotNull())
    sid = F.col("schema_id")
    feeding = [k for k, w in writers.items() if writer_can_feed(w, reader)]
    out = {}
    missing_required = None
    for rf in reader.fields:
        value = None
        for k in feeding:
            wf = writers[k].field(rf.name)
            x = F.col(f"record.{rf.name}") if wf is not None else F.lit(rf.default)
            value = F.when(sid == k, x) if value is None else value.when(sid == k, x)
        value = (value if value is not None else F.lit(None)).cast(rf.type.spark_type())
        out[rf.name] = value
        if not rf.type.nullable:
            miss = value.isNull()
            missing_required = miss if missing_required is None else (missing_required | miss)
    bad = (
        F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
        .when(~sid.isin(feeding), F.lit("schema_resolution"))
    )
    if missing_required is not None:
        bad = bad.when(missing_required, F.lit("null_field"))
    return d.withColumns(out).withColumn("_bad", bad)


def typed_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-version changes read through one reader schema: defaults filled, numbers widened."""
    registry = reg.load(spark, data_dir)
    reader = reg.schema_for(registry, READER_SCHEMA_ID)
    columns = ["partition", "offset", "key", *reader.field_names]
    return split_bad(resolve_accounts(spark, data_dir), "_bad", columns, "typed-topic")


def typed_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine(resolve_accounts(spark, data_dir), "_bad")


def typed_topic_publish(spark: SparkSession, data_dir: str, schema_id: int = READER_SCHEMA_ID) -> DataFrame:
    """Account records conformed to a declared type and published framed with its id.

    Changes that lack a required field are quarantined.
    """
    registry = reg.load(spark, data_dir)
    target = reg.schema_for(registry, schema_id)
    d = acc.account_changes(spark, data_dir).filter(acc.is_decoded())
    values = {}
    required_ok = F.lit(True)
    for f in target.fields:
        v = F.col(f"record.{f.name}")
        if f.has_default:
            v = F.coalesce(v, F.lit(f.default)) if f.default is not None else v
        elif not f.type.nullable:
            required_ok = required_ok & v.isNotNull()
        values[f.name] = v
    missing = F.when(~required_ok, F.lit(rec.REASON_NULL_FIELD))
    columns = ["partition", "offset", "key", encode_framed(schema_id, target, values).alias("value")]
    return split_bad(d, missing, columns, "typed-publish")


# ---------------------------------------------------------------- windowed keys


def windowed_rows(
    df: DataFrame, window_ms: int = HOUR_MS, read_key: Callable[[Column], Column] = utf8_text
) -> DataFrame:
    """Decode windowed keys and 8-byte count values; ``_bad`` marks malformed rows.

    ``read_key`` turns the bytes before the window start into the key.
    """
    bad = F.coalesce(wk.window_key_error("key"), wk.count_value_error("value"))
    start = wk.window_start("key")
    return df.withColumn("_bad", bad).withColumns(
        {
            "wkey": F.when(F.col("_bad").isNull(), read_key(wk.window_key_bytes("key"))),
            "window_start": F.when(F.col("_bad").isNull(), start),
            "count": F.when(F.col("_bad").isNull() & F.col("value").isNotNull(), long_key("value")),
        }
    ).withColumn("window_end", F.timestamp_millis(F.unix_millis("window_start") + F.lit(window_ms)))


def windowed_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly count topic as (key, window start and end, count); malformed rows quarantined."""
    d = windowed_rows(read_records(spark, data_dir, WINDOWED_COUNTS))
    columns = ["partition", "offset", "timestamp", F.col("wkey").alias("key"), "window_start", "window_end", "count"]
    return split_bad(d, "_bad", columns, "windowed-topic")


def windowed_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine(windowed_rows(read_records(spark, data_dir, WINDOWED_COUNTS)), "_bad")


def windowed_counts(df: DataFrame, key_col: str, ts_col: str = "timestamp") -> DataFrame:
    """Count rows per key and UTC hour, as windowed-key records."""
    agg = df.groupBy(F.col(key_col).alias("source_key"), hour_start(ts_col).alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )
    return agg.withColumns(
        {"key": wk.windowed_key("source_key", "window_start"), "value": long_to_bytes("count")}
    )


def windowed_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes per raw key and hour, published with windowed keys and 8-byte counts."""
    notes = read_records(spark, data_dir, TEXT_RECORDS, topic=NOTES_TOPIC).filter(F.col("key").isNotNull())
    return windowed_counts(notes, "key").select("source_key", "window_start", "count", "key", "value")


# ---------------------------------------------------------------- ranked lists


def ranked_rows(df: DataFrame) -> DataFrame:
    """Decode ranked lists of longs: ``items`` (descending) and ``_bad`` for malformed lists."""
    items, err = rl.decode_long_list("value")
    return df.withColumns({"_items": items, "_bad": err}).withColumn(
        "items", F.sort_array(F.col("_items"), asc=False)
    ).drop("_items")


def ranked_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per list element with its rank, largest first; malformed lists quarantined."""
    d = ranked_rows(read_records(spark, data_dir, RANKED_LISTS))
    lists = split_bad(d, "_bad", ["partition", "offset", long_key("key").alias("key"), "items"], "ranked-lists")
    return lists.select("partition", "offset", "key", F.posexplode("items")).select(
        "partition", "offset", "key", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col").alias("item")
    )


def ranked_list_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine(ranked_rows(read_records(spark, data_dir, RANKED_LISTS)), "_bad")


def ranked_list_publish(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per account, its k largest val2 values published as one ranked list."""
    ch = acc.keyed(acc.account_changes(spark, data_dir)).filter(acc.is_decoded())
    ch = ch.select("account", "offset", "partition", F.col("record.val2").alias("val2")).filter(F.col("val2").isNotNull())
    top = top_k(ch, ["account"], [F.desc("val2"), F.asc("offset"), F.asc("partition")], k, salt=F.col("offset"))
    from logstrand.operators.ranking import collect_ranked

    lists = collect_ranked(top, ["account"], "rank", {"items": F.col("val2")})
    return lists.select(F.col("account").alias("key"), "items", rl.encode_long_list("items").alias("value"))


# ---------------------------------------------------------------- record transforms


def wrap_as_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null string value as the name field of a new record, key bytes kept."""
    d = read_records(spark, data_dir, LONG_KEY_RECORDS).filter(F.col("value").isNotNull())
    return d.select("partition", "offset", "key", rec.wrap_as_record(utf8_text("value")).alias("record"))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name and val2 fields of each decoded account record; other fields ignored."""
    d = acc.account_changes(spark, data_dir).filter(acc.is_decoded())
    return d.select("partition", "offset", "schema_id", F.col("record.name").alias("name"), F.col("record.val2").alias("val2"))


def remap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = acc.account_changes(spark, data_dir).filter(acc.is_decoded())
    missing = F.col("record.name").isNull() | F.col("record.val2").isNull()
    return d.withColumn("_bad", F.when(missing, F.lit(rec.REASON_NULL_FIELD)))


def remap_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account records remapped to (id, name, counter); the id here is the change's partition."""
    record = rec.remap(F.col("record.name"), F.col("record.val2"), F.col("partition"))
    return split_bad(remap_rows(spark, data_dir), "_bad", ["partition", "offset", record.alias("record")], "remap-record")


def remap_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine(remap_rows(spark, data_dir), "_bad")


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded account fields laid out as 'name= X', a line feed, then ' counter= N'."""
    d = acc.account_changes(spark, data_dir).filter(acc.is_decoded())
    return d.select("partition", "offset", rec.name_counter_text(F.col("record.name"), F.col("record.val2")).alias("text"))


def map_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = acc.keyed(acc.account_changes(spark, data_dir))
    bad = F.when(acc.is_bad(), F.col("decode_error")).when(
        F.col("value").isNotNull() & F.col("record.name").isNull(), F.lit(rec.REASON_NULL_FIELD)
    )
    return d.withColumn("_bad", bad)


def map_values(spark: SparkSession, data_dir: str, fn=None) -> DataFrame:
    """A one-to-one function over changelog values, keys kept; tombstones bypass it.

    ``fn`` maps the decoded record column to the new value; by default the
    name in upper case (full Unicode case mapping, so 'ß' becomes 'SS').
    """
    f = fn or (lambda record: F.upper(record["name"]))
    value = F.when(F.col("value").isNotNull(), f(F.col("record")))
    columns = ["partition", "offset", F.col("account").alias("key"), value.alias("value")]
    return split_bad(map_value_rows(spark, data_dir), "_bad", columns, "map-values")


def map_values_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine(map_value_rows(spark, data_dir), "_bad")


# Reference SQL (DuckDB, tables as views under their names) stating what the queries here return.

TOPIC_SCAN_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp FROM account_changes
"""

CHANGELOG_SCAN_SQL = """
SELECT partition, "offset", timestamp, CAST(CASE WHEN CAST(('0x' || hex(key)) AS UBIGINT)::HUGEINT >= 9223372036854775808 THEN CAST(('0x' || hex(key)) AS UBIGINT)::HUGEINT - 18446744073709551616 ELSE CAST(('0x' || hex(key)) AS UBIGINT)::HUGEINT END AS BIGINT) AS key, value, value IS NULL AS is_delete
FROM (SELECT DISTINCT * FROM account_changes) WHERE octet_length(key) = 8
"""
