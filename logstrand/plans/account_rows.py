"""Jobs over the accounts loaded as text rows of a database: publish them, compare them, erase them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.functions.avro import RecordSchema
from logstrand.functions.binary import long_key, long_to_bytes, utf8_text
from logstrand.functions.framing import encode_framed
from logstrand.operators import changelog as cl
from logstrand.operators import records as rec
from logstrand.plans import accounts as acc
from logstrand.plans.dead_letters import split_bad
from logstrand.plans.notes import text_account
from logstrand.session import new_run_dir
from logstrand.sources import registry as reg
from logstrand.sources.topics import (
    ACCOUNT_CHANGES,
    ENVELOPE_COLUMNS,
    JDBC_ROWS_TOPIC,
    LONG_KEY_RECORDS,
    RECORD_ID,
    TEXT_RECORDS,
    read_records,
    read_topic,
    read_topic_stream,
)
from logstrand.streaming.runner import read_batches, run_batches
from logstrand.streaming.sinks import write_batch_parquet, write_topic

ACCOUNT_ID = 1
REASON_ROW = "row_format"
#: Ranges of account keys whose digests are compared.
RANGES = 4096


def parsed_rows(records: DataFrame) -> DataFrame:
    """Row values of the form ``id=I;name=N;val2=V`` as account, name and val2; ``_bad`` marks all others.

    The name is any text up to the last ``;val2=``. Both numbers must fit a long.
    """
    part = lambda i: F.regexp_extract(utf8_text("value"), "(?s)\\Aid=(-?[0-9]+);name=(.*);val2=(-?[0-9]+)\\z", i)
    parts = records.withColumns({"account": part(1).try_cast("bigint"), "name": part(2), "val2": part(3).try_cast("bigint")})
    return parts.withColumn("_bad", F.when(F.col("account").isNull() | F.col("val2").isNull(), F.lit(REASON_ROW)))


def publish_rows(records: DataFrame, batch_id: int, target: RecordSchema, run_dir: str) -> None:
    """Publish one batch of row records as framed accounts with long keys; others go to a quarantine."""
    rows = acc.materialize(parsed_rows(records.distinct()), "account-rows")
    value = encode_framed(ACCOUNT_ID, target, {"name": F.col("name"), "val2": F.col("val2")})
    good = rows.filter(F.col("_bad").isNull())
    good = good.select("topic", "partition", "offset", "timestamp", long_to_bytes("account").alias("key"), value.alias("value"))
    write_batch_parquet(good, f"{run_dir}/topic", batch_id)
    write_batch_parquet(rec.quarantine(rows, "_bad"), f"{run_dir}/quarantine", batch_id)


def run_rows_stream(source: DataFrame, target: RecordSchema, run_dir: str, available_now: bool = True):
    """Publish a stream of row records; a later run goes on where the last one stopped."""
    return run_batches(
        source.dropDuplicates(RECORD_ID), lambda b, i: publish_rows(b, i, target, run_dir), f"{run_dir}/checkpoint", available_now
    )


def jdbc_rows_to_account_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The database rows, read as a stream, as an account topic that the changelog jobs can read."""
    run = new_run_dir(spark, "account-rows-topic")
    rows = read_topic_stream(spark, data_dir, TEXT_RECORDS).filter(F.col("topic") == JDBC_ROWS_TOPIC)
    run_rows_stream(rows, reg.schema_for(reg.load(spark, data_dir), ACCOUNT_ID), run)
    return read_batches(spark, f"{run}/topic").select("partition", "offset", "key", "value")


# ---------------------------------------------------------------- comparing two sources


def differing_ranges(left: DataFrame, right: DataFrame, key: str, ranges: int = RANGES) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables that lie in key ranges whose contents differ.

    Both tables have the same columns and one row per key. Each range is summed up by its number
    of rows and a sum of row hashes, so of two tables that mostly agree little is joined.
    """
    place = F.pmod(F.xxhash64(key), F.lit(ranges)).alias("_range")
    digest = F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*left.columns).cast("decimal(38,0)")).alias("hash"))
    a, b = (t.groupBy(place).agg(digest.alias(name)) for t, name in ((left, "a"), (right, "b")))
    changed = a.join(b, "_range", "full").filter(~F.col("a").eqNullSafe(F.col("b"))).select("_range")
    return tuple(t.withColumn("_range", place).join(changed, "_range", "left_semi").drop("_range") for t in (left, right))


def reconcile_account_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account on which the database rows and the changelog disagree, with both sides."""
    records = parsed_rows(read_records(spark, data_dir, TEXT_RECORDS, topic=JDBC_ROWS_TOPIC))
    rows = split_bad(records, "_bad", ["account", "name", "val2", "partition", "offset"], "reconciled-rows")
    changes = acc.keyed(acc.account_changes(spark, data_dir)).filter(~acc.is_bad())
    changes = changes.select("account", "record.name", "record.val2", "partition", "offset", "value")
    sides = (cl.latest_per_key(rows, ["account"], ["name", "val2"]), cl.live_latest(changes, ["account"], ["name", "val2"]))
    rows, log = differing_ranges(*(acc.materialize(side, "reconciled-side") for side in sides), "account")
    both = rows.toDF("account", "row_name", "row_val2").withColumn("r", F.lit(True)).join(
        log.toDF("account", "log_name", "log_val2").withColumn("l", F.lit(True)), "account", "full"
    )
    same = (F.col("row_name") == F.col("log_name")) & (F.col("row_val2") == F.col("log_val2"))
    status = (
        F.when(F.col("l").isNull(), "only_rows").when(F.col("r").isNull(), "only_changelog").when(~F.coalesce(same, F.lit(False)), "different")
    )
    return both.withColumn("status", status).filter("status is not null").select(
        "account", "status", "row_name", "row_val2", "log_name", "log_val2"
    )


# ---------------------------------------------------------------- erasure


def named_accounts(records: DataFrame) -> DataFrame:
    """Records of the names, notes and row topics with the accounts that their key and their value name."""
    by_key = F.when(F.col("key_is_long"), long_key("key")).otherwise(text_account("key"))
    in_value: Column = F.regexp_extract(utf8_text("value"), "\\Aid=(-?[0-9]+);", 1).try_cast("bigint")
    return records.withColumns({"by_key": by_key, "by_value": F.when(F.col("topic") == JDBC_ROWS_TOPIC, in_value)})


def erase_accounts(records: DataFrame, deleted: DataFrame) -> DataFrame:
    """``records`` with ``erased``, the deleted account that each names, if any; the key's goes first."""
    gone = lambda by, name: deleted.select(F.col("account").alias(by), F.col("account").alias(name))
    found = named_accounts(records).join(gone("by_key", "k"), "by_key", "left").join(gone("by_value", "v"), "by_value", "left")
    return found.withColumn("erased", F.coalesce("k", "v")).drop("by_key", "by_value", "k", "v")


def erase_deleted(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the names, notes and row topics to ``out_dir`` without the records of deleted accounts.

    Returns the records removed and the account that each named. The tables in ``out_dir`` have
    the names that they have in ``data_dir``; a record is written once, else unchanged.
    """
    changes = acc.keyed(read_topic(spark, data_dir, ACCOUNT_CHANGES))
    changes = changes.select(long_key("key").alias("account"), "offset", "partition", F.col("value").isNull().alias("gone"))
    deleted = acc.materialize(cl.latest_per_key(changes, ["account"], ["gone"]).filter("gone").select("account"), "deleted-accounts")
    names = read_records(spark, data_dir, LONG_KEY_RECORDS).withColumn("key_is_long", F.lit(True))
    texts = read_records(spark, data_dir, TEXT_RECORDS).withColumn("key_is_long", F.lit(False))
    judged = acc.materialize(erase_accounts(names.unionByName(texts), deleted), "judged-records")
    for table, is_long in ((LONG_KEY_RECORDS, True), (TEXT_RECORDS, False)):
        kept = judged.filter((F.col("key_is_long") == is_long) & F.col("erased").isNull())
        write_topic(kept.select(*ENVELOPE_COLUMNS), f"{out_dir}/{table}.parquet")
    return judged.filter("erased is not null").select("topic", "partition", "offset", F.col("erased").alias("account"))


def erase_deleted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted accounts from the names, notes and row topics; returns the records removed."""
    return erase_deleted(spark, data_dir, new_run_dir(spark, "erased-accounts"))
