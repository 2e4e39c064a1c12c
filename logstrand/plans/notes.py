"""Jobs over customer notes: the account behind a note, and each account's newest notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.functions import ranked as rl
from logstrand.functions.avro import encode_record, parse_schema
from logstrand.functions.binary import col_of, long_key, long_to_bytes, utf8_text
from logstrand.operators.asof import state_at
from logstrand.operators.ranking import collect_ranked, top_k
from logstrand.plans import accounts as acc
from logstrand.session import new_run_dir
from logstrand.sources.topics import NOTES_TOPIC, TEXT_RECORDS, read_records
from logstrand.streaming import sinks

NEWEST = 5

NOTE = parse_schema(
    '{"type": "record", "name": "note", "fields": [{"name": "written_ms", "type": "long"},'
    ' {"name": "offset", "type": "long"}, {"name": "partition", "type": "int"}, {"name": "text", "type": "string"}]}'
)


def text_account(key: Column | str) -> Column:
    """The account that a text key such as ``acct-12`` or `` KUNDE-Ø12`` names; null for other keys."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZØ", "abcdefghijklmnopqrstuvwxyzø"
    plain = F.translate(F.trim(utf8_text(col_of(key))), upper, lower)
    return F.regexp_extract(plain, "\\A(?:acct-|kunde-ø)(-?[0-9]+)\\z", 1).try_cast("bigint")


def notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer notes, each with the account that its key names."""
    return read_records(spark, data_dir, TEXT_RECORDS, topic=NOTES_TOPIC).withColumn("account", text_account("key"))


def enrich_notes_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note with its account's name and val2 as they stood when the note was written."""
    found = acc.materialize(notes(spark, data_dir), "notes")
    changes = acc.keyed(acc.account_changes(spark, data_dir)).where(~acc.is_bad()).select(
        "account", "timestamp", "offset", "partition", F.col("value").isNotNull().alias("live"), "record.name", "record.val2"
    )
    changes = acc.materialize(changes, "account-states")
    # Texts stay out of the time line and are joined to its result.
    keys = found.select("account", "timestamp", F.col("partition").alias("note_partition"), F.col("offset").alias("note_offset"))
    states = state_at(keys.where("account is not null"), changes, "account", ["offset", "partition"], ["live", "name", "val2"])
    states = states.where("state.live").select(
        F.col("note_partition").alias("partition"), F.col("note_offset").alias("offset"),
        F.col("state.offset").alias("change_offset"), "state.name", "state.val2",
    )
    return found.join(states, ["partition", "offset"], "left").select(
        "partition", "offset", "timestamp", "account", utf8_text("value").alias("text"), "change_offset", "name", "val2"
    )


def newest_notes(spark: SparkSession, data_dir: str, k: int = NEWEST) -> DataFrame:
    """One ranked-list record per account: its ``k`` newest notes as Avro records, newest first."""
    own = notes(spark, data_dir).where("account is not null and value is not null").select(
        "account", F.unix_millis("timestamp").alias("written_ms"), "timestamp", "offset", "partition", utf8_text("value").alias("text")
    )
    newest = [F.desc("timestamp"), F.desc("offset"), F.desc("partition")]
    best = top_k(own, ["account"], newest, k, salt=F.col("offset"))
    item = encode_record(NOTE, {f: F.col(f) for f in NOTE.field_names})
    lists = collect_ranked(best, ["account"], "rank", {"items": item})
    return lists.select(long_to_bytes("account").alias("key"), rl.encode_list("items").alias("value"))


def latest_notes_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each account's five newest notes as a ranked-list topic; the result is read back from it."""
    topic = f"{new_run_dir(spark, 'newest-notes')}/topic"
    sinks.write_batch_parquet(newest_notes(spark, data_dir), topic, 0)
    published = spark.read.parquet(sinks.batch_path(topic, 0))
    items = rl.read_record_lists(published, ["key"], NOTE)
    return published.join(items, "key").select(long_key("key").alias("account"), "items", "value")
