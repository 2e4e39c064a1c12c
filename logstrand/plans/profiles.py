"""One profile per live account, joined from several topics and kept up to date.

Every record adds a little to its account's state: its place in the order of records for what the
last record decides, a count or a time for what adds up. States of any two sets of records merge
by greatest values and sums, so an update reads the new records only, adds them to the stored
states, and gives the same profiles as a run over everything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.functions import ranked as rl
from logstrand.functions.binary import is_long_key, long_key, utf8_text
from logstrand.plans import accounts as acc
from logstrand.plans.notes import text_account
from logstrand.session import new_run_dir
from logstrand.sources import registry as reg
from logstrand.sources.topics import (
    ACCOUNT_CHANGES,
    LONG_KEY_RECORDS,
    NOTES_TOPIC,
    RANKED_LISTS,
    RECORD_ID,
    TEXT_RECORDS,
    read_topic,
)
from logstrand.streaming.runner import committed_batches
from logstrand.streaming.sinks import batch_path, write_batch_parquet

TOPICS = [ACCOUNT_CHANGES, LONG_KEY_RECORDS, RANKED_LISTS, TEXT_RECORDS]


def merged(states: DataFrame) -> DataFrame:
    """One state per account from any number of partial ones."""
    last = [F.max(c).alias(c) for c in ("change", "label", "amounts", "last_note")]
    return states.groupBy("account").agg(*last, F.sum("notes").alias("notes"))


def record_states(topics: dict[str, DataFrame], registry: dict[int, reg.RegisteredSchema]) -> DataFrame:
    """What each record of the four topics adds to its account's state; landing copies add nothing twice."""
    place = ["offset", "partition"]
    changes = acc.decode_accounts(topics[ACCOUNT_CHANGES].where(is_long_key("key")), registry).where(~acc.is_bad())
    live = F.col("value").isNotNull().alias("live")
    changes = changes.select("account", F.struct(*place, live, "record.name", "record.val2", "record.segment").alias("change"))

    names = topics[LONG_KEY_RECORDS].where(is_long_key("key"))
    names = names.select(long_key("key").alias("account"), F.struct(*place, utf8_text("value").alias("text")).alias("label"))

    items, error = rl.decode_long_list("value")
    items = F.when(F.octet_length("value") > 0, F.sort_array(items, asc=False)).alias("items")
    lists = topics[RANKED_LISTS].where(is_long_key("key")).where(error.isNull())
    lists = lists.select(long_key("key").alias("account"), F.struct(*place, items).alias("amounts"))

    written = topics[TEXT_RECORDS].where((F.col("topic") == NOTES_TOPIC) & F.col("value").isNotNull())
    written = written.select(*RECORD_ID, text_account("key").alias("account"), F.col("timestamp").alias("last_note")).distinct()
    written = written.where("account is not null").select("account", "last_note", F.lit(1).cast("bigint").alias("notes"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [changes, names, lists, written])


def profiles(states: DataFrame) -> DataFrame:
    """The profiles of the accounts whose last change is no deletion."""
    return states.where("change.live").select(
        "account", "change.name", "change.val2", "change.segment", F.col("label.text").alias("label"),
        F.col("amounts.items").alias("amounts"), F.coalesce("notes", F.lit(0)).cast("bigint").alias("notes"), "last_note",
    )


def update_profiles(
    spark: SparkSession, topics: dict[str, DataFrame], registry: dict[int, reg.RegisteredSchema], table: str
) -> DataFrame:
    """Bring the profile table in the folder ``table`` up to date with ``topics`` and return its rows.

    Each update writes a new version: the position reached in every topic partition, the states,
    and last the profiles, whose completion makes the version count. An update that broke off is
    therefore done again from the version before it. Without new records nothing is written.
    Offsets must arrive in order within a partition, and one update runs at a time. Changes that
    do not decode yet are passed over for good; build a new table after registering their schema.
    """
    version = max(committed_batches(spark, f"{table}/profiles"), default=-1)
    part = ["topic", "partition"]
    ends = reduce(DataFrame.union, [t.select(*RECORD_ID) for t in topics.values()])
    ends = ends.groupBy(*part).agg((F.max("offset") + 1).alias("end"))
    if version >= 0:
        before = spark.read.parquet(batch_path(f"{table}/positions", version)).select(*part, F.col("end").alias("start"))
        ends = ends.join(before, part, "full").select(*part, F.greatest("start", "end").alias("end"), "start")
        if ends.where("start is null or end > start").isEmpty():
            return spark.read.parquet(batch_path(f"{table}/profiles", version))
        topics = {
            name: t.join(before, part, "left").where("start is null or offset >= start").select(t.columns)
            for name, t in topics.items()
        }
    write_batch_parquet(ends.select(*part, "end"), f"{table}/positions", version + 1)
    states = record_states(topics, registry)
    if version >= 0:
        states = states.unionByName(spark.read.parquet(batch_path(f"{table}/states", version)))
    write_batch_parquet(merged(states), f"{table}/states", version + 1)
    write_batch_parquet(profiles(spark.read.parquet(batch_path(f"{table}/states", version + 1))), f"{table}/profiles", version + 1)
    return spark.read.parquet(batch_path(f"{table}/profiles", version + 1))


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile of every live account: its last change, name record, top amounts and notes."""
    topics = {name: read_topic(spark, data_dir, name) for name in TOPICS}
    return update_profiles(spark, topics, reg.load(spark, data_dir), new_run_dir(spark, "account-profiles"))
