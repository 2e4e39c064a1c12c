"""The account changelog, decoded once for the jobs that read its fields.

The topic carries framed Avro account records under several schema
versions. Rows get their long key (when it is 8 bytes), the writer schema
id, the version fields aligned by name, and the first reason the value does
not decode (null for decoded values, 'null_value' for tombstones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.functions.binary import is_long_key, long_key
from logstrand.functions.framing import decode_framed, schemas_in_use
from logstrand.sources import registry as reg
from logstrand.session import new_run_dir
from logstrand.sources.topics import ACCOUNT_CHANGES, read_records
from logstrand.streaming.replay import DeadLetters
from logstrand.streaming.sinks import write_batch_parquet

# Fields of every account schema version, aligned by name.
ACCOUNT_FIELDS = [("name", "string"), ("val2", "bigint"), ("segment", "string"), ("opened_ms", "bigint")]

TOMBSTONE = "null_value"


def decode_accounts(changes: DataFrame, registry: dict[int, reg.RegisteredSchema]) -> DataFrame:
    """Add ``account`` (long key or null), ``schema_id``, ``record`` and ``decode_error``."""
    writers = schemas_in_use(changes, "value", reg.writer_schemas(registry))
    d = decode_framed(changes, "value", writers, ACCOUNT_FIELDS)
    return d.withColumn("account", long_key("key"))


def account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account changes, decoded."""
    return decode_accounts(read_records(spark, data_dir, ACCOUNT_CHANGES), reg.load(spark, data_dir))


def keyed(df: DataFrame) -> DataFrame:
    """Changes whose key is exactly 8 bytes."""
    return df.filter(is_long_key("key"))



def is_decoded() -> F.Column:
    return F.col("decode_error").isNull()


def is_bad() -> F.Column:
    """A non-null value that does not decode under a registered id."""
    return F.col("decode_error").isNotNull() & (F.col("decode_error") != TOMBSTONE)


def materialize(df: DataFrame, name: str = "decoded") -> DataFrame:
    """Write a decoded projection once as a table in the checkpoint folder and read on from it.

    Jobs that use decoded changes in several branches (numbering needs a
    count pass and a numbering pass) would otherwise decode in each. The
    written table cuts the lineage, survives executor loss, and is computed
    in one pass (an unpersisted ``checkpoint()`` would compute it twice).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decoded_changes(spark: SparkSession, data_dir: str, registry=None) -> DataFrame:
    """Account changes reduced to what the changelog jobs read, decoded once and materialized."""
    registry = registry if registry is not None else reg.load(spark, data_dir)
    d = decode_accounts(read_records(spark, data_dir, ACCOUNT_CHANGES), registry)
    return materialize(
        d.select("topic", "partition", "offset", "timestamp", "key", "value", "account", "schema_id", "record",
                 "decode_error")
    )


def decode_waiting_changes(changes: DataFrame, registry: dict[int, reg.RegisteredSchema]) -> DataFrame:
    """Changes with their schema id, record and ``decode_error``, which is null for tombstones too."""
    d = decode_accounts(changes, registry).drop("account")
    return d.withColumn("decode_error", F.when(is_bad(), F.col("decode_error")))


def publish_changes(changes: DataFrame, registry: dict[int, reg.RegisteredSchema], letters: DeadLetters, batch_id: int = 0) -> None:
    """Publish the changes that decode under ``registry`` to the topic of ``letters``; the others wait there."""
    decoded = materialize(decode_waiting_changes(changes, registry))
    write_batch_parquet(decoded.filter(is_decoded()).drop("decode_error"), letters.topic_dir, batch_id)
    letters.add(decoded.filter(~is_decoded()).withColumnRenamed("decode_error", "reason"))
