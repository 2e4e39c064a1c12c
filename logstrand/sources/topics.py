"""Topic dumps: tables with the record envelope of a log broker.

Envelope: ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp``; the same columns Spark's Kafka source
gives, so every operator works on a Kafka stream as well as on a dump.

A record is identified by (topic, partition, offset). Dumps are landed at
least once, so a row can occur twice; such copies are one record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
RECORD_ID = ["topic", "partition", "offset"]

# Topic tables of the account platform, largest first.
ACCOUNT_CHANGES = "account_changes"
LONG_KEY_RECORDS = "long_key_records"
TEXT_RECORDS = "text_records"
TRIPLE_RECORDS = "triple_records"
WINDOWED_COUNTS = "windowed_counts"
RANKED_LISTS = "ranked_lists"
TOPIC_TABLES = [ACCOUNT_CHANGES, LONG_KEY_RECORDS, TEXT_RECORDS, TRIPLE_RECORDS, WINDOWED_COUNTS, RANKED_LISTS]

SCHEMA_REGISTRY = "schema_registry"
CONSUMER_COMMITS = "consumer_commits"

# Topic names carried by the tables.
NOTES_TOPIC = "web.notes.in"
JDBC_ROWS_TOPIC = "jdbc.accounts.rows"
ACCOUNTS_TOPIC = "crm.accounts.cdc"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A topic dump as an envelope DataFrame (landing copies still present)."""
    return spark.read.schema(ENVELOPE).parquet(table_path(data_dir, name))


def read_topic_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A topic dump as a streaming source over its Parquet folder or file."""
    reader = spark.readStream.schema(ENVELOPE)
    path = table_path(data_dir, name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record identity.

    Landing copies are identical in every column, so a distinct over all
    columns keeps one; it plans as a hash aggregate on the row, where a
    deduplication on the identity alone would sort (binary columns cannot
    live in hash-aggregate buffers).
    """
    return df.distinct()


def read_records(
    spark: SparkSession,
    data_dir: str,
    name: str,
    topic: str | None = None,
    columns: dict[str, F.Column] | list[str] | None = None,
) -> DataFrame:
    """Distinct records of a topic table, optionally of one topic only.

    The topic filter is applied before deduplication so it reaches the scan.
    ``columns`` keeps only those columns (or named expressions) besides the
    record identity: copies are identical in every column, so deduplicating
    the projection is exact, the scan reads only what is named, and large
    values never enter the deduplication shuffle.
    """
    df = read_topic(spark, data_dir, name)
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return distinct_records(project_records(df, columns))


def project_records(df: DataFrame, columns: dict[str, F.Column] | list[str] | None) -> DataFrame:
    if columns is None:
        return df
    if isinstance(columns, dict):
        extra = [e.alias(n) for n, e in columns.items()]
    else:
        extra = [F.col(c) for c in columns if c not in RECORD_ID]
    return df.select(*RECORD_ID, *extra)


def read_all_topics(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """The union of several topic tables (landing copies still present)."""
    out = None
    for n in names or TOPIC_TABLES:
        t = read_topic(spark, data_dir, n)
        out = t if out is None else out.unionByName(t)
    return out
