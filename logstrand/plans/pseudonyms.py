"""Copies of the account topics for use outside production, with account ids and names replaced.

A pseudonym depends on a secret and the original only, so the copies still join across topics,
and nobody without the secret can tell or test which account a pseudonym stands for.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.functions.avro import AvroType, RecordSchema, encode_value, is_flat
from logstrand.functions.binary import col_of, latin1, long_key, long_to_bytes, utf8_text
from logstrand.functions.framing import replace_field, schemas_in_use
from logstrand.plans.accounts import materialize
from logstrand.session import new_run_dir
from logstrand.sources import registry as reg
from logstrand.sources.topics import (
    ACCOUNT_CHANGES,
    ENVELOPE_COLUMNS,
    JDBC_ROWS_TOPIC,
    LONG_KEY_RECORDS,
    SCHEMA_REGISTRY,
    TEXT_RECORDS,
    read_records,
    read_table,
    read_topic,
    table_path,
)
from logstrand.streaming.sinks import write_topic

SECRET = "change-me"
#: Text keys that name an account: what stands before its number, the number, spaces.
TEXT_KEY = "\\A( *(?:[Aa][Cc][Cc][Tt]-|[Kk][Uu][Nn][Dd][Ee]-[øØ]))(-?[0-9]+)( *)\\z"
ROW = "(?s)\\Aid=(-?[0-9]+);name=(.*);val2=(-?[0-9]+)\\z"


def _digest(raw: Column, secret: str) -> Column:
    return F.sha2(F.concat(F.lit(secret.encode()), raw), 256)


def account_pseudonym(account: Column | str, secret: str) -> Column:
    """The number, 0 or greater, that stands for an account; null for null."""
    first = F.conv(F.substring(_digest(long_to_bytes(account), secret), 1, 16), 16, -10).cast("bigint")
    return first.bitwiseAND(F.lit((1 << 63) - 1))


def name_pseudonym(name: Column | str, secret: str) -> Column:
    """The 16 characters, as bytes, that stand for a name's bytes; null for null."""
    return F.substring(_digest(col_of(name), secret), 1, 16).cast("binary")


def _with_raw_text(t: AvroType) -> AvroType:
    """The type with strings as bytes, which are encoded alike but keep invalid UTF-8 as it is."""
    if t.kind == "union":
        return replace(t, branches=tuple(map(_with_raw_text, t.branches)))
    return replace(t, kind="bytes") if t.kind == "string" else t


def _named_schemas(schemas: dict[int, RecordSchema]) -> dict[int, RecordSchema]:
    """The schemas of flat records with a text name, read as raw bytes."""
    is_text = lambda f: f is not None and {t.kind for t in f.type.branches or (f.type,)} <= {"null", "string", "bytes"}
    raw = lambda s: replace(s, fields=tuple(replace(f, type=_with_raw_text(f.type)) for f in s.fields))
    return {i: raw(s) for i, s in schemas.items() if is_text(s.field("name")) and is_flat(s)}


def renamed_accounts(records: DataFrame, schemas: dict[int, RecordSchema], secret: str) -> DataFrame:
    """``records`` with ``new_value``: the framed account with its name replaced, null if it does not decode."""
    schemas = schemas_in_use(records, "value", _named_schemas(schemas))
    # The encoding begins with the length: a pseudonym has 16 bytes.
    encoded = lambda name: F.concat(encode_value(AvroType("int"), F.lit(16)), name_pseudonym(name, secret))
    return replace_field(records, "value", schemas, "name", encoded, "new_value")


def renamed_rows(records: DataFrame, secret: str) -> DataFrame:
    """``records`` with ``new_value``: the text row with its id and name replaced, null for other texts."""
    part = lambda i: F.regexp_extract(latin1("value"), ROW, i)
    account = part(1).try_cast("bigint")
    name = name_pseudonym(F.encode(part(2), "ISO-8859-1"), secret).cast("string")
    new = F.concat(F.lit("id="), account_pseudonym(account, secret).cast("string"), F.lit(";name="), name, F.lit(";val2="), part(3))
    return records.withColumn("new_value", F.when(part(3).try_cast("bigint").isNotNull(), new.cast("binary")))


def pseudonymous_text_key(key: Column | str, secret: str) -> Column:
    """A text key with its account's number replaced; null for keys that name no account."""
    part = lambda i: F.regexp_extract(utf8_text(key), TEXT_KEY, i)
    return F.concat(part(1), account_pseudonym(part(2).try_cast("bigint"), secret).cast("string"), part(3)).cast("binary")


def write_copy(records: DataFrame, new_key: Column, topic_dir: str, quarantine_dir: str) -> None:
    """Write records under their new keys and ``new_value``; those of another form go to the quarantine as they are.

    A null key or value stays null. Anything else without a replacement is of another form.
    """
    rows = records.withColumn("new_key", new_key)
    lost = lambda c: F.col(c).isNotNull() & F.col(f"new_{c}").isNull()
    reason = F.when(lost("key"), F.lit("key_format")).when(lost("value"), F.lit("value_format"))
    rows = materialize(rows.withColumn("reason", reason), "pseudonymous")
    good = rows.where("reason is null").drop("key", "value").withColumnsRenamed({"new_key": "key", "new_value": "value"})
    write_topic(good.select(*ENVELOPE_COLUMNS), topic_dir)
    rows.where("reason is not null").select(*ENVELOPE_COLUMNS, "reason").write.parquet(quarantine_dir)


def pseudonymize_topics(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str, secret: str = SECRET) -> None:
    """Copy the account changes, names and database rows, and the schema registry, to ``out_dir``.

    The copies have the names and columns of the originals, so every job reads them as it reads
    ``data_dir``. Records of another form hold original ids and names; they go to
    ``quarantine_dir``, which must not leave production.
    """
    changes = read_records(spark, data_dir, ACCOUNT_CHANGES, columns=["key", "value", "timestamp"])
    names = read_records(spark, data_dir, LONG_KEY_RECORDS, columns=["key", "value", "timestamp"])
    texts = read_records(spark, data_dir, TEXT_RECORDS, topic=JDBC_ROWS_TOPIC, columns=["key", "value", "timestamp"])
    long = long_to_bytes(account_pseudonym(long_key("key"), secret))
    copies = {
        ACCOUNT_CHANGES: (renamed_accounts(changes, reg.writer_schemas(reg.load(spark, data_dir)), secret), long),
        LONG_KEY_RECORDS: (names.withColumn("new_value", name_pseudonym("value", secret)), long),
        TEXT_RECORDS: (renamed_rows(texts, secret), pseudonymous_text_key("key", secret)),
    }
    for table, (records, key) in copies.items():
        write_copy(records, key, table_path(out_dir, table), table_path(quarantine_dir, table))
    read_table(spark, data_dir, SCHEMA_REGISTRY).write.parquet(table_path(out_dir, SCHEMA_REGISTRY))


def pseudonymize_account_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudonymous copies of the account changes, names and database rows, read back as topics."""
    run = new_run_dir(spark, "pseudonymous-topics")
    pseudonymize_topics(spark, data_dir, f"{run}/topics", f"{run}/quarantine")
    topics = [read_topic(spark, f"{run}/topics", t) for t in (ACCOUNT_CHANGES, LONG_KEY_RECORDS, TEXT_RECORDS)]
    return reduce(DataFrame.unionByName, topics).select("topic", "partition", "offset", "key", "value")
