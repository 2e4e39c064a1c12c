"""Record-level operators: typed keys and values, quarantine, record building.

Every ingest splits its input into rows it can type and a quarantine of
rows it cannot, each with the raw bytes and a reason, so bad input is kept
for inspection rather than dropped or allowed to stop the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrand.functions.binary import long_key, low32

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "reason", "raw_key", "raw_value"]

REASON_NULL_KEY = "null_key"
REASON_KEY_SIZE = "key_size"
REASON_NULL_VALUE = "null_value"
REASON_NULL_FIELD = "null_field"


def long_key_reason(key: Column | str = "key", allow_null: bool = True) -> Column:
    """Why a key cannot be a long key (null when it can)."""
    k = F.col(key) if isinstance(key, str) else key
    r = F.when(F.octet_length(k) != 8, F.lit(REASON_KEY_SIZE))
    if not allow_null:
        r = F.when(k.isNull(), F.lit(REASON_NULL_KEY)).otherwise(r)
    return r


def quarantine(df: DataFrame, reason: Column | str) -> DataFrame:
    """Rows whose ``reason`` is set, as raw bytes with the reason."""
    r = F.col(reason) if isinstance(reason, str) else reason
    return df.filter(r.isNotNull()).select(
        "topic", "partition", "offset", r.alias("reason"), F.col("key").alias("raw_key"), F.col("value").alias("raw_value")
    )


def with_long_key(df: DataFrame, allow_null: bool = True, out: str = "long_key") -> DataFrame:
    """Add the long key and ``_bad`` (why the key cannot be read, else null)."""
    return df.withColumns({out: long_key("key"), "_bad": long_key_reason("key", allow_null)})


def suffixed(value_text: Column, suffix: str) -> Column:
    """Text followed by ``suffix``; a null value prints as 'null' (string concatenation, not a sum)."""
    return F.concat(F.coalesce(value_text, F.lit("null")), F.lit(suffix))


def key_value_line(key_text: Column, value_text: Column, sep: str = " , ") -> Column:
    """'key , value' with nulls printed as 'null'."""
    return F.concat(F.coalesce(key_text, F.lit("null")), F.lit(sep), F.coalesce(value_text, F.lit("null")))


def labelled(pairs: list[tuple[str, Column]]) -> Column:
    """Labelled text such as 'name= X\\n counter= N'; nulls print as 'null'."""
    parts = []
    for label, c in pairs:
        parts += [F.lit(label), F.coalesce(c.cast("string"), F.lit("null"))]
    return F.concat(*parts)


def name_counter_text(name: Column, counter: Column) -> Column:
    """The echo of a numbered record: 'name= X', a line feed, then ' counter= N'."""
    return labelled([("name= ", name), ("\n counter= ", counter)])


def wrap_as_record(value_text: Column, field: str = "name") -> Column:
    """A scalar value as the single field of a new record."""
    return F.struct(value_text.alias(field))


def remap(name: Column, val2: Column, record_id: Column) -> Column:
    """Target record (id, name, counter): val2 renamed to counter and narrowed to its low 32 bits."""
    return F.struct(record_id.cast("int").alias("id"), name.alias("name"), low32(val2).alias("counter"))
