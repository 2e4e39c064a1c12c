"""Windowed keys: the key bytes followed by the window start.

The start is an 8-byte big-endian count of epoch milliseconds. The window
end is not stored; a reader that knows the window size adds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrand.functions.binary import col_of, epoch_ms, long_from_bytes, long_to_bytes, utf8_text

START_BYTES = 8

REASON_NULL_KEY = "null_key"
REASON_SHORT_KEY = "key_size"
REASON_START = "window_start"
REASON_VALUE_SIZE = "value_size"

#: Epoch milliseconds of the years 1 to 9999; other bytes are no window start.
START_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def windowed_key(key_bytes: Column | str, window_start: Column | str) -> Column:
    """Encode key bytes and a window start (timestamp) as one windowed key."""
    return F.concat(col_of(key_bytes), long_to_bytes(epoch_ms(window_start)))


def window_key_bytes(key: Column | str) -> Column:
    k = col_of(key)
    return F.substr(k, F.lit(1), F.octet_length(k) - START_BYTES)


def window_key_text(key: Column | str) -> Column:
    return utf8_text(window_key_bytes(key))


def window_start(key: Column | str) -> Column:
    """The window start of a windowed key; null if its milliseconds lie outside the years 1 to 9999."""
    ms = window_start_ms(key)
    return F.timestamp_millis(F.when(ms.between(*START_RANGE), ms))


def window_start_ms(key: Column | str) -> Column:
    k = col_of(key)
    return long_from_bytes(k, F.octet_length(k) - START_BYTES + 1)


def window_key_error(key: Column | str) -> Column:
    k = col_of(key)
    return F.when(k.isNull(), F.lit(REASON_NULL_KEY)).when(
        F.octet_length(k) < START_BYTES, F.lit(REASON_SHORT_KEY)
    ).when(~window_start_ms(k).between(*START_RANGE), F.lit(REASON_START))


def count_value_error(value: Column | str) -> Column:
    """A count value must be null (a deleted window) or 8 bytes."""
    v = col_of(value)
    return F.when(v.isNotNull() & (F.octet_length(v) != 8), F.lit(REASON_VALUE_SIZE))
