"""Changelog operators: a topic where each record upserts its key and a null
value (a tombstone) deletes it.

Offsets order records only within a topic partition. Where a key's changes
must be ordered across partitions, the order is (offset, partition).
All per-key reductions are aggregations with map-side partial aggregation,
so a key holding a large share of the topic is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrand.operators.ordering import with_previous


def latest_per_key(
    df: DataFrame,
    key_cols: list[str],
    carry: list[str],
    order: list[str] = ("offset", "partition"),
) -> DataFrame:
    """One row per key: the ``carry`` columns of the row with the greatest ``order``."""
    pick = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*key_cols).agg(pick.alias("_latest")).select(*key_cols, *[F.col(f"_latest.{c}").alias(c) for c in carry])


def live_latest(
    df: DataFrame,
    key_cols: list[str],
    carry: list[str],
    value_col: str = "value",
    order: list[str] = ("offset", "partition"),
) -> DataFrame:
    """The table behind a changelog: the latest row per key, keys whose latest is a tombstone removed.

    Tombstones are dropped after the latest row is chosen, so a deleted key
    stays deleted.
    """
    cols = list(dict.fromkeys([*carry, value_col]))
    latest = latest_per_key(df, key_cols, cols, list(order))
    return latest.filter(F.col(value_col).isNotNull()).select(*key_cols, *carry)


def compact(df: DataFrame) -> DataFrame:
    """Log compaction: per (partition, key bytes) the record with the largest offset, tombstones kept."""
    keyed = df.filter(F.col("key").isNotNull())
    return latest_per_key(keyed, ["partition", "key"], ["value", "offset", "timestamp"], ["offset"])


def drop_repeated_values(df: DataFrame) -> DataFrame:
    """Drop records whose value bytes equal the previous value of their key in the same partition.

    Null-key records are all kept; two nulls are equal; a first record is kept.
    """
    keyed = df.filter(F.col("key").isNotNull())
    with_prev = with_previous(keyed, ["partition", "key"], ["offset"], {"value": F.col("value")}, out_col="_prev")
    kept = with_prev.filter(F.col("_prev").isNull() | ~F.col("_prev.value").eqNullSafe(F.col("value"))).drop("_prev")
    return kept.unionByName(df.filter(F.col("key").isNull()))


def version_intervals(
    changes: DataFrame,
    key_col: str,
    opens: Column,
    fields: list[str],
) -> DataFrame:
    """Versions of each key as a slowly changing dimension.

    ``changes`` holds a key's changes (bad ones already removed). A change
    where ``opens`` holds starts a version with ``fields``; the version ends
    at the key's next change of any kind, whose offset and timestamp become
    ``to_offset`` and ``valid_to``.
    """
    nxt = with_previous(
        changes,
        [key_col],
        ["offset", "partition"],
        {"offset": F.col("offset"), "timestamp": F.col("timestamp")},
        out_col="_next",
        following=True,
    )
    return nxt.filter(opens).select(
        F.col(key_col).alias("key"),
        F.col("offset").alias("from_offset"),
        F.col("_next.offset").alias("to_offset"),
        F.col("timestamp").alias("valid_from"),
        F.col("_next.timestamp").alias("valid_to"),
        *fields,
        F.col("_next").isNull().alias("is_current"),
    )


def count_changes_of_field(changes: DataFrame, key_col: str, field: Column) -> DataFrame:
    """Per key, how many changes carry a ``field`` that differs from the key's previous change."""
    with_prev = with_previous(
        changes.withColumn("_fv", field), [key_col], ["offset", "partition"], {"v": F.col("_fv")}, out_col="_prev"
    )
    changed = F.col("_prev").isNotNull() & ~F.col("_prev.v").eqNullSafe(F.col("_fv"))
    return with_prev.groupBy(key_col).agg(F.count(F.when(changed, 1)).cast("bigint").alias("changed"))
