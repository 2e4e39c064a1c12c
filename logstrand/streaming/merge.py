"""A table of current rows kept by merging changelog batches into it.

Each batch is reduced to its latest change per key; keys whose latest
change is a tombstone are deleted, the others inserted or updated. A
version keeps deleted keys as markers (hidden from readers), so a change
older than a delete that arrives in a later batch cannot bring the key
back, and the table ends the same whatever the batch boundaries. The
result is written as a new table version named by the batch id, computed
from the version before that id, so replaying a batch rewrites the same
version and leaves the table unchanged. Readers take the newest committed
version.

Versions are full copies of the table. This keeps the merge a plain
anti-join plus union that Spark plans as one shuffle on the key; a table
format with in-place merge (Delta Lake, Iceberg) replaces it where one is
installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.operators.changelog import latest_per_key
from logstrand.streaming.runner import committed_batches

VERSION_PREFIX = "batch_id="


def current_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    versions = committed_batches(spark, table, VERSION_PREFIX)
    if before is not None:
        versions = [v for v in versions if v < before]
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table: str, deleted: str = "is_delete") -> DataFrame | None:
    """The rows of the newest committed version, deleted keys removed."""
    v = current_version(spark, table)
    if v is None:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/{VERSION_PREFIX}{v}").filter(~F.col(deleted)).drop(deleted)


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    table: str,
    key_cols: list[str],
    columns: list[str],
    order: list[str] = ("offset", "partition"),
    deleted: str = "is_delete",
) -> None:
    """Merge one batch of changes into ``table`` as version ``batch_id``.

    ``batch`` holds ``key_cols``, ``columns``, the ``order`` columns and a
    boolean ``deleted`` column. A change older than the stored row of its key
    (by ``order``) does not replace it.
    """
    latest = latest_per_key(batch, key_cols, list(dict.fromkeys([*columns, *order, deleted])), list(order))
    prev_v = current_version(spark, table, before=batch_id)
    if prev_v is None:
        merged = latest
    else:
        prev = spark.read.parquet(f"{table.rstrip('/')}/{VERSION_PREFIX}{prev_v}")
        both = prev.select(*latest.columns).unionByName(latest)
        merged = latest_per_key(both, key_cols, list(dict.fromkeys([*columns, *order, deleted])), list(order))
    merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{VERSION_PREFIX}{int(batch_id)}")
