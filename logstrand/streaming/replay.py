"""Records that a job could not read, kept until it can.

A job publishes what it reads and hands the rest to ``DeadLetters``. Once the cause is gone, for
instance because a missing schema was registered, ``replay`` moves the records that are readable
now to the job's topic. The records wait in generations, each a complete table; a replay first
publishes under a name that follows from its generation and then writes the next generation. If
it breaks off in between, the next replay finds the old generation and overwrites what was
published, so no record is lost or published twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.sources.topics import ENVELOPE, ENVELOPE_COLUMNS, RECORD_ID
from logstrand.streaming.runner import committed_batches
from logstrand.streaming.sinks import batch_path, write_batch_parquet


class DeadLetters:
    """Waiting records under ``path``, and the topic folder that replays publish to.

    Replays use negative batch ids, so they never meet the batches of the job itself.
    """

    PREFIX = "generation="

    def __init__(self, spark: SparkSession, path: str, topic_dir: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.topic_dir = topic_dir

    def generation(self) -> int:
        """The newest complete generation; 0 if nothing was ever added."""
        return max(committed_batches(self.spark, self.path, self.PREFIX), default=0)

    def waiting(self) -> DataFrame:
        """The records that wait now, with the envelope columns and the reason."""
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in ENVELOPE)}, reason string"
        n = self.generation()
        return self.spark.read.schema(schema).parquet(f"{self.path}/{self.PREFIX}{n}") if n else self.spark.createDataFrame([], schema)

    def _write(self, records: DataFrame, n: int) -> None:
        records.select(*ENVELOPE_COLUMNS, "reason").write.mode("overwrite").parquet(f"{self.path}/{self.PREFIX}{n}")

    def add(self, records: DataFrame) -> None:
        """Let more records wait. Those that wait already or were replayed before are not added again."""
        known = self.waiting().select(*RECORD_ID)
        for n in committed_batches(self.spark, self.topic_dir):
            if n < 0:
                known = known.union(self.spark.read.parquet(batch_path(self.topic_dir, n)).select(*RECORD_ID))
        new = records.select(*ENVELOPE_COLUMNS, "reason").distinct().join(known, RECORD_ID, "left_anti")
        self._write(self.waiting().unionByName(new), self.generation() + 1)

    def replay(self, read: Callable[[DataFrame], DataFrame], reason_col: str = "decode_error") -> int:
        """Publish the waiting records that ``read`` can read now; returns how many.

        ``read`` adds columns to the records, among them ``reason_col``, which says why a record
        still cannot be read. The published rows have all columns but that one.
        """
        n = self.generation()
        judged = read(self.waiting().drop("reason"))
        write_batch_parquet(judged.filter(F.col(reason_col).isNull()).drop(reason_col), self.topic_dir, -n - 1)
        self._write(judged.filter(F.col(reason_col).isNotNull()).withColumn("reason", F.col(reason_col)), n + 1)
        return self.spark.read.parquet(batch_path(self.topic_dir, -n - 1)).count()
