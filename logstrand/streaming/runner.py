"""Running a job over a topic stream, one micro-batch at a time.

Jobs are written as ``batch -> outputs`` functions and run here with
``foreachBatch``. The checkpoint holds the source offsets; every sink
writes per batch id with overwrite, so a batch replayed after a failure
rewrites the same output and never duplicates it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_batches(
    source: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
):
    """Run ``process(batch, batch_id)`` for each micro-batch of a streaming DataFrame.

    With ``available_now`` the query processes what the source holds and
    stops; a later run resumes from the checkpoint.
    """
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, path: str, prefix: str = "batch_id=") -> list[int]:
    """Batch ids under ``path`` whose write completed (Spark's success marker is present)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(prefix):]))
    return sorted(out)


class SequenceStore:
    """The running count of numbered records, saved per batch id.

    Batch ``n`` starts after the count saved by the latest batch before it,
    so numbers continue across batches and restarts, and a replayed batch
    gets the numbers it had.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def base(self, batch_id: int) -> int:
        earlier = [b for b in committed_batches(self.spark, self.path) if b < batch_id]
        if not earlier:
            return 0
        row = self.spark.read.parquet(f"{self.path}/batch_id={earlier[-1]}").collect()[0]
        return int(row["end_count"])

    def save(self, batch_id: int, end_count: int) -> None:
        self.spark.createDataFrame([(int(end_count),)], "end_count bigint").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={int(batch_id)}"
        )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything a per-batch sink holds, without the batch id column."""
    df = spark.read.parquet(path)
    return df.drop("batch_id") if "batch_id" in df.columns else df
