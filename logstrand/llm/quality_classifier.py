"""Score documents for quality with gradient-boosted trees over statistics of their texts.

The trees learn from a bounded sample of labelled documents; every document is scored on its
whole text. No label, language, source or id is a statistic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from logstrand.llm.boosting import Trees, fit
from logstrand.llm.hashing import slices, text_bytes, window_hashes, windows_inside, word_hashes

#: Labelled documents that the trees learn from, at most; chosen by a hash of their ids.
MAX_TRAINING_ROWS = 20_000
#: Documents from this score on are taken as good.
GOOD = 0.7

CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"|",
    b"#*$%&<>@^~=+_\\/",
    b"\"'()[]{}",
    b"\n",
    bytes(range(128, 256)),
)


def _distinct(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(values[a:b])) for a, b in zip(at[:-1], at[1:], strict=True)], float)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text; all 0 for null and for texts without bytes."""
    data, at = text_bytes(texts)
    length = np.maximum(np.diff(at), 1)
    columns = [np.log1p(np.diff(at))]
    for members in CLASSES:
        table = np.zeros(256, bool)
        table[list(members)] = True
        sums = np.concatenate([[0], np.cumsum(table[data])])
        columns.append((sums[at[1:]] - sums[at[:-1]]) / length)
    words, first = word_hashes(texts, fold_case=True)
    n = np.diff(first)
    triples = window_hashes(words, 3)[windows_inside(first, 3)]
    triples_at = np.concatenate([[0], np.cumsum(np.maximum(n - 2, 0))])
    columns += [np.log1p(n), length / np.maximum(n, 1), _distinct(words, first) / np.maximum(n, 1)]
    columns.append(_distinct(triples, triples_at) / np.maximum(n - 2, 1))
    return np.stack(columns, 1)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a quarter of all ids."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Fit trees to ``labels.quality`` of documents that are not held out.

    Rows without an id or a quality are left out. Without documents of both kinds every
    document gets the same score.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = pa.array(text_statistics(part["text"]).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_pydict({"quality": part["quality"], "statistics": rows})

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    found = texts.mapInArrow(statistics, "quality int, statistics array<double>").toArrow()
    if not found.num_rows:
        return fit(np.zeros((0, 1)), np.zeros(0))
    rows = np.array(found["statistics"].to_pylist())
    order = np.lexsort(rows.T)
    return fit(rows[order], found["quality"].to_numpy()[order])


def score_documents(docs: DataFrame, trees: Trees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of each being good; all its columns and rows are kept.

    ``score_col`` must be a name that ``docs`` does not have yet.
    """
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                scores = pa.array(trees.score(text_statistics(part[text_col])), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*names, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, whether it was held out, and the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    trees = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_documents(docs, trees).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
