"""Remove passages that an earlier document holds word for word.

Each document is cut into non-overlapping blocks of ``BLOCK`` words, which index the corpus by
their hash. Rolling windows of the same width probe the index. A passage of 50 words that two
documents share need not be probed at every word: with blocks every 8 words and probes every
5, some probe of the one falls on a block of the other within any 40 starts, whatever their
offset. Hits are then extended: all 50-word windows around them are compared by their hash,
which finds every repeat to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.llm.hashing import slices, window_hashes, windows_inside, word_hashes
from logstrand.llm.tables import stored

WINDOW = 50
BLOCK, PROBE_STEP = 8, 5
#: Anchors are compared by 48 bits, which shuffle smaller; a chance hit only costs a closer look.
ANCHOR_SHIFT = np.uint64(16)


def _anchors(step: int):
    """The hashes of a document's ``BLOCK``-word windows that start at every ``step``-th word."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, at = word_hashes(part["text"])
                starts = windows_inside(at, BLOCK)
                doc = np.searchsorted(at, starts, "right") - 1
                use = ((starts - at[doc]) % step == 0) & (np.diff(at)[doc] >= WINDOW)
                values = (window_hashes(words, BLOCK)[starts[use]] >> ANCHOR_SHIFT).view(np.int64)
                ids = part["doc_id"].to_numpy()[doc[use]]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "h": pa.array(values, pa.int64())})

    return hashes


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _digest(words: list[bytes]) -> str:
    return sha256(b" ".join(words)).hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The result of documents without hits and of copies; the others keep their text for later."""
    for batch in batches:
        rows = []
        for key, text, hits, copy in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "hits", "copy")), strict=True):
            words = (text or "").encode().split()
            if copy and len(words) >= WINDOW:
                rows.append((key, len(words), len(words), _digest([]), None, None))
            elif copy or not hits:
                rows.append((key, len(words), 0, _digest(words), None, None))
            else:
                rows.append((key, len(words), None, None, text, hits))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64())]
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "text", "hits"],
        )


def _near_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all 50-word windows that hold a probe with a hit."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, at = word_hashes(part["text"])
            blocks, windows = window_hashes(words, BLOCK) >> ANCHOR_SHIFT, window_hashes(words, WINDOW)
            ids, found = [], []
            for i, key in enumerate(part["doc_id"].to_pylist()):
                n = at[i + 1] - at[i] - WINDOW + 1
                probes = np.arange(0, at[i + 1] - at[i] - BLOCK + 1, PROBE_STEP)
                hits = probes[np.isin(blocks[at[i] + probes].view(np.int64), part["hits"][i].values.to_numpy())]
                near = np.zeros(n + 1, np.int64)
                np.add.at(near, np.clip(hits - WINDOW + BLOCK, 0, n), 1)
                np.add.at(near, np.clip(hits + 1, 0, n), -1)
                values = np.unique(windows[at[i] + np.flatnonzero(np.cumsum(near)[:n])].view(np.int64))
                ids.append(np.full(len(values), key))
                found.append(values)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(np.concatenate(ids)), "w": pa.array(np.concatenate(found))})


def _stripped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The result of documents after removing the words of their repeated windows."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, at = word_hashes(part["text"])
            windows, rows = window_hashes(hashes, WINDOW), []
            for i, (key, text) in enumerate(zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True)):
                words, gone = text.encode().split(), part["gone"][i]
                own = windows[at[i] : at[i + 1] - WINDOW + 1].view(np.int64)
                starts = np.flatnonzero(np.isin(own, gone.values.to_numpy())) if gone.is_valid else np.zeros(0, int)
                edge = np.zeros(len(words) + 1, np.int64)
                edge[starts] += 1
                edge[starts + WINDOW] -= 1
                kept = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
                rows.append((key, len(words), len(words) - len(kept), _digest([words[k] for k in kept])))
            names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))


def strip_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words of 50-word windows that a document of smaller id also holds.

    Returns ``id_col``, n_words, n_removed and kept_sha256, the digest of the words that stay,
    joined by spaces. Windows are judged on the input. Rows without an id are left out; rows
    with the same id never remove each other's words. A null text has no words.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    blocks = texts.mapInArrow(_anchors(BLOCK), "doc_id long, h long")
    blocks = blocks.groupBy("h").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    probes = texts.mapInArrow(_anchors(PROBE_STEP), "doc_id long, h long")
    hits = probes.join(blocks, "h").where("doc_id <> low or doc_id <> high")
    hits = hits.groupBy("doc_id").agg(F.collect_set("h").alias("hits"))

    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = digests.join(firsts, "digest").where("doc_id > first").select("doc_id", F.lit(True).alias("copy")).distinct()

    marks = stored(hits.join(copies, "doc_id", "full"), "passage-hits")
    summary = texts.join(marks, "doc_id", "left").select("doc_id", "text", "hits", "copy")
    summary = stored(summary.mapInArrow(_summaries, f"{RESULT}, text string, hits array<long>"), "passage-summaries")

    unsettled = summary.where("text is not null").select("doc_id", "text", "hits")
    windows = unsettled.mapInArrow(_near_hits, "doc_id long, w long")
    shared = windows.groupBy("w").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    gone = windows.join(shared.select("w", "first"), "w").where("doc_id > first")
    gone = gone.groupBy("doc_id").agg(F.collect_set("w").alias("gone"))
    stripped = unsettled.select("doc_id", "text").join(gone, "doc_id", "left").select("doc_id", "text", "gone")
    result = summary.where("text is null").drop("text", "hits").union(stripped.mapInArrow(_stripped, RESULT))
    return result.withColumnRenamed("doc_id", id_col)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all documents of the passages that earlier ones hold."""
    return strip_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
