"""Remove long strings that occur twice in a corpus, with a logarithmic family of suffix arrays.

A suffix array here holds the suffixes that start at anchors. An anchor is the place of the
least hash among ``NEAR`` neighbouring ``GRAM``-byte strings, so equal passages have equal
anchors wherever they stand. The suffixes are sorted by the fingerprint of the bytes that all
windows around an anchor have in common, which brings long matches next to each other.

New batches of texts get an array of their own. It is merge-scanned against the arrays of
earlier batches for matches, and then arrays of equal size are merged, so an index of n batches
has about log2(n) arrays and each suffix is rewritten as often. Whole runs of windows around an
anchor that match are settled by one fingerprint; only where matches begin or end are single
windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.llm.hashing import BASE, EXACT, INVERSE, U64, mixed, powers
from logstrand.llm.tables import discard, stored

LENGTH = 400
GRAM, NEAR = 16, 160
#: Window starts of one text that are worked on at a time.
BLOCK = 1 << 19
#: Batches in which the documents of a folder are added.
BATCHES = 4

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
_POSITION = U64(0xFFFFFFFF)
#: Prefixes are compared by 48 bits, which store smaller; a chance match only costs a closer look.
PREFIX_SHIFT = 16


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    return powers(base, 1 << bits)


class Runs:
    """The windows of ``length`` bytes in a block of text, in runs that share an anchor.

    ``first`` and ``last`` are the starts of each run's outer windows, ``prefix`` fingerprints the
    bytes from the anchor on that every window of the run holds, and ``whole`` all bytes of the run.
    """

    def __init__(self, data: np.ndarray, length: int):
        n = len(data)
        self.length = length
        self.sums = np.zeros(n + 1, U64)
        np.cumsum(EXACT[data] * _powers(BASE, n.bit_length())[:n], out=self.sums[1:])
        self.scale = _powers(INVERSE, n.bit_length())
        near = min(NEAR, length - GRAM + 1)
        grams = mixed((self.sums[GRAM:] - self.sums[:-GRAM]) * self.scale[: n - GRAM + 1])
        least = (grams & ~_POSITION) | np.arange(len(grams), dtype=U64)
        width = 1
        while width < near:
            step = min(width, near - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least[: n - length + 1] & _POSITION).astype(np.int64)
        self.first = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.last = np.append(self.first[1:], len(anchors)) - 1
        anchors = anchors[self.first]
        self.prefix = self.fingerprints(anchors, anchors + length - near + 1) >> PREFIX_SHIFT
        self.whole = self.fingerprints(self.first, self.last + length)

    def fingerprints(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.scale[start]).view(np.int64)

    def starts(self, chosen: np.ndarray) -> np.ndarray:
        """The starts of all windows in the chosen runs."""
        counts = (self.last - self.first + 1)[chosen]
        return np.repeat(self.first[chosen] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def blocks(text: str | None, length: int) -> Iterator[tuple[int, Runs]]:
    """The runs of a text, and where their block begins; nothing for texts below ``length`` bytes."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for at in range(0, len(data) - length + 1, BLOCK):
        yield at, Runs(data[at : at + BLOCK + length - 1], length)


def anchored_suffixes(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """The suffixes of all texts that start at an anchor: doc_id, prefix, whole."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                for _, runs in blocks(text.as_py(), length):
                    columns = [np.full(len(runs.whole), key), runs.prefix, runs.whole]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "prefix", "whole"])

    return texts.mapInArrow(suffixes, "doc_id long, prefix long, whole long")


def _sorted(suffixes: DataFrame) -> DataFrame:
    """A suffix array: each distinct suffix once, with its count and the least document that holds it."""
    counted = suffixes.groupBy("prefix", "whole").agg(F.sum("n").alias("n"), F.min("holder").alias("holder"))
    return stored(counted.sortWithinPartitions("prefix", "whole"), "suffix-array")


class SuffixFamily:
    """Suffix arrays of all texts added so far, and the prefixes found in more than one place."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []
        self.matches: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch of suffixes; returns the prefixes that it repeats, from itself or earlier batches."""
        new = _sorted(suffixes.select("prefix", "whole", F.lit(1).cast("long").alias("n"), F.col("doc_id").alias("holder")))
        own = new.groupBy("prefix").agg(F.sum("n").alias("n"))
        found = own.where("n > 1").select("prefix")
        if self.levels:
            found = found.union(own.join(self.suffixes(), "prefix", "left_semi").select("prefix"))
        self.matches.append(stored(found.distinct(), "suffix-matches"))
        size, parts = 1, [new]
        while self.levels and self.levels[-1][0] == size:
            parts.append(self.levels.pop()[1])
            size *= 2
        if size > 1:
            new = _sorted(reduce(DataFrame.union, parts))
            for part in parts:
                discard(part)
        self.levels.append((size, new))
        return self.matches[-1]

    def suffixes(self) -> DataFrame:
        return reduce(DataFrame.union, [level for _, level in self.levels])

    def repeats(self) -> DataFrame:
        """The suffixes of all matches. ``edge`` marks those whose prefix goes on in different ways."""
        matches = reduce(DataFrame.union, self.matches).distinct()
        alike = self.suffixes().join(matches, "prefix", "left_semi").groupBy("prefix", "whole")
        alike = stored(alike.agg(F.sum("n").alias("n"), F.min("holder").alias("holder")), "suffix-repeats")
        ways = alike.groupBy("prefix").agg((F.min("whole") < F.max("whole")).alias("edge"))
        return alike.join(ways, "prefix")

    def discard(self) -> None:
        """Remove the files of all arrays and matches."""
        for table in [*[level for _, level in self.levels], *self.matches]:
            discard(table)
        self.levels, self.matches = [], []


def _edge_windows(length: int):
    """The windows of the runs in ``shown``. Those of repeated runs count twice, as they are known to recur."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, key in enumerate(batch["doc_id"].to_pylist()):
                shown, repeated = (batch[c][i].values.to_numpy() for c in ("shown", "repeated"))
                found, weights = [], []
                for _, runs in blocks(batch["text"][i].as_py(), length):
                    for weight, chosen in ((2, np.isin(runs.whole, repeated)), (1, ~np.isin(runs.whole, repeated))):
                        starts = runs.starts(chosen & np.isin(runs.whole, shown))
                        found.append(runs.fingerprints(starts, starts + length))
                        weights.append(np.full(len(starts), weight))
                values, where = np.unique(np.concatenate(found), return_inverse=True)
                weights = np.concatenate(weights)
                n = np.bincount(where, weights, len(values)).astype(np.int64)
                open_ = np.bincount(where, weights == 1, len(values)) > 0
                columns = [np.full(len(values), key), values, n, open_]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "w", "n", "open"])

    return windows


def _stripped(length: int, final: bool):
    """The result of each text; unless ``final``, texts with edges are passed on for a closer look."""

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, key in enumerate(batch["doc_id"].to_pylist()):
                text = batch["text"][i].as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                lists = {c: batch[c][i] for c in ("repeated", "shown", "gone") if c in batch.schema.names}
                repeated, shown, gone = (
                    lists[c].values.to_numpy() if c in lists and lists[c].is_valid else np.zeros(0, np.int64)
                    for c in ("repeated", "shown", "gone")
                )
                if len(shown) and not final:
                    rows.append((key, len(data), None, None, None, text, repeated, shown))
                    continue
                edge = np.zeros(len(data) + 1, np.int64)
                for at, runs in blocks(text, length) if len(repeated) or len(gone) else ():
                    whole = np.isin(runs.whole, repeated)
                    edge[at + runs.first[whole]] += 1
                    edge[at + runs.last[whole] + length] -= 1
                    starts = runs.starts(~whole & np.isin(runs.whole, shown))
                    starts = at + starts[np.isin(runs.fingerprints(starts, starts + length), gone)]
                    edge[starts] += 1
                    edge[starts + length] -= 1
                covered = np.cumsum(edge)[:-1] > 0
                spans = np.count_nonzero(np.diff(covered, prepend=False) & covered)
                kept = sha256(data[~covered].tobytes()).hexdigest()
                rows.append((key, len(data), int(covered.sum()), spans, kept, None, None, None))
            kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), *[pa.list_(pa.int64())] * 2]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text", "repeated", "shown"]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else []
            if columns:
                used = 5 if final else 8
                yield pa.RecordBatch.from_arrays(columns[:used], names[:used])

    return strip


def strip_repeated_strings(
    docs: DataFrame, length: int = LENGTH, batches: int = BATCHES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document without the bytes of ``length``-byte strings that start in two places or more.

    Returns ``id_col``, n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256, the
    digest of the bytes that stay. Strings are judged on the input, may overlap and lie within
    one document. Null counts as an empty text. Rows without an id are left out. Rows of the same
    id are texts of their own and remove each other's strings. Other columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    arrival = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("arrival")
    suffixes = stored(anchored_suffixes(texts, length).select("*", arrival), "suffixes")
    family = SuffixFamily()
    for k in range(batches):
        family.add(suffixes.where(F.col("arrival") == k))

    is_repeated = F.col("n") > 1
    is_shown = ~is_repeated | (F.col("edge") & (F.col("holder") == F.col("doc_id")))
    # Equal runs have equal prefixes, so the run alone tells.
    hits = suffixes.select("doc_id", "whole").join(family.repeats(), "whole")
    hits = hits.groupBy("doc_id").agg(
        F.collect_set(F.when(is_repeated, F.col("whole"))).alias("repeated"),
        F.collect_set(F.when(is_shown, F.col("whole"))).alias("shown"),
    )
    lists = "repeated array<long>, shown array<long>"
    first = texts.join(hits, "doc_id", "left").select("doc_id", "text", "repeated", "shown")
    first = stored(first.mapInArrow(_stripped(length, final=False), f"{RESULT}, text string, {lists}"), "stripped-texts")
    discard(suffixes)
    family.discard()

    edges = first.where("text is not null").select("doc_id", "text", "repeated", "shown")
    windows = edges.mapInArrow(_edge_windows(length), "doc_id long, w long, n long, open boolean")
    shared = windows.groupBy("w").agg(F.sum("n").alias("n")).where("n > 1").select("w")
    gone = windows.where("open").join(shared, "w").groupBy("doc_id").agg(F.collect_set("w").alias("gone"))
    rest = edges.join(gone, "doc_id", "left").select("doc_id", "text", "repeated", "shown", "gone")
    settled = first.where("text is null").drop("text", "repeated", "shown")
    return settled.union(rest.mapInArrow(_stripped(length, final=True), RESULT)).withColumnRenamed("doc_id", id_col)


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all documents of the 400-byte strings that occur anywhere else."""
    return strip_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
