"""Group near-duplicate documents with SetSketch registers.

A document is the set of its 5-word shingles. Each register keeps the smallest of the set's
hash values on an exponential scale, cut off at both ends, so registers of sets that share
much agree often. Documents that agree in a whole band of registers meet in a bucket. A
likelihood over equal, larger and smaller registers and the known set sizes tells which pairs
can reach the threshold; those are confirmed on their full sets.

Equal sets count once. Pairs within a group of linked documents tell nothing new, so each
round compares only documents that no earlier round has joined: first every document with
its likeliest partner among the buckets' leaders, then with the member of each bucket that
has the fewest shingles of its own, which is what copies were made from. By then a large
family of copies is one group beside those that were edited most. What is left in the
buckets is paired if both sides have enough common shingles to reach the threshold; pairs
that could need a rare one, held by three documents at most, are found by that shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.llm.components import connected_components
from logstrand.llm.hashing import U64, mixed, slices, word_hashes
from logstrand.llm.tables import stored

SHINGLE_WORDS = 5
#: Registers of a sketch, and how many of them make a band. A pair at a similarity of 0.85
#: agrees in one of the 36 bands but for a chance of 1 in a million, at 0.8 of 2 in 10,000.
REGISTERS, BAND = 252, 7
#: Base and rate of the registers' exponential scale.
SCALE, RATE, HIGHEST = 1.001, 20.0, (1 << 16) - 1
#: A pair is ruled out if no similarity from the threshold up comes within this log-likelihood.
SLACK = 9.0

_SEEDS = mixed(np.arange(1, 2 * REGISTERS + 1, dtype=U64)).astype(np.uint32)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of every text, repeats included, and where each text's begin.

    A text of one to four words has one shingle, its whole word sequence.
    """
    words, at = word_hashes(texts, fold_case=True)
    n = np.diff(at)
    counts = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    ends = np.cumsum(counts)
    starts = np.repeat(at[:-1] - (ends - counts), counts) + np.arange(counts.sum())
    length = np.repeat(np.minimum(n, SHINGLE_WORDS), counts)
    out = np.zeros(len(starts), U64)
    for k in range(SHINGLE_WORDS):
        word = np.where(length > k, words[np.minimum(starts + k, len(words) - 1)], U64(k)) if len(words) else out
        out = mixed(out + word)
    return out, np.concatenate([[0], ends])


def registers(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of registers for each non-empty set."""
    low = (shingles >> U64(32)).astype(np.uint32)
    smallest = np.empty((len(at), REGISTERS), np.uint32)
    for i in range(REGISTERS):
        smallest[:, i] = np.minimum.reduceat((low ^ _SEEDS[2 * i]) * (_SEEDS[2 * i + 1] | np.uint32(1)), at)
    value = -np.log1p(-(smallest + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(SCALE)), 0, HIGHEST).astype("<u2")


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, at = shingle_hashes(part["text"])
            sets = [np.unique(shingles[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            full = np.flatnonzero(np.diff(at))
            rows = np.full(len(sets), None, object)
            if len(full):
                for k, row in zip(full, registers(shingles, at[full]), strict=True):
                    rows[k] = row.tobytes()
            digests = [(int(s.sum()), int(mixed(s ^ U64(0x5DEECE66D)).sum())) for s in sets]
            columns = {
                "doc_id": part["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([b"%016x%016x" % d for d in digests], pa.binary()),
                "registers": pa.array(rows, pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, at = shingle_hashes(part["text"])
            sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:], strict=True)]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "shingles": lists})


def similarity(sketch_a: np.ndarray, sketch_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: float):
    """The likeliest similarity of each pair of sketches, and whether ``threshold`` or more is plausible."""
    more, less = (sketch_a > sketch_b).sum(1)[:, None], (sketch_a < sketch_b).sum(1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)
    guess = np.minimum(np.linspace(0, 1, 101)[None, :], most)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-9, 1)

    above, below = chance(u - (1 - u) * guess), chance((1 - u) - u * guess)
    equal = np.clip(1 - above - below, 1e-9, 1)
    fit = more * np.log(above) + less * np.log(below) + (sketch_a.shape[1] - more - less) * np.log(equal)
    reach = np.where(guess >= threshold - 0.005, fit, -np.inf).max(1)
    return guess[np.arange(len(fit)), fit.argmax(1)], reach >= fit.max(1) - SLACK


def _likely(threshold: float):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                a, b = (np.frombuffer(b"".join(part[c].to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("ra", "rb"))
                guess, keep = similarity(a, b, part["na"].to_numpy(), part["nb"].to_numpy(), threshold)
                out = {"a": part["a"], "b": part["b"], "guess": pa.array(guess)}
                yield pa.RecordBatch.from_pydict(out).filter(pa.array(keep))

    return judge


def _confirmed(percent: int):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["sa"], batch["sb"], strict=True):
                a, b = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return judge


def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of buckets that hold several groups, each with its node's group as ``component``."""
    rows = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = rows.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    return rows.join(spread.where("x <> y").select("bucket"), "bucket", "left_semi")


def rare_shingles(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Shingles that one to three nodes of ``rows`` hold, with these nodes as ``holders``."""
    nodes = rows.select(F.col("node").alias("doc_id")).distinct()
    held = sets.join(nodes, "doc_id", "left_semi").select("doc_id", F.explode("shingles").alias("h"))
    # Least, greatest and the exclusive or of all give back up to three ids without a list.
    found = held.groupBy("h").agg(
        F.count("*").cast("int").alias("n"),
        F.min("doc_id").alias("x"),
        F.max("doc_id").alias("y"),
        F.bit_xor("doc_id").alias("all"),
    )
    third = F.col("all").bitwiseXOR(F.col("x")).bitwiseXOR(F.col("y"))
    return found.where("n <= 3").select("h", F.slice(F.array("x", "y", third), F.lit(1), F.col("n")).alias("holders"))


def with_reach(rows: DataFrame, sizes: DataFrame, rare: DataFrame) -> DataFrame:
    """The rows with ``n``, the size of the node's set, and ``s``, how many of its shingles are not rare."""
    own = rare.select(F.explode("holders").alias("node")).groupBy("node").agg(F.count("*").alias("own"))
    reach = sizes.select("node", F.col("n_shingles").alias("n")).join(own, "node", "left")
    return rows.join(reach.select("node", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("s")), "node")


def kindred_pairs(rare: DataFrame) -> DataFrame:
    """The pairs of nodes that share a rare shingle."""
    held = rare.where(F.size("holders") > 1).select("holders").distinct()
    first = held.select("holders", F.explode("holders").alias("a"))
    return first.select("a", F.explode("holders").alias("b")).where("a < b").distinct()


def central_pairs(rows: DataFrame) -> DataFrame:
    """Every node of a bucket with the node there that has the fewest rare shingles, if their groups differ."""
    centre = rows.groupBy("bucket").agg(F.min(F.struct(F.expr("(n - s) / n"), "node", "component")).alias("centre"))
    pairs = rows.join(centre, "bucket").where("component <> centre.component")
    return pairs.select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct()


def remaining_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """The pairs of a bucket whose groups differ and which share ``percent`` of their union without rare shingles."""
    least = rows.groupBy("bucket").agg(F.min("n").alias("least"))
    possible = rows.join(least, "bucket").where(f"100 * s >= {percent} * (n + greatest(least, s) - s)")
    possible = stored(possible.select("bucket", "node", "component", "n", "s"), "open-buckets")
    pairs = possible.toDF("bucket", "a", "ga", "na", "sa").join(possible.toDF("bucket", "b", "gb", "nb", "sb"), "bucket")
    reach = f"100 * least(sa, sb) >= {percent} * (na + nb - least(sa, sb))"
    return pairs.where(f"a < b and ga <> gb and {reach}").select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its set's size and the smallest id that it reaches over links.

    Two documents are linked if their sets share ``percent`` of their union or more. Returns
    ``id_col``, n_shingles and component_id. Texts without words and nulls have empty sets and
    stand alone. Rows without an id are left out; repeated rows keep a row each. Ids are
    whole numbers from 0.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    sketches = stored(
        texts.mapInArrow(_sketches, "doc_id long, n_shingles long, digest binary, registers binary"), "sketches"
    )
    sets = stored(
        sketches.where("n_shingles > 0").groupBy("digest", "n_shingles", "registers").agg(F.min("doc_id").alias("node")),
        "distinct-sets",
    )
    band = lambda i: F.xxhash64(i, F.substring("registers", i * (2 * BAND) + 1, F.lit(2 * BAND)))
    bands = sets.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), band)).alias("bucket"))
    # The bucket's own bits reorder its members, so buckets of one group pick different leaders.
    bits = F.col("bucket").bitwiseAND((1 << 62) - 1)
    leaders = bands.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.col("node").bitwiseXOR(bits)).alias("first"))
    shared = leaders.where("n > 1").select("bucket", F.col("first").bitwiseXOR(bits).alias("leader"))
    members = stored(bands.join(shared, "bucket"), "bucket-members")

    known = stored(
        texts.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(
            _sets, "doc_id long, shingles array<long>"
        ),
        "shingle-sets",
    ).dropDuplicates(["doc_id"])
    brief = sets.select("node", "n_shingles", "registers")

    def likely(pairs: DataFrame) -> DataFrame:
        both = pairs.join(brief.toDF("a", "na", "ra"), "a").join(brief.toDF("b", "nb", "rb"), "b")
        return both.mapInArrow(_likely(percent / 100), "a long, b long, guess double")

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.select("a", "b").join(known.toDF("a", "sa"), "a").join(known.toDF("b", "sb"), "b")
        return stored(both.mapInArrow(_confirmed(percent), "a long, b long"), "links")

    stars = members.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    best = likely(stars).groupBy("a").agg(F.max(F.struct("guess", "b")).alias("best")).select("a", "best.b")
    links = confirmed(best)
    groups = connected_components(links)

    members = stored(with_groups(members.select("bucket", "node"), groups), "open-buckets")
    rare = stored(rare_shingles(members, known), "rare-shingles")
    members = stored(with_reach(members, brief, rare), "open-buckets")
    links = links.union(confirmed(likely(central_pairs(members))))
    groups = connected_components(links)

    members = with_groups(members.drop("component"), groups)
    pairs = remaining_pairs(members, percent).union(kindred_pairs(rare)).distinct()
    links = links.union(confirmed(likely(pairs)))
    groups = connected_components(links)

    nodes = sets.select("digest", "n_shingles", "node").join(groups, "node", "left")
    nodes = nodes.select("digest", "n_shingles", F.coalesce("component", "node").alias("component"))
    return sketches.select("doc_id", "digest", "n_shingles").join(nodes, ["digest", "n_shingles"], "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group at a similarity of 0.85, and whether it stays."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
