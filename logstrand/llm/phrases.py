"""Find the phrases of each language whose words belong together, by partitioned mining.

A phrase that occurs ``support`` times in all texts occurs at least support / shards times in one
of the shards. So every shard is mined completely at that lower support, the union of what is
frequent somewhere holds all phrases that can be frequent at all, and these candidates are
counted exactly over all shards. A shard is mined by many tasks at once: pairs of words first,
then longer phrases made of frequent pairs. A last pass counts single words and spells out the
frequent phrases by their words.

Tasks learn the frequent phrases from a bitmap of fixed size. A phrase that only shares its bit
with one is counted too, which costs a row and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.llm.hashing import U64, mixed, slices, window_hashes, windows_inside, word_hashes
from logstrand.llm.tables import stored
from logstrand.operators.ranking import top_k

MAX_WORDS, SUPPORT, SHARDS, TOP = 4, 30, 2, 2000
#: A phrase is part of a longer one that makes up this percentage of its occurrences.
PART = 80
#: Phrases do not go on over these characters; line breaks are among them.
BREAKS = "[.,;:!?\\n\\v\\f\\r]"
IN_WORD = np.ones(256, bool)
IN_WORD[[0x09, 0x20]] = False
#: Bits of the candidates' bitmap, 16 MB, and of the parts that are put together by Spark.
BITS, BITMAP_BITS = 1 << 27, 4096 * 8
#: Bytes of text that a task works on at a time; each takes about 30 bytes of memory.
SLICE = 1 << 20


class Words:
    """The words of some texts as hashes, and the phrases that they form."""

    def __init__(self, part: pa.RecordBatch):
        pieces = pc.split_pattern_regex(pc.fill_null(part["text"], ""), BREAKS)
        self.words, self.at = word_hashes(pieces.flatten(), fold_case=True, letters=IN_WORD)
        self.text = np.repeat(pc.list_parent_indices(pieces).to_numpy(), np.diff(self.at))
        self.tags = part["tag"].to_numpy()[self.text]
        self.tagged = mixed(self.words + self.tags.view(U64))

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``n`` words start, and their hashes, which differ between languages.

        The empty phrase stands before every word.
        """
        if not n:
            return np.arange(len(self.words)), self.tags
        starts = windows_inside(self.at, n)
        return starts, window_hashes(self.tagged, n)[starts].view(np.int64)

    def longer(self, bits: np.ndarray) -> Iterator[np.ndarray]:
        """The hashes of phrases of three words and more whose pairs of words are all in ``bits``."""
        starts, keys = self.phrases(2)
        good = np.zeros(len(self.words), bool)
        good[starts] = is_set(bits, keys)
        for n in range(3, MAX_WORDS + 1):
            starts, keys = self.phrases(n)
            yield keys[np.all([good[starts + k] for k in range(n - 1)], axis=0)]


def is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & (BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of the column h of ``keys``; its size does not depend on their number."""
    place = F.col("h").bitwiseAND(F.lit(BITS - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros((BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def frequent_phrases(texts: DataFrame, found, support: int, shards: int) -> np.ndarray:
    """A bitmap of the phrases that reach ``support``, after they reached their share of it in some shard.

    ``found`` gives the hashes of a slice's phrases. The shards are sets of tasks. One shuffle brings
    a phrase's counts in all shards together, so candidates are counted without another pass.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                keys, n = np.unique(found(Words(part)), return_counts=True)
                columns = [np.full(len(keys), shard, np.int32), keys, n.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "h", "n"])

    own = [F.sum(F.when(F.col("shard") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(shards)]
    local = texts.mapInArrow(count, "shard int, h long, n int").groupBy("h").agg(*own)
    counts = F.array(*[f"n{i}" for i in range(shards)])
    candidates = local.where(F.array_max(counts) >= -(-support // shards))
    return bitmap(candidates.where(F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n) >= support))


def phrase_counts(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """How often each word and each phrase in ``bits`` occurs: lang, phrase (word hashes), n.

    The empty phrase counts all words of a language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                words = Words(part)
                for n in range(MAX_WORDS + 1):
                    starts, keys = words.phrases(n)
                    if n > 1:
                        chosen = is_set(shared.value, keys)
                        starts, keys = starts[chosen], keys[chosen]
                    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
                    first = starts[first]
                    own = words.words[first[:, None] + np.arange(n)].view(np.int64).ravel()
                    phrase = pa.ListArray.from_arrays(pa.array(n * np.arange(len(first) + 1), pa.int32()), pa.array(own))
                    lang = part["lang"].take(pa.array(words.text[first]))
                    yield pa.RecordBatch.from_arrays([lang, phrase, pa.array(counts)], ["lang", "phrase", "n"])

    counts = texts.mapInArrow(count, "lang string, phrase array<long>, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def spellings(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The words behind the column h of ``hashes``, in lower case: h, word."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap(hashes))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                pieces = pc.split_pattern_regex(pc.fill_null(part["text"], ""), "[ \\t.,;:!?\\n\\v\\f\\r]").flatten()
                words = pc.ascii_lower(pieces).unique()
                words = words.filter(pc.not_equal(words, ""))
                keys = word_hashes(words, letters=IN_WORD)[0].view(np.int64)
                chosen = pa.array(is_set(shared.value, keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys).filter(chosen), words.filter(chosen)], ["h", "word"])

    return texts.mapInArrow(spell, "h long, word string").join(hashes, "h", "left_semi").groupBy("h").agg(F.first("word").alias("word"))


def scored_phrases(known: DataFrame, part: int = PART) -> DataFrame:
    """The phrases of two words and more with their weakest cut: lang, phrase, a, l, r, score.

    ``known`` has the counts of all frequent phrases. A cut into a first and a second part, which
    occur l and r times, has the score 2,000,000 * a / (l + r), rounded down; of equal ones the
    earliest counts. Phrases that ``part`` percent of the time stand inside a longer one are left out.
    """
    phrases = known.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("x"), F.expr("slice(phrase, k + 1, size(phrase))").alias("y"))
    cuts = cuts.join(known.toDF("lang", "x", "l"), ["lang", "x"]).join(known.toDF("lang", "y", "r"), ["lang", "y"])
    # Decimals, as the product can pass 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div cast(l + r as decimal(20, 0))")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), m ->"
        " transform(sequence(1, size(phrase) - m + 1), i -> slice(phrase, i, m))))"
    )
    longer = phrases.where(F.size("phrase") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    judged = weakest.join(longer, ["lang", "phrase"], "left")
    stands = F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {part} * cast(cut.a as decimal(20, 0))")
    return judged.where(stands).select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame,
    support: int = SUPPORT,
    top: int = TOP,
    part: int = PART,
    shards: int = SHARDS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has two to four words between breaks and occurs ``support`` times or more (a); n
    counts all words of the language. Phrases are ordered by score, a and text. A null text has
    no words, a null language is ``und``; repeated rows count each time; an empty table has no
    phrases. Other columns are ignored.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("tag"))
    pairs = frequent_phrases(texts, lambda words: words.phrases(2)[1], support, shards)
    shared = docs.sparkSession.sparkContext.broadcast(pairs)
    longer = frequent_phrases(texts, lambda words: np.concatenate([*words.longer(shared.value)]), support, shards)
    known = stored(phrase_counts(texts, pairs | longer).where(F.col("n") >= support), "phrase-counts")
    scored = stored(scored_phrases(known, part), "scored-phrases")

    # Texts are needed for the order of ties only, so all phrases as good as the last one go on.
    order = [F.desc("score"), F.desc("a")]
    last = top_k(scored, ["lang"], order, top, salt=F.xxhash64("phrase"))
    last = last.groupBy("lang").agg(F.min(F.struct("score", "a")).alias("last"))
    best = stored(scored.join(last, "lang").where(F.struct("score", "a") >= F.col("last")).drop("last"), "best-phrases")
    words = spellings(texts, best.select(F.explode("phrase").alias("h")).distinct())
    spelled = best.select("lang", "phrase", F.posexplode("phrase").alias("i", "h")).join(words, "h").groupBy("lang", "phrase")
    spelled = spelled.agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("words"))
    named = best.join(spelled, ["lang", "phrase"]).withColumn("phrase", F.array_join("words.word", " ")).drop("words")
    ranked = top_k(named, ["lang"], [*order, F.asc("phrase")], top)
    totals = known.where(F.size("phrase") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases whose words belong together, for each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
