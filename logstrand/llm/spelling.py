"""Group spelling variants of words by their permuterm rotations.

A word is closed by a terminator and turned in all ways: ``word$``, ``ord$w``, ``rd$wo``, ... Two
words that differ in one replaced letter have rotations that differ only in their last letter,
so after sorting they stand next to each other under a common prefix. The prefix of a word that
has one letter more is the whole rotation of the shorter word. A group under one prefix holds
each letter of the alphabet once at most, so groups stay small however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrand.llm.hashing import slices
from logstrand.llm.tables import stored

#: Letters of western European languages.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}
END = "$"
MIN_LETTERS, MIN_COUNT = 5, 3
#: A word is taken for a variant of a near word that is this many times as frequent.
MARGIN = 2


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs in all texts, A-Z taken as a-z: word, n. Null has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found: Counter[str] = Counter()
                for text in part["text"]:
                    found.update(WORD.findall(text.as_py() or ""))
                lower: Counter[str] = Counter()
                for word, n in found.items():
                    lower[word.translate(LOWER)] += n
                columns = [pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """Every word under all prefixes of its rotations: prefix, letter, n.

    A word stands once under each prefix that leaves one of its letters out, with that letter,
    and once under each of its whole rotations, with an empty letter.
    """
    size = F.length("word")
    turned = F.transform(
        F.sequence(F.lit(0), size),
        lambda i: F.concat(F.substring("word", i + 1, size), F.lit(END), F.substring("word", F.lit(1), i)),
    )
    each = words.select("n", F.explode(turned).alias("turned"))
    whole = F.struct(F.col("turned").alias("prefix"), F.lit("").alias("letter"))
    cut = F.struct(F.expr("left(turned, length(turned) - 1)").alias("prefix"), F.expr("right(turned, 1)").alias("letter"))
    places = F.when(F.col("turned").endswith(END), F.array(whole)).otherwise(F.array(whole, cut))
    return each.select("n", F.explode(places).alias("place")).select("place.prefix", "place.letter", "n")


def near_words(words: DataFrame) -> DataFrame:
    """How many near words each word has, and the most frequent one: word, n_near, near, near_n.

    Words are near if one inserted, deleted or replaced letter turns one into the other. ``words``
    has distinct words and their counts n. Words without near words are left out; where counts
    tie, the smaller word comes first.
    """
    begin, end = F.substring_index("prefix", END, -1), F.substring_index("prefix", END, 1)
    member = F.struct(
        (-F.col("n")).alias("less"),
        F.concat(begin, "letter", end).alias("word"),
        (F.col("letter") == "").alias("whole"),
        # Leaving out either of two equal letters gives the same shorter word; the first one counts.
        (F.col("letter") != F.expr("right(prefix, 1)")).alias("first"),
    )
    groups = rotations(words).groupBy("prefix").agg(F.array_sort(F.collect_list(member)).alias("members"))
    scan = groups.where(F.size("members") > 1).select("members", F.explode("members").alias("own"))

    def is_near(other: Column) -> Column:
        indel = other["whole"] | F.col("own.whole")
        return (other["word"] != F.col("own.word")) & (~indel | (other["first"] & F.col("own.first")))

    found = scan.select("own.word", F.filter("members", is_near).alias("others")).where(F.size("others") > 0)
    best = found.groupBy("word").agg(
        F.sum(F.size("others").cast("long")).alias("n_near"), F.min(F.col("others")[0]).alias("best")
    )
    return best.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms: word, root. ``forms`` has word and form, without cycles.

    Each round doubles the steps taken, so the number of rounds is the logarithm of the longest chain.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        after = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = now.join(after, "root", "left")
        now = stored(step.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "word-roots")
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.drop("moved")


def spelling_variants(
    counts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, margin: int = MARGIN
) -> DataFrame:
    """Each word with the form that it is a variant of: word, form, root, n, n_near, form_n.

    ``counts`` has distinct words and how often each occurs (n). Words below ``min_letters`` or
    ``min_count`` and nulls are left out. The form is the most frequent near word (ties: the
    smallest), if it is ``margin`` times as frequent as the word, else null; the root is the last
    form in the chain, or the word itself. An empty table has no groups.
    """
    words = stored(counts.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"), "words")
    has_form = F.col("near_n") >= margin * F.col("n")
    judged = words.join(near_words(words), "word", "left").select(
        "word",
        F.when(has_form, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, F.col("near_n")).alias("form_n"),
    )
    judged = stored(judged, "word-forms")
    roots = last_forms(judged.where("form is not null"))
    root = F.coalesce("root", "word").alias("root")
    return judged.join(roots, "word", "left").select("word", "form", root, "n", "n_near", "form_n")
