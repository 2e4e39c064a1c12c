"""Repeated strings, spelling variants and phrases against their plain-Python versions, on made-up texts."""

from __future__ import annotations

import random

import pytest

from logstrand.llm import phrases, spelling, suffix_family
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, n long, word string, prefix long"


def rows(texts, lang=lambda k: "en"):
    # Columns named like those that the operators use inside must not disturb them.
    return [(k, t, lang(k), -1, "x", 0) for k, t in texts]


def made_up_strings():
    """Random letters with shared passages, edited copies, repeats within a text, runs of one letter, odd texts."""
    r = random.Random(11)
    letters = lambda n: "".join(r.choices("abcdeé \n", k=n))
    shared, other = letters(300), letters(90)
    texts = [None, "", "a", letters(39), letters(40), "a" * 500, "b" * 39, "ab" * 60, shared, shared + other + shared]
    for _ in range(15):
        at = r.randrange(250)
        texts += [letters(r.randrange(80)) + shared[at : at + r.randrange(30, 60)] + letters(r.randrange(80))]
        texts += [shared[:at] + "X" + shared[at + 1 :], letters(200) + other + letters(5)]
    long = letters(5000)
    return list(enumerate([*texts, long, long[:2500] + "Y" + long[2500:]]))


@pytest.mark.parametrize("batches", [1, 3, 4])
def test_repeated_strings(spark, monkeypatch, batches):
    # Small blocks and neighbourhoods, so that long texts are cut and runs have edges.
    monkeypatch.setattr(suffix_family, "BLOCK", 700)
    monkeypatch.setattr(suffix_family, "NEAR", 12)
    texts = made_up_strings()
    docs = spark.createDataFrame(rows([*texts, texts[20], (None, "a" * 500)]), SCHEMA).repartition(3)
    got = suffix_family.strip_repeated_strings(docs, length=40, batches=batches)
    assert sorted(map(tuple, got.collect())) == plain.without_repeated_strings([*texts, texts[20]], 40)


def test_no_strings(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert suffix_family.strip_repeated_strings(none).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(none)).count() == 0
    assert phrases.collocations(none).count() == 0


def test_family_merges_arrays_of_equal_size(spark):
    family = suffix_family.SuffixFamily()
    batch = lambda *prefixes: spark.createDataFrame([(0, p, p) for p in prefixes], "doc_id long, prefix long, whole long")
    found = [sorted(r.prefix for r in family.add(batch(*p)).collect()) for p in ([1, 2, 2], [3, 1], [4], [5, 3, 1], [6])]
    assert found == [[2], [1], [], [1, 3], []]
    assert [size for size, _ in family.levels] == [4, 1]
    assert sorted((r.prefix, r.n) for r in family.suffixes().collect()) == [(1, 3), (2, 2), (3, 2), (4, 1), (5, 1), (6, 1)]


def test_spelling_variants(spark):
    r = random.Random(3)
    words = ["".join(r.choices("abé", k=r.randrange(4, 8))) for _ in range(400)] + ["aabbaabb", "Aabbaab", "×÷×÷×÷", "naïve"] * 9
    texts = [(k, " ".join(r.choices(words, k=60)) + "1") for k in range(40)] + [(40, None), (41, ""), (41, " 12 ")]
    counts = spelling.word_counts(spark.createDataFrame(rows(texts), SCHEMA).repartition(4))
    expected = plain.word_counts(t for _, t in texts)
    assert {r.word: r.n for r in counts.collect()} == expected
    got = spelling.spelling_variants(counts)
    assert {tuple(r) for r in got.collect()} == plain.spelling_variants(expected)
    chain = spark.createDataFrame([("a" * 5 + "b" * k, "a" * 5 + "b" * (k + 1)) for k in range(20)], "word string, form string")
    assert {r.root for r in spelling.last_forms(chain).collect()} == {"a" * 5 + "b" * 20}


def test_collocations(spark):
    r = random.Random(4)
    word = lambda: r.choice(["the", "The", "new", "york", "times", "of", "é", "$", "a\x00b"]) + r.choice(["", "", ".", ",\n"])
    texts = [(k, " ".join(word() for _ in range(r.randrange(1, 60))) + " in spite of it") for k in range(200)]
    texts += [(200, None), (201, ""), (201, "..."), (202, "x " * 3000)]
    langs = lambda k: [None, "en", "fr"][k % 3]
    docs = spark.createDataFrame(rows(texts, langs), SCHEMA).repartition(5)
    got = {tuple(r) for r in phrases.collocations(docs, support=10, top=25).collect()}
    assert got == plain.collocations([(t, langs(k)) for k, t in texts], support=10, top=25)


def test_scores_past_64_bits(spark):
    n = 6 * 10**12
    known = spark.createDataFrame([("en", [1], n), ("en", [2], n + 3), ("en", [1, 2], n)], "lang string, phrase array<long>, n long")
    assert phrases.scored_phrases(known).first().score == 2_000_000 * n // (2 * n + 3)
