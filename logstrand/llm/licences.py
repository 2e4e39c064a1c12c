"""Find licence notices in texts with a positional index of rare licence words.

The index lists where the rarest words of each known notice stand in it, by their document
frequency in the corpus. All places of these words in a text are looked up. Each hit says
where the notice would begin; places that several words agree on are compared word by word,
and count if enough words stand in place and the notice's key phrase is among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.llm.hashing import slices, word_hashes

#: Phrases that name a licence wherever they stand, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: The GNU licences: label, name, version, and the date in the title of the licence text.
GNU = (
    ("gpl-2.0", "gnu general public license", "version 2", "june 1991"),
    ("gpl-3.0", "gnu general public license", "version 3", "29 june 2007"),
    ("lgpl-2.0", "gnu library general public license", "version 2", "june 1991"),
    ("lgpl-2.1", "gnu lesser general public license", "version 2.1", "february 1999"),
    ("lgpl-3.0", "gnu lesser general public license", "version 3", "29 june 2007"),
    ("agpl-3.0", "gnu affero general public license", "version 3", "19 november 2007"),
)


def gnu_notices(label: str, name: str, version: str, date: str) -> tuple[tuple[str, str, str], ...]:
    """The usual file headers of a GNU licence, and the title of its text."""
    start = f"is free software you can redistribute it and or modify it under the terms of the {name}"
    by = "as published by the free software foundation"
    return (
        (label, f"{start} {by} either {version} of the license", f"{name} {by} either {version}"),
        (label, f"{start} {by} {version} of the license", f"{name} {by} {version}"),
        (label, f"{start} {version} {by}", f"{name} {version}"),
        (label, f"{name} {version} {date}", f"{name} {version}"),
    )


#: Common notices: label, text and the phrase that must be found in it.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2.0", "apache license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("mit-notice", "released under the mit license", "mit license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "free of charge to any person obtaining a copy"),
    ("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by-4.0", "licensed under cc by 4.0", "cc by 4"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4.0", "cc by nc 4"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4.0", "cc by sa 4"),
    *(notice for licence in GNU for notice in gnu_notices(*licence)),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2.0", "mozilla public license v 2.0"),
    ("mpl-2.0", "mozilla public license version 2.0 1 definitions", "mozilla public license version 2.0"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1.1", "mozilla public license version 1.1"),
    ("mpl-1.1", "mozilla public license version 1.1 1 definitions", "mozilla public license version 1.1"),
    *(
        (label, f"the accompanying materials are made available under the terms of the eclipse public license {version}",
         f"eclipse public license {version}")
        for label, version in (("epl-1.0", "v1.0"), ("epl-1.0", "v 1.0"), ("epl-2.0", "v2.0"), ("epl-2.0", "v 2.0"), ("epl-2.0", "2.0"))
    ),
    *(
        (label, f"eclipse public license {version} the accompanying program is provided under the terms of this eclipse public license",
         f"eclipse public license {version}")
        for label, version in (("epl-1.0", "v 1.0"), ("epl-2.0", "v 2.0"))
    ),
    *(
        ("isc", f"permission to use copy modify {and_or} distribute this software for any purpose with or without fee is hereby granted provided that",
         "for any purpose with or without fee is hereby granted provided that")
        for and_or in ("and", "and or")
    ),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
#: A notice counts if this share of its words stands in place.
MIN_SHARE = 0.8

#: Words are digits, letters and everything beyond ASCII.
LETTERS = np.array([48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c > 127 for c in range(256)])


def _hashes(text: str) -> np.ndarray:
    return word_hashes(pa.array([text]), fold_case=True, letters=LETTERS)[0]


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where all words of a phrase stand one after the other."""
    found = np.flatnonzero(words[: len(words) - len(phrase) + 1] == phrase[0]) if len(words) >= len(phrase) else np.zeros(0, int)
    for k in range(1, len(phrase)):
        found = found[words[found + k] == phrase[k]]
    return found


def notice_words() -> dict[int, str]:
    """Every word of the known notices by its hash."""
    words = {w for _, text, _ in NOTICES for w in re.findall(r"\w+", text)}
    return {int(_hashes(w)[0]): w for w in words}


def document_frequencies(docs: DataFrame) -> dict[str, int]:
    """In how many documents each word of the notices occurs; one count for each of these few words."""
    known = notice_words()
    values, names = np.array(sorted(known), np.uint64), [known[h] for h in sorted(known)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(values), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words, at = word_hashes(part["text"], fold_case=True, letters=LETTERS)
                where = np.flatnonzero(np.isin(words, values))
                doc = np.searchsorted(at, where, "right") - 1
                pairs = np.unique(doc * len(values) + np.searchsorted(values, words[where]))
                total += np.bincount(pairs % len(values), minlength=len(values))
        yield pa.RecordBatch.from_pydict({"word": pa.array(names), "n": pa.array(total)})

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.collect()}


class NoticeIndex:
    """The positional index over the rarest words of each notice.

    A notice has two more of them than it may have words out of place, so wherever it counts,
    two or more of them agree on its place.
    """

    def __init__(self, frequencies: dict[str, int]):
        known = notice_words()
        rank = {h: (frequencies.get(w, 0), w) for h, w in known.items()}
        self.notices = []
        for label, notice, phrase in NOTICES:
            text, key = _hashes(notice), _hashes(phrase)
            missing = sum((len(text) - k) / len(text) >= MIN_SHARE for k in range(1, len(text)))
            rare = sorted(range(len(text)), key=lambda k: rank[int(text[k])])[: missing + 2]
            self.notices.append((label, text, key, rare))
        self.words = np.unique(np.concatenate([text[rare] for _, text, _, rare in self.notices]))

    def search(self, words: np.ndarray, at: np.ndarray) -> list[dict[str, float]]:
        """For each text, its notices with the best share of their words in place; ``at`` has where texts begin."""
        where = np.flatnonzero(np.isin(words, self.words))
        own, begin = words[where], at[np.searchsorted(at, where, "right") - 1]
        hits = {int(w): np.flatnonzero(own == w) for w in self.words}
        found: list[dict[str, float]] = [{} for _ in at[1:]]
        for label, text, key, rare in self.notices:
            hit = np.concatenate([hits[int(text[k])] for k in rare])
            starts = where[hit] - np.repeat(rare, [len(hits[int(text[k])]) for k in rare])
            places, votes = np.unique(starts[starts >= begin[hit]], return_counts=True)
            for start in places[votes > 1]:
                doc = int(np.searchsorted(at, start, "right")) - 1
                there = words[start : min(start + len(text), at[doc + 1])]
                share = float((there == text[: len(there)]).sum() / len(text))
                if share >= MIN_SHARE and len(_places(there, key)):
                    found[doc][label] = max(share, found[doc].get(label, 0.0))
        return found


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its licence phrases and notices.

    Returns ``id_col``, n_words, phrase_places (word, label), and notices (label, share). A null
    text has no words. Rows with equal or no ids are searched one by one.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    index = NoticeIndex(document_frequencies(texts))
    phrases = [(_hashes(p), label) for p, label in PHRASES.items()]
    place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    notice = pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, at = word_hashes(part["text"], fold_case=True, letters=LETTERS)
                places = [[] for _ in range(part.num_rows)]
                for phrase, label in phrases:
                    found = _places(words, phrase)
                    doc = np.searchsorted(at, found, "right") - 1
                    for d, w in zip(doc, found, strict=True):
                        if w + len(phrase) <= at[d + 1]:
                            places[d].append({"word": int(w - at[d]), "label": label})
                notices = [[{"label": k, "share": v} for k, v in sorted(x.items())] for x in index.search(words, at)]
                columns = [part[id_col], pa.array(np.diff(at)), pa.array(places, place), pa.array(notices, notice)]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "phrase_places", "notices"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(
        scan,
        f"`{id_col}` {kind}, n_words long, phrase_places array<struct<word:long,label:string>>, "
        "notices array<struct<label:string,share:double>>",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or states, with the places of the names.

    ``score`` is the best share of a notice's words found in place, or 0.5 for a name alone.
    """
    places, notices = F.col("phrase_places"), F.col("notices")
    labels = lambda x: F.transform(x, lambda p: p["label"])
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    words = F.transform(places, lambda p: p["word"])
    shares = F.transform(notices, lambda x: x["share"])
    named = F.when(F.size(places) > 0, F.lit(0.5)).otherwise(F.lit(0.0))
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        joined(labels(places)).alias("base_labels"),
        joined(F.concat(labels(places), labels(notices))).alias("labels"),
        F.greatest(named, F.coalesce(F.array_max(shares), F.lit(0.0))).alias("score"),
    )
