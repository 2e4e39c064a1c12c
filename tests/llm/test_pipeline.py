"""The corpus pipeline on small tables with repeated rows, missing ids and no rows at all."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logstrand.llm.pieces import PieceCoder, read_model


def tables(folder, source, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        docs.sparkSession.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_group_keeps_one_row(spark):
    words = [f"word{i}" for i in range(60)]
    text, close, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(reversed(words))
    rows = [(3, text), (3, text), (5, close), (5, close), (7, other), (None, text), (None, text), (9, None), (9, None), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, text), (0, text), (3, text), (7, other), (9, ""), (10, "")]


def test_whole_run_with_repeated_rows_and_missing_ids(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    again = docs.where("doc_id % 3 = 0")
    nameless = docs.where("doc_id % 50 = 1").withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    folder = tables(tmp_path, sf0001, docs.unionByName(again).unionByName(nameless))
    got = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in got if r.doc_id is not None]
    assert len(ids) == len(set(ids)) and 0 < len(ids) < docs.count()
    assert all(r.restored for r in got)


def test_no_documents(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("false")
    assert corpus_pipeline.run(spark, tables(tmp_path, sf0001, docs)).count() == 0


def segmentations(text):
    yield [text]
    for i in range(1, len(text)):
        for rest in segmentations(text[i:]):
            yield [text[:i], *rest]


@pytest.fixture(scope="module")
def coder():
    return PieceCoder(read_model())


def test_pieces_have_the_best_score_of_all_segmentations(coder):
    r = random.Random(8)
    score = lambda pieces: sum(coder.automaton.get(p, (0, 0, float("-inf")))[2] for p in pieces)
    for _ in range(200):
        part = " " + "".join(r.choice("aeinorstlh") for _ in range(r.randrange(1, 9)))
        found = [coder.texts[i].decode().replace(" ", "▁") for i in coder.encode(part[1:])]
        assert "".join(found) == part.replace(" ", "▁")
        assert score(found) == pytest.approx(max(map(score, segmentations(part.replace(" ", "▁")))))


def test_long_parts_are_not_remembered(coder):
    before = coder._remembered.cache_info().currsize
    text = "汉字" * 5000
    assert coder.decode(coder.encode(text)) == text
    assert coder._remembered.cache_info().currsize == before
