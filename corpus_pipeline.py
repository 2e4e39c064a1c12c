"""Clean a corpus of documents for training and encode it.

Each stage works on what the one before kept. ``run`` writes every stage's result in the
shared folder and goes on from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.llm import decontamination, near_duplicates, pieces, quality_classifier, secrets
from logstrand.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    trees = quality_classifier.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_classifier.score_documents(docs, trees, score_col="_quality")
    return scored.where(F.col("_quality") >= quality_classifier.GOOD).drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of it.

    Rows without an id stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_or(F.expr("doc_id = component_id")).alias("stays"))
    # Only rows of repeated ids are compared, so all other texts stay out of the shuffle.
    apart = stored(ids.where("n > 1 or not stays").select("doc_id", "stays"), "corpus-copies")
    once = docs.join(apart.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(apart.where("stays").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return once.unionByName(repeated.dropDuplicates(["doc_id"]))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = decontamination.contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; ``n_chars`` follows the new text."""
    found = secrets.find_secrets(docs, spans_col="_spans")
    found = found.withColumn("text", secrets.redact(F.col("text"), F.col("_spans")))
    length = F.when(F.size("_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece pieces of every document that is left."""
    return pieces.encode_and_decode(docs, pieces.read_model())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
