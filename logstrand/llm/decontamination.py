"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Items are short and documents long, so their resemblance says nothing; what counts is the
share of an item's 5-word shingles that a document holds. Each item is represented by its
smallest shingle hashes, a uniform sample of its shingles. How many are taken depends on the
item's size class: up to ``MAX_PROBES / (1 - threshold)`` shingles it is one more than the
item may lack, so a document at the threshold holds at least one of them for certain. Larger
items use ``MAX_PROBES`` and are missed with a probability below 1e-11. Documents that hold a
probe are then checked against all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.llm.columns import shingle_hashes
from logstrand.llm.tables import stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MAX_PROBES = 16


def shingles(text: Column) -> Column:
    """The distinct 5-word shingles of a text's lower-case letters and digits, as hashes."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{M}\\p{N}]+"), lambda w: w != "")
    return F.array_distinct(shingle_hashes(words, SHINGLE_WORDS))


def probes(items: DataFrame, threshold: float) -> DataFrame:
    """The smallest hashes of each item, as many as its size class needs."""
    needed = F.least(F.floor(F.size("shingles") * F.lit(1 - threshold) + 1e-9).cast("int") + 1, F.lit(MAX_PROBES))
    return items.select("item_id", F.explode(F.slice(F.sort_array("shingles"), F.lit(1), needed)).alias("h"))


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds ``threshold`` or more.

    Returns ``id_col``, item_id, n_shingles (of the item), n_found and containment. Texts of
    fewer than five words have no shingles: they hold nothing and are found nowhere. Rows
    without an id are left out; repeated rows of one id count as one text.
    """
    items = stored(
        benchmark.where(F.col("item_id").isNotNull())
        .select("item_id", shingles(F.col("text")).alias("shingles"))
        .where(F.size("shingles") > 0),
        "benchmark-shingles",
    )
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    held = texts.select("doc_id", F.explode(shingles(F.col("text"))).alias("h"))
    candidates = stored(
        held.join(probes(items, threshold), "h").select("doc_id", "item_id").distinct(), "containment-candidates"
    )
    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    parts = items.select("item_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("h"))
    found = (
        suspects.select("doc_id", F.explode(shingles(F.col("text"))).alias("h"))
        .join(parts, "h")
        .distinct()
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .where(F.col("n_found") >= F.col("n_shingles") * F.lit(threshold) - 1e-9)
    )
    return found.join(candidates, ["doc_id", "item_id"], "left_semi").select(
        F.col("doc_id").alias(id_col),
        "item_id",
        "n_shingles",
        "n_found",
        (F.col("n_found") / F.col("n_shingles")).alias("containment"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold benchmark items, one row per document and item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return contained_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
