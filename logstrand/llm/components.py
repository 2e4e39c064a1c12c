"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrand.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches, as columns node and component.

    ``edges`` has columns a and b. Rounds of large-star and small-star steps hang every node
    onto the smallest neighbour until nothing changes; the number of rounds grows with the
    logarithm of the graph's size, and no step gathers a component in one place.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    now = stored(edges.where("a <> b").select(high.alias("node"), low.alias("near")).distinct(), "edges")
    state = None
    while True:
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if summary == state or summary[0] == 0:
            return now.select("node", F.col("near").alias("component"))
        state = summary
        both = now.union(now.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        large = large.distinct()
        nearest = large.groupBy("node").agg(F.min("near").alias("least"))
        moved = large.join(nearest, "node").where("near <> least").select(F.col("near").alias("node"), "least")
        now = stored(moved.union(nearest).distinct().select("node", F.col("least").alias("near")), "edges")
