"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is its smallest node.

    Large-star and small-star steps alternate: every node hangs its larger
    neighbours, then its smaller ones, under its smallest neighbour.  Both
    keep components together, and the links shrink to one star per component
    after a number of rounds that is logarithmic in the number of nodes.
    Smallest neighbours are combined before the shuffle and joined back, so
    no node's links ever have to meet in one task.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = around.join(least, "a")
        hung = hung.where("b > a") if larger else hung
        made = hung.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            made = made.union(least.select("a", F.col("m").alias("b")))
        return made.where("a != b").distinct()

    edges = stored(links.select("a", "b").where("a != b").distinct())
    state = None
    while True:
        edges = stored(star(star(edges, larger=True), larger=False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
