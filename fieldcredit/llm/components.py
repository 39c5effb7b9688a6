"""Connected components of a graph that only tables hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_files import kept


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it can reach.

    Each round links a node's larger neighbours to its smallest one, then its smaller ones, until
    nothing changes; paths shrink by a factor each round. Only links are shuffled, and each round
    is written, so that lineage stays short and no executor's loss repeats earlier rounds.
    """

    def starred(links: DataFrame, larger: bool) -> DataFrame:
        """Every node's neighbours on one side (and the node, for the smaller side) linked to the smallest."""
        if larger:
            sides = links.select("a", "b").union(links.select("b", "a")).toDF("u", "v")
            least = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
            found = sides.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            sides = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
            least = sides.groupBy("u").agg(F.min("v").alias("m"))
            found = sides.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
        return found.where("a <> b").distinct()

    links = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                 f"{folder}/round-0")
    state, number = None, 0
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, number = now, number + 1
        links = kept(starred(starred(links, True), False), f"{folder}/round-{number}")
