"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.sources.scratch import materialize

#: A link table of up to so many rows may be broadcast; a longer one is always shuffled.
FEW_LINKS = 100_000


def shuffled(frame: DataFrame) -> DataFrame:
    """The rows, never broadcast in a join.

    Spark plans by the size of the files, and sorted or repeated numbers take a small part of
    the room there that they take in memory. Millions of rows would pass through the driver.
    """
    return frame.hint("merge")


def _large_star(edges: DataFrame, few: bool) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it touches."""
    both = edges.union(edges.select("parent", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    least = least if few else shuffled(least)
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("parent")).distinct()


def _small_star(edges: DataFrame, few: bool) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    siblings = edges.join(least if few else shuffled(least), "node").where("parent > least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return siblings.union(least.toDF("node", "parent")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """node, component: each linked node with the smallest node of its component.

    Alternating large-star and small-star steps turn every component into a star
    around its smallest node. The number of steps grows with the logarithm of the
    longest chain; each shuffles at most one row per edge and combines the
    minimum of a much-linked node before the shuffle. Steps go on until nothing
    changes. Rows with a NULL end or with equal ends link nothing, and nodes
    without a link are not returned.
    """
    a, b = F.col(left), F.col(right)
    stars = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct()
    stars, before = materialize(stars, "edges"), None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == before:
            roots = stars.select(F.col("parent").alias("node"), "parent").distinct()
            return stars.union(roots).toDF("node", "component")
        before, few = now, now[0] <= FEW_LINKS
        stars = materialize(_small_star(_large_star(stars, few), few), "edges")
