"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm._tables import free_shuffles, stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of every node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``. Returns ``node`` and
    ``root``; a component's root is listed too. Alternates large-star and
    small-star steps, which turn every component into a star in a number of
    passes that grows with the logarithm of its size; no node's neighbours are
    gathered in one place, only their minimum is taken.
    """
    # The first small-star step leaves few of the many links among close groups.
    links = stored(_small_star(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    state = _state(links)
    while state[0]:
        free_shuffles(links.sparkSession)
        links = stored(_small_star(_large_star(links)))
        now = _state(links)
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return (row[0], row[1]) if row else (0, 0)


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).where("a <> b").distinct()
