"""Connected components of a graph of any size, given as pairs of node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.session import shared_root


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node it knows."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    joined = both.join(least, "a").where("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns of one type).

    ``root`` is the smallest node of the component. Links from a node to itself and
    nulls are ignored. Alternates the two star operations until nothing changes;
    each round is checkpointed, so a lost executor costs one round at most.
    """
    shared_root(links.sparkSession)
    links = links.toDF("a", "b").where("a != b").distinct().checkpoint()
    state = None
    while True:
        row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or not row[0]:
            return links.toDF("node", "root").union(links.select("b", "b")).distinct()
        state = tuple(row)
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()
