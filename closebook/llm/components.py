"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.lineage import reliable_checkpoint


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows (a large star)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (a small star)."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest.select("a", F.col("m").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row per linked node: ``node`` and ``component``, its smallest member.

    Each step is two aggregations and joins over the links; the number of
    steps grows with the logarithm of the longest chain. Smallest neighbours
    are aggregated before they are joined, so a node with very many links
    makes no large group. Every step is written to the checkpoint folder.
    """
    current = reliable_checkpoint(links.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = reliable_checkpoint(_among_smaller(_towards_smallest(current).distinct()).distinct())
