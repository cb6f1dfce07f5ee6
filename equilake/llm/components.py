"""Connected components of a graph given as links, by contraction into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.session import cut_lineage


def _pointed(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of every node at the smallest of them: the larger neighbours, or the smaller ones and the node."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least.withColumn("least", F.least("a", "least")), "a")
    if larger:
        return joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(joined.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Name every linked node by the smallest node it is connected to.

    ``links`` has the nodes ``a`` and ``b``; direction, repeats and links of a node to itself
    don't matter. Returns ``node, component``, without the smallest nodes themselves. Links
    stay distributed: each round writes them, and rounds grow with the logarithm of the
    longest path.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, links = None, cut_lineage(ordered.filter("a > b").distinct())
    while True:
        links = _pointed(_pointed(links, larger=True), larger=False)
        links = cut_lineage(links.filter("a > b").distinct())
        after = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = after
