"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two long columns, ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node of a link with two different ends. Each pass
    hangs nodes on the smallest node next to them, first for larger neighbours
    and then for smaller ones; the number of passes grows with the logarithm
    of the longest path. Nothing but a count comes to the driver.
    """
    def kept(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").distinct()

    edges = materialize(kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = kept(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = joined.select("a", F.col("least").alias("b")).unionByName(
            joined.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = materialize(kept(small))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
