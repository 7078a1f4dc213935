"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: ``node`` and ``component``, the smallest node it can reach.

    ``links`` has the integer columns a and b; order, repeats and links from a
    node to itself don't matter. Each round first ties every node's larger
    neighbours to the smallest node around it, then does the same among its
    smaller neighbours, which ends in stars around the smallest nodes after a
    number of rounds logarithmic in the longest path. Only minima are
    aggregated and joined back, so a node with very many links is no problem.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.filter("a <> b").select(high, low).distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(near, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(near, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionAll(near.withColumnRenamed("m", "b")).distinct(), "links")
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
