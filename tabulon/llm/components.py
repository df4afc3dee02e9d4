"""Connected components of a large graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """(node, root): the smallest id reachable from every node that has a link.

    ``links`` has columns a and b.  Each round hangs all neighbours of a node below its
    smallest neighbour, first the larger ones and then the smaller ones, until every link
    points at a root; the number of rounds grows with the logarithm of the longest path.
    Minima are grouped with partial aggregation and joined back, so a node with very many
    neighbours is not gathered in one task, and each round is a written table.
    """
    pairs = stored(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), job)
    while True:
        both = pairs.union(pairs.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (both.filter("other > node").join(least, "node")
                 .select(F.col("other").alias("node"), F.col("low").alias("root")))
        large = large.filter("node != root").distinct()
        lows = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lows, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .union(lows).filter("node != root").distinct())
        after = stored(small, job)
        state = [F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))]
        if pairs.agg(*state).first() == after.agg(*state).first():
            return after
        pairs = after
