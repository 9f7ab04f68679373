"""Connected components of a graph given as a table of links.

Links are rewritten until every node points straight at the smallest node of its component. One
round has two steps: each node hands its smallest neighbour to all larger neighbours, then to all
smaller ones. Every step is an aggregation and a join, so no node's neighbours are ever gathered in
one place, and the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewright.session import checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, wherever the two differ.

    Links have no direction; repeated links, self-links and NULL ends change nothing.
    """
    checkpoint_dir(links.sparkSession)
    stars = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low")).distinct().checkpoint())
    before = None
    while True:
        both = stars.select("node", "low").union(stars.select(F.col("low"), F.col("node")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        larger = (both.where("low > node").join(least, "node")
                  .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct())
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node")
        stars = (smaller.where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .union(least.select("node", F.col("least").alias("low"))).distinct().checkpoint())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select("node", F.col("low").alias("component"))
        before = now
