"""PageRank: the share of time that a random reader of the graph spends at each node.

The reader follows an edge with probability ``damping``, else jumps to any node; from a node without
outgoing edges every step is a jump. One round is a join and an aggregation with partial sums, so a
hub's edges are never gathered in one place; only three totals of a round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewright.session import run_folder
from edgewright.sources import stages as S


def pagerank(nodes: DataFrame, edges: DataFrame, start: str, end: str, damping: float = 0.85,
             tolerance: float = 0.001) -> DataFrame:
    """``id`` and ``importance`` of every node; the values add up to 1.

    ``nodes`` has distinct ids in ``id``, and both ends of every edge are among them. Parallel edges
    and self-links count. Rounds go on until no value is further than the share ``tolerance`` from the
    exact one. That holds once no node changes by more than ``tolerance`` times what jumps alone give
    it: raising all values by that share then gives an upper bound of the solution, lowering them a
    lower one.
    """
    spark = nodes.sparkSession
    folder = run_folder(spark, "pagerank")

    def kept(df: DataFrame, name: str) -> DataFrame:
        S.save_stage(df, f"{folder}/{name}")
        return S.load_stage(spark, f"{folder}/{name}")

    parallel = edges.groupBy(F.col(start).alias("start"), F.col(end).alias("end")).agg(F.count("*").alias("n"))
    parallel = kept(parallel, "links")
    leaving = parallel.groupBy("start").agg(F.sum("n").alias("leaving"))
    links = kept(parallel.join(leaving, "start").select("start", "end", (F.col("n") / F.col("leaving")).alias("part")),
                 "weighted-links")
    nodes = kept(nodes.select("id"), "nodes")
    count = nodes.count()
    ranks = nodes.withColumn("importance", F.lit(1.0 / max(count, 1)))
    jump = (1 - damping) / max(count, 1)
    change, rounds = float("inf"), 0
    while count and change > tolerance * jump:
        gained = (links.join(ranks, F.col("start") == F.col("id")).groupBy("end")
                  .agg(F.sum(F.col("importance") * F.col("part")).alias("gained")))
        state = kept(ranks.join(gained, F.col("id") == F.col("end"), "left").select(
            "id", F.col("importance").alias("before"), F.coalesce("gained", F.lit(0.0)).alias("gained")),
            f"round-{rounds}")
        followed = damping * F.col("gained")
        total, most, least = state.agg(F.sum("gained"), F.max(followed - F.col("before")),
                                       F.min(followed - F.col("before"))).first()
        # What no edge carried on was at nodes without outgoing edges, and is spread over all nodes.
        same_for_all = jump + damping * (1 - total) / count
        change = max(abs(most + same_for_all), abs(least + same_for_all))
        ranks = state.select("id", (followed + same_for_all).alias("importance"))
        rounds += 1
    return ranks
