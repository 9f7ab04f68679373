"""Communities: groups of nodes with many links among themselves, by the moves of the Louvain method.

Every node starts alone. In each round nodes move to the neighbouring community that raises modularity
the most. As all of them move at once, a round lets half of the communities, drawn anew, only give nodes
and the other half only take them; so two nodes never swap places. When moves no longer help, each
community becomes one node of a smaller graph, and the rounds go on there.

A round is made of joins and aggregations with partial sums, so no node's neighbours are gathered in
one place; only two totals of a round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewright.session import run_folder
from edgewright.sources import stages as S

ROUND_GAIN = 0.005  # a round that raises modularity by less counts as one without progress
PATIENCE = 2  # rounds without progress before the graph is made smaller
LEVEL_GAIN = 0.001  # the end, once a smaller graph raises modularity by less


def moves(links: DataFrame, state: DataFrame, weight: float, draw: int) -> DataFrame:
    """For each node its ``community``, links into it, the community's degree, and where the node goes ``next``.

    ``links`` has each link between different nodes in both directions (``node``, ``other``, ``n``),
    ``state`` each ``node`` with ``degree`` and ``community``; ``weight`` is the number of all links.
    """
    totals = state.groupBy("community").agg(F.sum("degree").alias("total"))
    near = (links.join(state.select(F.col("node").alias("other"), "community"), "other").select("node", "community", "n")
            .union(state.select("node", "community", F.lit(0).cast("long")))
            .groupBy("node", "community").agg(F.sum("n").alias("n")))
    stays = F.col("community") == F.col("own")

    def takes(community: str) -> F.Column:
        return F.pmod(F.xxhash64(F.lit(draw), community), F.lit(2)) == 1

    others = F.col("total") - F.when(stays, F.col("degree")).otherwise(0)
    options = (near.join(state.withColumnRenamed("community", "own"), "node").join(totals, "community")
               .where(stays | (takes("community") & ~takes("own")))
               .withColumn("gain", F.col("n") - F.col("degree") * others / (2 * weight)))
    return (options.groupBy("node", "degree", F.col("own").alias("community"))
            .agg(F.max(F.when(stays, F.col("n"))).alias("inner"), F.max(F.when(stays, F.col("total"))).alias("total"),
                 F.max(F.struct("gain", stays.alias("stays"), F.col("community").alias("next"))).alias("best"))
            .select("node", "degree", "community", "inner", "total", "best.next"))


def communities(nodes: DataFrame, edges: DataFrame, start: str, end: str) -> DataFrame:
    """``id`` and ``community_id``, the smallest id of its community, for every node.

    ``nodes`` has distinct ids in ``id``, and both ends of every edge are among them. Edges have no
    direction; parallel edges and self-links count. A node without links to others is alone.
    """
    spark, folder = nodes.sparkSession, run_folder(nodes.sparkSession, "communities")

    def kept(df: DataFrame, name: str) -> DataFrame:
        S.save_stage(df, f"{folder}/{name}")
        return S.load_stage(spark, f"{folder}/{name}")

    def summed(pairs: DataFrame, name: str) -> DataFrame:
        return kept(pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .agg(F.sum("n").alias("n")), name)

    graph = summed(edges.select(F.col(start).alias("a"), F.col(end).alias("b"), F.lit(1).cast("long").alias("n")), "graph")
    member = nodes.select("id", F.col("id").alias("community"))
    weight, loops = graph.agg(F.sum("n"), F.coalesce(F.sum(F.when(F.col("a") == F.col("b"), F.col("n"))), F.lit(0))).first()
    reached, level, draw = float("-inf"), 0, 0
    while weight:
        ends = graph.select(F.col("a").alias("node"), "n").union(graph.select("b", "n"))
        state = kept(ends.groupBy("node").agg(F.sum("n").alias("degree")).withColumn("community", F.col("node")),
                     f"nodes-{level}")
        apart = graph.where("a != b")
        links = apart.toDF("node", "other", "n").union(apart.select("b", "a", "n"))
        best, best_state, first, idle = float("-inf"), state, None, 0
        while idle < PATIENCE:
            moved = kept(moves(links, state, weight, draw), f"round-{draw}")
            inner, squares = moved.agg(F.sum("inner"), F.sum(F.col("degree").cast("double") * F.col("total"))).first()
            modularity = (inner / 2 + loops) / weight - squares / (2 * weight) ** 2
            first = modularity if first is None else first
            idle = 0 if modularity > best + ROUND_GAIN else idle + 1
            if modularity > best:
                best, best_state = modularity, state
            state = moved.select("node", "degree", F.col("next").alias("community"))
            draw += 1
        found = best_state.select("node", F.col("community").alias("into"))
        member = kept(member.join(found, F.col("community") == F.col("node"), "left")
                      .select("id", F.coalesce("into", "community").alias("community")), f"member-{level}")
        if best < max(reached, first) + LEVEL_GAIN:
            break
        reached, level = best, level + 1
        graph = summed(graph.join(found.toDF("a", "into_a"), "a").join(found.toDF("b", "into_b"), "b")
                       .select(F.col("into_a").alias("a"), F.col("into_b").alias("b"), "n"), f"graph-{level}")
        loops = graph.where("a = b").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = member.groupBy("community").agg(F.min("id").alias("community_id"))
    return member.join(least, "community").select("id", "community_id")
