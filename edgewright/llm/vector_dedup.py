"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors again and again at the median of their projection on a random direction.
Vectors near the split go to both sides, so close vectors are rarely parted, and several trees make
up for those that are. All vectors in the same leaf are compared by cosine in double precision. A node
that no direction splits well is one tight cluster and stays whole.

Trees grow in rounds. In each, every node that is still too large gets its next few levels, with medians
from a bounded sample of that node alone. Leaves thus keep their size however many vectors there are,
and the number of rounds grows with the logarithm of that. A tight cluster is cut into blocks, and every
pair of blocks is compared apart.

Two vectors may meet in several trees. Their link counts in the first leaf that they share, so a
leaf reports one row for each of its vectors, not its pairs.

Vectors are linked only if their labels are equal and not NULL. A vector that is NULL, zero or holds
a NULL, NaN or infinite component is linked to none. Equal vectors are compared once and counted. Ids
should be unique: vectors that share one share their links. Rows with a NULL id aren't counted as links;
they get the links and component of the vectors that equal theirs. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.llm.tables import read, saved
from edgewright.llm.text_dedup import shared_counts
from edgewright.operators.components import connected_components

COSINE = 0.98
TREES = 6
LEAF_ROWS = 2048  # a larger node is split, or cut into blocks of this size if it is a tight cluster
LEVELS = 6  # that a node gets in a round
SAMPLE = 4096  # vectors of a node that its next levels are fitted on
TRIES = 4  # directions tried before a node counts as one cluster
# Half the width of the overlap, in standard deviations of the difference between the projections
# of two vectors that are just linked.
SPILL = 0.5
BROADCAST_NODES = 50_000  # about 30 MB of splits; more are joined by shuffling
NODE = ["label", "tree", "leaf"]
_SMALL, _WHOLE = 0, -1  # instead of the number of a direction


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _points(vectors: pd.Series) -> np.ndarray:
    return unit(np.array(vectors.tolist(), dtype=float))


def _along(points: np.ndarray, tree: int, leaf: int, number: int) -> np.ndarray:
    """Projection on one of the random directions of a node, the same on every executor."""
    seed = [tree, leaf % 2**32, leaf >> 32, number]
    direction = np.random.RandomState(seed).standard_normal(points.shape[1])
    return points @ (direction / np.linalg.norm(direction))


def _spill(points: np.ndarray) -> float:
    return SPILL * np.sqrt(2 * (1 - COSINE) / points.shape[1])


def grow(points: np.ndarray, tree: int, leaf: int, rows: float) -> np.ndarray:
    """The next levels below a node, down to nodes of at most ``rows`` of these ``points``.

    Column ``n`` holds the number of the direction and the median of node ``n``; those below it are
    ``2 * n`` and ``2 * n + 1``.
    """
    splits = np.zeros((2, 2**LEVELS), dtype=np.float32)
    nodes, spill = {1: np.arange(len(points))}, _spill(points)
    for node in range(1, 2**LEVELS):
        own = nodes.pop(node, None)
        if own is None or len(own) <= rows:
            continue
        splits[0, node] = _WHOLE
        for number in range(1, TRIES + 1):
            along = _along(points[own], tree, _below(leaf, node), number)
            middle = np.float32(np.median(along))
            if max((along <= middle + spill).sum(), (along >= middle - spill).sum()) <= 0.75 * len(own):
                splits[:, node] = number, middle
                nodes[2 * node], nodes[2 * node + 1] = own[along <= middle], own[along > middle]
                break
    return splits


def _below(leaf: int, node: int) -> int:
    """Number in the whole tree of a node below ``leaf``."""
    depth = node.bit_length() - 1
    return (leaf << depth) + node - (1 << depth)


def leaves(splits: np.ndarray, points: np.ndarray, tree: int, leaf: int) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Each node that ``points`` reach, whether it is one tight cluster, and the rows that reach it."""
    waiting, spill = [(1, np.arange(len(points)))], _spill(points)
    while waiting:
        node, own = waiting.pop()
        number = int(splits[0, node]) if node < splits.shape[1] else _SMALL
        if number in (_SMALL, _WHOLE):
            yield _below(leaf, node), number == _WHOLE, own
            continue
        along, middle = _along(points[own], tree, _below(leaf, node), number), splits[1, node]
        sides = own[along <= middle + spill], own[along >= middle - spill]
        waiting += [(2 * node + high, side) for high, side in enumerate(sides) if len(side)]


def split_nodes(rows: DataFrame, large: DataFrame, nodes: int) -> DataFrame:
    """Send the vectors of ``large`` nodes (with their number of ``rows``) to the nodes below."""
    def fit(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        share = len(sample) / max(len(sample), sample["rows"].iloc[0])
        splits = grow(_points(sample.sort_values("vec_id")["embedding"]), key[1], key[2], LEAF_ROWS / 2 * share)
        return pd.DataFrame([(*key, splits.tobytes())], columns=[*NODE, "splits"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, tree, leaf), own in batch.groupby(NODE, sort=False):
                splits = np.frombuffer(own["splits"].iloc[0], np.float32).reshape(2, -1)
                for below, whole, reached in leaves(splits, _points(own["embedding"]), int(tree), int(leaf)):
                    yield pd.DataFrame({"vec_id": own["vec_id"].to_numpy()[reached], "label": label, "tree": tree,
                                        "leaf": below, "whole": whole})

    def of(nodes_table: DataFrame) -> DataFrame:
        return rows.drop("whole").join(F.broadcast(nodes_table) if nodes <= BROADCAST_NODES else nodes_table, NODE)

    draw = F.pmod(F.xxhash64("embedding", "tree", "leaf"), F.lit(2**40)) / 2**40
    splits = saved(of(large).where(draw < SAMPLE / F.col("rows")).groupBy(*NODE)
                   .applyInPandas(fit, "label int, tree int, leaf long, splits binary"), "splits")
    return of(splits).mapInPandas(send, "vec_id long, label int, tree int, leaf long, whole boolean")


def leaf_places(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and its ``places``: the leaves that it reaches and the number of blocks of each."""
    embeddings = vectors.select("vec_id", "label", "embedding")
    rows = embeddings.select("*", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"),
                             F.lit(1).cast("long").alias("leaf"), F.lit(False).alias("whole"))
    done = []
    while True:
        sizes = saved(rows.groupBy(*NODE).agg(F.count("*").alias("rows"), F.first("whole").alias("ends"))
                      .withColumn("ends", F.col("ends") | (F.col("rows") <= LEAF_ROWS)), "node-sizes")
        blocks = F.ceil(F.col("rows") / LEAF_ROWS).cast("int").alias("blocks")
        done.append(rows.join(sizes.where("ends"), NODE).select("vec_id", F.struct("tree", "leaf", blocks).alias("place")))
        large = sizes.where("not ends").drop("ends")
        nodes = large.count()
        if not nodes:
            return reduce(DataFrame.union, done).groupBy("vec_id").agg(F.collect_list("place").alias("places"))
        narrow = saved(split_nodes(rows, large, nodes), "split-nodes")
        rows = narrow.join(embeddings, ["vec_id", "label"])


def leaf_links(points: np.ndarray, copies: np.ndarray, met: list[np.ndarray], left: np.ndarray,
               right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each point, and a point that stands for all those that its links lead to.

    Points at ``left`` are compared with those at ``right``, or with each other if both are the same.
    Points that share a number in ``met`` have met before; their links aren't counted again.
    """
    near = points[left] @ points[right].T >= COSINE
    if left is right:
        near = np.triu(near, 1)
    links, root = np.zeros(len(points), dtype=np.int64), np.arange(len(points))
    rows, columns = near.any(axis=1), near.any(axis=0)
    left, right, near = left[rows], right[columns], near[rows][:, columns]
    if len(left):
        for own, others in zip(left, near):
            reached = root[right[others]]
            if (reached != root[own]).any():
                root[np.isin(root, reached)] = root[own]
        new = (near & (shared_counts(met, left, right) == 0)).astype(float)
        links[left] += (new @ copies[right]).astype(np.int64)
        links[right] += (copies[left] @ new).astype(np.int64)
    return links, root


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """Per leaf and linked vector: ``vec_id``, its new ``links`` there and a ``fellow`` of its component.

    ``vectors`` are distinct and have their number of ``copies``.
    """
    def compare(key: tuple, leaf: pd.DataFrame) -> pd.DataFrame:
        _, tree, number, low, high = key
        leaf, here = leaf.sort_values("vec_id"), number * TREES + tree
        ids, blocks = leaf["vec_id"].to_numpy(), leaf["block"].to_numpy()
        left = np.flatnonzero(blocks == low)
        right = left if low == high else np.flatnonzero(blocks == high)
        met = [places[places < here] for places in leaf["met"]]
        links, root = leaf_links(_points(leaf["embedding"]), leaf["copies"].to_numpy(float), met, left, right)
        found = pd.DataFrame({"vec_id": ids, "links": links, "fellow": ids[root]})
        return found[(links > 0) | (np.bincount(root, minlength=len(root))[root] > 1)]

    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    met = F.transform("places", lambda place: place["leaf"] * TREES + place["tree"])
    placed = (vectors.join(saved(leaf_places(vectors), "leaf-places"), "vec_id")
              .select("vec_id", "label", "embedding", "copies", met.alias("met"), F.explode("places").alias("place"))
              .select("*", "place.*").drop("place").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return placed.groupBy(*NODE, "low", "high").applyInPandas(compare, "vec_id long, links long, fellow long")


def _distinct(vectors: DataFrame) -> DataFrame:
    """Usable vectors once each: least ``vec_id``, number of ``copies``, ``label``, ``embedding``."""
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    return (vectors.where("vec_id is not null").where(usable).groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))


def vector_components(vectors: DataFrame) -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` (least id reachable) and ``kept``."""
    distinct = saved(_distinct(vectors), "distinct-vectors")
    found = saved(linked_vectors(distinct), "linked-vectors")
    linked = found.groupBy("vec_id").agg(F.sum("links").alias("linked"))
    reached = connected_components(found, "vec_id", "fellow").withColumnRenamed("node", "vec_id")
    groups = (distinct.join(linked, "vec_id", "left").join(reached, "vec_id", "left")
              .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    return (vectors.select("vec_id", "label", "embedding").join(groups, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Links and component of every embedding of the corpus."""
    return vector_components(read(spark, corpus_dir, "embeddings"))
