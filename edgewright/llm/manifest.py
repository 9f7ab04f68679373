"""A hash tree over a corpus: one root digest, and a proof that a document belongs to it.

Every document is a leaf. Sixteen consecutive digests are hashed into one, again and again, first in
each source by document id, then over the roots of all sources. A document's proof are the digests
hashed together with its own on the way up: whoever has the root can check a document with the
proof alone.

A tree is stored as subtrees of up to 4096 leaves. The roots of these subtrees are the leaves of the next
round, until one is left. A subtree lies in one array in van Emde Boas order: it is split at half its
height, the upper part is stored first and the lower parts after it, each split in the same way. So a
path from leaf to root touches few stretches of the array, however large a cache line or a disk page is.

NULL fields, texts and sources are hashed as such; the NULL source comes first, and so do documents
without an id. Documents that share an id are ordered by their digest, and equal rows are leaves each.
Further columns are ignored. An empty table has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewright.llm.tables import read, saved

FAN_OUT = 16
LEVELS = 4  # of a stored subtree, leaves included: up to 4096 leaves
DIGEST = 64  # characters
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PATH = "array<struct<left: string, right: string>>"


def nodes_in(levels: int) -> int:
    """Number of nodes of a full tree."""
    return (FAN_OUT**levels - 1) // (FAN_OUT - 1)


def address(levels: int, depth: int, at: np.ndarray) -> np.ndarray:
    """Where the nodes number ``at`` of a depth lie in the van Emde Boas order of a full tree."""
    if levels == 1:
        return np.zeros_like(at)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, at)
    below = FAN_OUT ** (depth - upper)  # nodes of this depth in each lower tree
    return nodes_in(upper) + at // below * nodes_in(levels - upper) + address(levels - upper, depth - upper, at % below)


@lru_cache
def places(levels: int, depth: int) -> np.ndarray:
    return address(levels, depth, np.arange(FAN_OUT**depth))


def hashed(text: bytes) -> bytes:
    return sha256(text).hexdigest().encode()


def subtree(leaves: Sequence[str], levels: int) -> bytes:
    """All nodes above some leaves, and the leaves, at their addresses. Missing nodes are zeros."""
    nodes = np.zeros(nodes_in(levels), dtype=f"S{DIGEST}")
    row = np.array(leaves, dtype=nodes.dtype)
    nodes[places(levels, levels - 1)[:len(row)]] = row
    for depth in range(levels - 2, -1, -1):
        row = np.array([hashed(row[start:start + FAN_OUT].tobytes()) for start in range(0, len(row), FAN_OUT)])
        nodes[places(levels, depth)[:len(row)]] = row
    return nodes.tobytes()


def siblings(nodes: bytes, levels: int, leaves: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf, the digests left and right of its own on each level up to the subtree's root."""
    stored, runs = np.frombuffer(nodes, dtype=f"S{DIGEST}"), []
    for depth in range(levels - 1, 0, -1):
        row = stored[places(levels, depth)].reshape(-1, FAN_OUT).tolist()
        runs.append([b"".join(run).decode() for run in row[:-(-leaves // FAN_OUT ** (levels - depth))]])
    for at in range(leaves):
        path = []
        for run in runs:
            at, own = divmod(at, FAN_OUT)
            path.append((run[at][:own * DIGEST], run[at][(own + 1) * DIGEST:]))
        yield path


def folded(leaf: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in path:
        leaf = sha256(f"{left}{leaf}{right}".encode()).hexdigest()
    return leaf


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document; each field counts with its length, so none can run into the next."""
    fields = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(field).cast("string"), F.lit(":"), field), F.lit("-"))
                             for field in fields)), 256)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, from 0, and the ``size`` of the tree.

    Rows are sorted in ranges, so a large tree is spread over many tasks. Only the number of rows
    of a tree in each range is needed to count on from there. Equal rows may be numbered in any order.
    """
    keys = ["tree", *order, F.monotonically_increasing_id()]
    ranged = saved(rows.repartitionByRange(*keys).sortWithinPartitions("tree", *order)
                   .withColumn("row", F.monotonically_increasing_id()), "sorted-leaves")
    task = F.shiftright("row", 33)  # the upper bits of the id
    tree = Window.partitionBy("tree")
    spans = (ranged.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
             .select("tree", "task", (F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"),
                     F.sum("rows").over(tree).alias("size")))
    return (ranged.withColumn("task", task).join(spans, ["tree", "task"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("task", "row", "shift"))


@F.pandas_udf(T.BinaryType())
def stored_subtrees(leaves: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([subtree(*row) for row in zip(leaves, levels)])


def rounds(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The stored subtrees of all trees, of so many ``levels`` at most, lowest round first.

    ``leaves`` has ``tree``, ``place``, ``size``, ``leaf`` and further columns, which are stored in
    ``leaves`` beside the ``nodes`` of each ``block``. A tree that fits in one block is ``finished``.
    """
    found, capacity = [], FAN_OUT ** (levels - 1)
    needed = F.coalesce(*(F.when(F.col("size") <= FAN_OUT ** (own - 1), own) for own in range(1, levels)), F.lit(levels))
    while True:
        own = F.sort_array(F.collect_list(F.struct("place", *(name for name in leaves.columns if name not in ("tree", "place", "size")))))
        blocks = (leaves.groupBy("tree", F.floor(F.col("place") / capacity).alias("block"), "size").agg(own.alias("leaves"))
                  .withColumns({"levels": needed, "finished": F.col("size") <= capacity})
                  .withColumn("nodes", stored_subtrees("leaves.leaf", "levels")))
        found.append(saved(blocks, "subtrees"))
        unfinished = found[-1].where("not finished")
        if unfinished.isEmpty():
            return found
        leaves = unfinished.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / capacity).alias("size"),
                                   _root().alias("leaf"))


def _root() -> Column:
    return F.substring("nodes", 1, DIGEST).cast("string")  # the root's address is 0


def leaf_paths(blocks: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``leaf``, ``top`` and ``path`` of each leaf of subtrees with their own ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = siblings(row["nodes"], row["levels"], len(row["leaf"]))
                above = [(step["left"], step["right"]) for step in row["path"]]
                yield pa.RecordBatch.from_pylist([
                    {"tree": row["tree"], "place": place, "leaf": leaf, "top": row["top"],
                     "path": [{"left": left, "right": right} for left, right in [*own, *above]]}
                    for place, leaf, own in zip(row["place"], row["leaf"], found)], schema)

    steps = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("leaf", pa.string()), ("top", pa.string()), ("path", steps)])
    return (blocks.select("tree", "levels", "leaves.place", "leaves.leaf", "nodes", "top", "path")
            .mapInArrow(run, f"tree string, place long, leaf string, top string, path {PATH}"))


def with_paths(found: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest subtrees with the ``path`` from their root up, and the ``top`` of their tree.

    ``tops`` has ``tree``, ``top`` and the ``path`` above the tree's own root.
    """
    above = None
    for blocks in reversed(found):
        ended = blocks.where("finished").join(tops, "tree")
        if above is not None:
            paths = leaf_paths(above).select("tree", F.col("place").alias("block"), "top", "path")
            ended = ended.unionByName(blocks.where("not finished").join(paths, ["tree", "block"]))
        above = ended
    return above


def proofs(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the tree of all documents and check each one's proof.

    ``docs`` has ``doc_id``, ``source``, ``leaf`` and ``claimed``, the digest of the document as it is now,
    or NULL if it was not changed. The result has ``doc_id``, ``leaf``, the ``subroot`` of its source, the
    ``root``, the digest ``proof_sha256`` of the proof, the ``folded_root`` that follows from the claimed
    leaf and the proof, and whether that ``verified`` the document.
    """
    schema = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    # An order that has the NULL source first and needs no joins on NULL.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = saved(docs.select(tree.alias("tree"), "doc_id", "leaf", "claimed"), "leaves")
    sources = rounds(numbered(leaves, ["doc_id", "leaf"]), levels)
    subroots = None
    for blocks in sources:
        own = blocks.where("finished").select(F.lit("").alias("tree"), F.col("tree").alias("source"), _root().alias("leaf"))
        subroots = own if subroots is None else subroots.union(own)
    corpus = rounds(numbered(subroots, ["source"]), levels)
    top = corpus[-1].select(_root().alias("root")).first()
    if top is None:
        return docs.sparkSession.createDataFrame([], schema)
    root = top["root"]
    lowest = with_paths(corpus, docs.sparkSession.range(1).select(
        F.lit("").alias("tree"), F.lit(root).alias("top"), F.array().cast(PATH).alias("path")))
    names = corpus[0].select(F.explode("leaves").alias("leaf")).select("leaf.place", F.col("leaf.source").alias("source"))
    tops = saved(leaf_paths(lowest).join(names, "place")
                 .select(F.col("source").alias("tree"), F.col("leaf").alias("top"), "path"), "source-paths")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                above = [(step["left"], step["right"]) for step in row["path"]]
                above_text = "".join(left + right for left, right in above)
                found = {name: [] for name in kinds.names}
                steps = siblings(row["nodes"], row["levels"], len(row["leaf"]))
                for doc_id, leaf, claimed, own in zip(row["doc_id"], row["leaf"], row["claimed"], steps):
                    result = folded(folded(claimed or leaf, own), above)
                    proof = "".join(left + right for left, right in own) + above_text
                    values = (doc_id, leaf, row["top"], root, sha256(proof.encode()).hexdigest(), result, result == root)
                    for name, value in zip(kinds.names, values):
                        found[name].append(value)
                yield pa.RecordBatch.from_pydict(found, kinds)

    text = pa.string()
    kinds = pa.schema([("doc_id", pa.int64()), ("leaf", text), ("subroot", text), ("root", text), ("proof_sha256", text),
                       ("folded_root", text), ("verified", pa.bool_())])
    return (with_paths(sources, tops).select("levels", "nodes", "top", "path", "leaves.doc_id", "leaves.leaf", "leaves.claimed")
            .mapInArrow(check, schema))


def tampered_text() -> Column:
    """The text with its capital letters A to Z made small."""
    return F.translate("text", CAPITALS, SMALL)


def verified_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Proofs of all documents of the corpus, after a fifth of them lost their capital letters."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return proofs(read(spark, corpus_dir, "documents").select(
        "doc_id", "source", leaf_digest().alias("leaf"), F.when(changed, leaf_digest(text=tampered_text())).alias("claimed")))
