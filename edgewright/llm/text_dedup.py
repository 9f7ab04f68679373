"""Near-duplicate texts by order-sensitive MinHash sketches, verified by banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it has occurred so far, so
all labelled shingles of a text differ. One sketch value takes the shingles with the smallest hashes
and hashes them in text order; texts agree in it the more likely, the more they share in the same
order. Texts that agree in a value are candidates. Two texts are linked if the shingles that an
alignment matches in order make up at least ``SIMILARITY`` of all their different shingles. Classes
are the connected components of the links.

Any two texts that agree in a value are either compared or known to be in one class. Groups of copies
stay cheap: equal texts are compared once, and in each group that agrees in a value all texts are first
compared with a leader, the one that agrees with most others. Those that it is similar to are in its
class. Each of the rest is then compared with the whole group, which is cut into cells of bounded size
for that. In a cell, the shingles that two texts share are counted for all pairs at once, and only
pairs that share enough are aligned. The work thus grows with the size of a group times the number
of its texts that are unlike its leader.

Texts are equal if their words are, in lower case. A text without words is compared as it stands;
NULL and empty texts are in no class but their own. Ids should be unique: rows that share one are
treated alike. Rows with a NULL id are kept.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.llm.hashing import blocks, mix, shingle_hashes, word_hashes
from edgewright.llm.tables import read, saved
from edgewright.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCH_VALUES = 12
PICKED = 2  # shingles in a sketch value
# Texts are sifted by a hash of their id before they are shuffled: a broadcast of so many rows at most.
SIEVE_ROWS = 4_000_000
CELL_BYTES = 1_000_000  # of texts on either side of a cell
TEXT_BYTES = 1_000  # what a text counts for besides its shingles
_COLUMNS = 2048  # shingles counted at a time
_SEEDS = mix(np.arange(1, 2 * SKETCH_VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labelled shingles and word hashes of a block of texts, each with the texts' offsets."""
    words, word_offsets = word_hashes(block)
    shingles, offsets = shingle_hashes(words, word_offsets, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(offsets))
    by_text = mix(shingles + mix(owner + np.uint64(1)))
    order = np.argsort(by_text, kind="stable")
    ranked = by_text[order]
    start = np.concatenate(([True], ranked[1:] != ranked[:-1]))[:len(ranked)]
    first = np.maximum.accumulate(np.where(start, np.arange(len(ranked)), 0))
    repeat = np.zeros(len(ranked), dtype=np.uint64)
    repeat[order] = np.arange(len(ranked)) - first
    return mix(shingles + repeat * _SEEDS[0]), offsets, words, word_offsets


def sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of sketch values for every text that has a shingle."""
    counts = np.diff(offsets)
    starts, counts = offsets[:-1][counts > 0], counts[counts > 0]
    owner, found = np.repeat(np.arange(len(counts)), counts), []
    for value in range(SKETCH_VALUES if len(counts) else 0):
        ranks = (shingles ^ _SEEDS[2 * value]) * _SEEDS[2 * value + 1]
        places = []
        for _ in range(PICKED):
            least = np.flatnonzero(ranks == np.minimum.reduceat(ranks, starts)[owner])
            least = least[np.unique(owner[least], return_index=True)[1]]
            places.append(least)
            ranks[least] = np.iinfo(np.uint64).max
        picked = np.full(len(counts), _SEEDS[2 * value])
        for place in np.sort(places, axis=0):
            picked = mix(picked + shingles[place])
        found.append(picked)
    return np.array(found, dtype=np.uint64).T.reshape(len(counts), SKETCH_VALUES)


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Aligned shingles as a share of all different ones, or 0 if that is below the threshold.

    Shingles of a text all differ, so the best alignment is the longest run of matches that rises
    in both texts. Matches may be no further off the diagonal than texts this similar allow.
    """
    total = len(left) + len(right)
    if min(len(left), len(right)) < SIMILARITY * max(len(left), len(right)):
        return 0.0
    _, at, to = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    band = total * (1 - SIMILARITY) / (1 + SIMILARITY)
    near = np.abs(at - to) <= band
    if near.sum() < SIMILARITY * total / (1 + SIMILARITY) - 1e-9:
        return 0.0
    places = to[near][np.argsort(at[near])]
    if np.all(places[1:] > places[:-1]):
        aligned = len(places)
    else:
        ends: list[int] = []  # ends[k]: least last match of a rising run of k + 1 matches
        for place in places.tolist():
            step = bisect_left(ends, place)
            ends[step:step + 1] = [place]
        aligned = len(ends)
    return aligned / (total - aligned)


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the words and ``sketch`` of every document with an id."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, block in blocks(list(batch["text"])):
                shingles, offsets, words, word_offsets = labelled_shingles(block)
                rows = iter(sketches(shingles, offsets).view(np.int64).tolist())
                digests, found = [], []
                for row, text in enumerate(block):
                    own = words[word_offsets[row]:word_offsets[row + 1]].tobytes()
                    digests.append(hashlib.blake2b(own or text, digest_size=16).digest() if text else None)
                    found.append(next(rows) if own else [])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:first + len(block)].to_numpy(),
                                    "digest": digests, "sketch": found})

    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInPandas(run, "doc_id long, digest binary, sketch array<long>"))


def packed(shingles: np.ndarray) -> bytes:
    """Shingles of one text as 32-bit numbers. In very long texts some become equal; the first stays."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    first = np.unique(short, return_index=True)[1]
    return (short if len(first) == len(short) else short[np.sort(first)]).tobytes()


def _sequences(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the labelled shingles of every document, packed as 32-bit numbers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, block in blocks(list(batch["text"])):
                shingles, offsets, _, _ = labelled_shingles(block)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:first + len(block)].to_numpy(),
                                    "shingles": [packed(shingles[a:b]) for a, b in zip(offsets, offsets[1:])]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, shingles binary")


def _linked(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """The pairs (``doc``, ``leader``) that are similar enough."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) >= SIMILARITY
                    for a, b in zip(batch["own"], batch["other"])]
            yield batch.loc[keep, ["doc", "leader"]]

    own = sequences.select(F.col("doc_id").alias("doc"), F.col("shingles").alias("own"))
    other = sequences.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("other"))
    return pairs.join(own, "doc").join(other, "leader").mapInPandas(run, "doc long, leader long")


def shared_counts(texts: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each text at ``left`` shares with each at ``right``, or slightly more."""
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    _, column, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    owner, column = owner[times[column] > 1], column[times[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1
    found = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, column[-1] + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + _COLUMNS)))
        counts = np.bincount(owner[part] * _COLUMNS + column[part] - start, minlength=len(texts) * _COLUMNS)
        counts = counts.reshape(len(texts), _COLUMNS).astype(np.float32)
        found += counts[left] @ counts[right].T
    return found


def _cell_links(cell: pd.DataFrame) -> pd.DataFrame:
    """Links that join the texts of a cell which ``asks`` with all similar ones which ``answers``.

    Texts that are not ``open`` are in one class already. Pairs in one class are not aligned.
    """
    docs, is_open = cell["doc"].to_numpy(), cell["open"].to_numpy(bool)
    left, right = np.flatnonzero(cell["asks"]), np.flatnonzero(cell["answers"])
    found: list[tuple[int, int]] = []
    if len(left) and len(right):
        texts = [np.frombuffer(text, np.uint32) for text in cell["shingles"]]
        sizes = np.array([len(text) for text in texts])
        least = SIMILARITY * (sizes[left][:, None] + sizes[right]) / (1 + SIMILARITY) - 1e-3
        near = shared_counts(texts, left, right) >= least
        near &= ~is_open[right] | (docs[right] > docs[left][:, None])  # two open texts ask each other
        group = np.where(is_open, np.arange(len(docs)), -1)
        for row in np.flatnonzero(near.any(axis=1)):
            own, others = left[row], right[near[row]]
            while len(others := others[group[others] != group[own]]):
                other, others = others[0], others[1:]
                if similarity(texts[own], texts[other]) >= SIMILARITY:
                    found.append((docs[own], docs[other]))
                    group[group == group[other]] = group[own]
    return pd.DataFrame(found, columns=["doc", "leader"], dtype="int64")


def _links_past_leaders(led: DataFrame, links: DataFrame, sequences: DataFrame) -> DataFrame:
    """Links between texts of a group (``value``) of which one or both are unlike its ``leader``."""
    size = sequences.select(F.col("doc_id").alias("doc"), (F.octet_length("shingles") + TEXT_BYTES).alias("size"))
    members = saved(led.where("doc != leader").join(links.distinct().withColumn("linked", F.lit(True)), ["doc", "leader"], "left")
                    .join(size, "doc").select("value", "doc", F.isnull("linked").alias("open"), "size"), "members")
    # Groups of the same texts are searched once.
    same = [F.count("*").alias("texts"), F.bit_xor(F.xxhash64("doc")).alias("a"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("b")]
    cells = (members.groupBy("value").agg(
        *same, F.ceil(F.sum(F.when(F.col("open"), F.col("size"))) / CELL_BYTES).cast("int").alias("rows"),
        F.ceil(F.sum("size") / CELL_BYTES).cast("int").alias("columns"))
        .where("texts > 1 and rows > 0").groupBy("texts", "a", "b").agg(F.min_by(F.struct("value", "rows", "columns"), "value").alias("group"))
        .select("group.*"))
    dealt = (members.join(cells, "value")
             .withColumn("row", F.when(F.col("open"), F.pmod(F.xxhash64("doc", F.lit(2)), "rows")))
             .withColumn("column", F.pmod(F.xxhash64("doc", F.lit(3)), "columns"))
             .withColumn("cell", F.explode(F.expr("""array_union(
                 transform(sequence(0, rows - 1), r -> r * bigint(columns) + column),
                 if(open, transform(sequence(0, columns - 1), c -> row * columns + c), array()))""")))
             .select("value", "cell", "doc", "open", F.expr("open and cell div columns = row").alias("asks"),
                     F.expr("cell % columns = column").alias("answers")))
    return (dealt.join(sequences.withColumnRenamed("doc_id", "doc"), "doc").groupBy("value", "cell")
            .applyInPandas(_cell_links, "doc long, leader long"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (least id of the class) and ``kept`` (true for that id)."""
    sketched = saved(_sketched(docs), "sketches")
    distinct = saved(sketched.where("digest is not null").groupBy("digest")
                     .agg(F.min("doc_id").alias("doc"), F.first("sketch").alias("sketch")), "distinct-texts")
    values = distinct.select("doc", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("others")).where("others > 1")
    groups = saved(values.join(shared, "value"), "groups")
    ranks = groups.groupBy("doc").agg(F.sum("others").alias("rank"))
    leaders = groups.join(ranks, "doc").groupBy("value").agg(
        F.max_by("doc", F.struct("rank", -F.col("doc"))).alias("leader"))
    led = saved(groups.join(leaders, "value").select("value", "doc", "leader"), "led-groups")
    pairs = led.where("doc != leader").select("doc", "leader").distinct()
    # Only texts that share a value with another are compared.
    candidates = ranks.select(F.col("doc").alias("doc_id"))
    sieve = F.pmod(F.xxhash64("doc_id"), F.lit(SIEVE_ROWS))
    sifted = docs.select("doc_id", "text", sieve.alias("sieve")).join(
        F.broadcast(candidates.select(sieve.alias("sieve")).distinct()), "sieve", "left_semi")
    sequences = saved(_sequences(sifted.join(candidates, "doc_id", "left_semi")), "sequences")
    links = saved(_linked(pairs, sequences), "links")
    links = links.union(saved(_links_past_leaders(led, links, sequences), "more-links"))

    classes = connected_components(links, "doc", "leader")
    members = distinct.select("digest", "doc").join(classes, F.col("doc") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "doc").alias("class_id"))
    return (sketched.select("doc_id", "digest").join(members, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least id. A repeated row is kept once."""
    copies = near_duplicate_classes(docs).where("not kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = saved(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                     .select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once)


def text_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(read(spark, corpus_dir, "documents"))
