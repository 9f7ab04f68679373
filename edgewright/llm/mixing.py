"""Mixing sources to target weights by repeating documents.

Each source gets a share of the total size by weight, limited to a multiple of its own size; what
is cut off goes to the other sources by weight. The ratio of target to size is a source's rate.
Every document is emitted floor(rate) times, plus once more with a probability equal to the
fraction, decided by a seeded hash of its id and text, so that reruns agree. A few long documents could take a
small source far from its target, so several seeds are tried and each source uses the one that comes
closest.

Sources are weighted in code point order with the NULL source last. A NULL text has size 0. Ids may be
NULL or shared; only rows with the same id and text are decided alike. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewright.llm.tables import read, saved, word_count

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
SEEDS = 32  # tried for each source
# A table of source rates up to this size is broadcast; a larger one is joined by shuffling.
BROADCAST_BYTES = 32_000_000


def source_rates(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                 max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source: total size, target size and rate, from a table of ``source`` and ``size``.

    Fill sources in the order in which they reach their limit. The level (size per unit of weight)
    that the rest could share is highest exactly when every limited source is set aside, so the
    final level is the maximum over that order and no loop is needed.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    limited = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    level = ((F.sum("source_size").over(everything)
              - (F.sum("limit").over(by_limit) - F.col("limit")))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return (limited.withColumn("level", level).withColumn("target", target)
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0).alias("rate")))


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the columns of ``rates`` to rows that have ``source``."""
    bytes_ = rates.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    rates = rates.withColumnRenamed("source", "rate_source")
    return rows.join(F.broadcast(rates) if bytes_ <= BROADCAST_BYTES else rates,
                     F.col("source").eqNullSafe(F.col("rate_source"))).drop("rate_source")


def _copies(seed: Column) -> Column:
    """How often the mix takes a document, by the ``rate`` of its source."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, "document"), 11) / F.lit(float(2**53))
    whole = F.floor("rate")
    return (whole + (draw < F.col("rate") - whole).cast("int")).cast("int")


def seeded_rates(sizes: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add to each source the ``seed`` with which its documents come closest to its target."""
    tried = range(seed * SEEDS, seed * SEEDS + SEEDS)
    missed = [F.struct(F.abs(F.sum(F.col("size") * _copies(F.lit(one))) - F.col("target")), F.lit(one).alias("seed")) for one in tried]
    return (_with_rates(sizes, rates).groupBy("source", "source_size", "target", "rate")
            .agg(F.array_min(F.array(*missed))["seed"].alias("seed")))


def with_copies(docs: DataFrame, sizes: DataFrame, seed: int = 0,
                weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have ``document`` and ``source``.

    ``sizes`` has ``document``, ``source`` and ``size`` of the same rows. ``document`` tells documents apart.
    """
    rates = saved(source_rates(sizes, weights, max_repeats), "source-rates")
    chosen = saved(seeded_rates(sizes, rates, seed), "seeded-rates")
    return _with_rates(docs, chosen).withColumn("copies", _copies(F.col("seed"))).drop("rate", "seed")


def mix(docs: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS,
        max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the mix takes it."""
    document = F.xxhash64("doc_id", "text").alias("document")
    sizes = saved(docs.select(document, "source", word_count(F.col("text")).alias("size")), "sizes")
    packed = docs.select(document, "source", F.struct(*docs.columns).alias("row"))
    taken = with_copies(packed, sizes, seed, weights, max_repeats)
    return (taken.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per document of the corpus, how many words the mix takes from it."""
    docs = read(spark, corpus_dir, "documents")
    sizes = saved(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("document"), "source",
                              word_count(F.col("text")).alias("size")), "sizes")
    return with_copies(sizes, sizes).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
