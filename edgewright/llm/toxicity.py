"""Toxic passages as maximum-scoring segments of word scores.

Words get the log-odds of toxic against other texts, smoothed by a Dirichlet prior. What is counted is
the distinct words that a word follows, so copies of a text count once. Forms of a rare word are seldom
seen themselves, so the prior of a word comes from all words that begin alike: a new form of a toxic word scores
like its stem, while a harmless word that merely begins like one is told apart by its own counts. Toxic
words score their log-odds, all others a small loss. A linear scan finds every maximal segment of a text, each of which is a
passage. How high a segment scores in harmless text of the same length follows an extreme-value
distribution, fitted on the harmless labelled texts; what a text's passages exceed it by is turned
into a probability by logistic regression.

The model is fitted on a bounded sample of the labelled documents. NULL and empty texts have no
passage and get the lowest score. Without labelled toxic texts every score is 0. Texts are scored
whole, whatever their length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.llm.hashing import blocks, word_hashes
from edgewright.llm.tables import held_out, read, saved

SAMPLE_PER_CLASS = 10_000  # labelled documents of each class that the model is fitted on
STEM_CHARACTERS = 5
STEM_COUNTS = 4.0  # weight of the stem in the odds of a word, in counts
PRIOR_SHARE = 0.01  # weight of the prior, as a share of all counts
SIGNIFICANT = 16.0  # least log-likelihood ratio of a toxic word, about four standard errors
# Least log-odds of a toxic word. Frequent words run out of new words to follow, sooner in the larger
# class, which alone gives them log-odds of up to 1.
LEAST_ODDS = 1.5
LOSS = 0.5  # what a word of no significance costs a segment
THRESHOLD = 0.3  # texts that score at least this are toxic


@dataclass
class Model:
    words: np.ndarray  # sorted hashes of known words, and the score of each
    odds: np.ndarray
    stems: np.ndarray  # the same for stems, which count for all other words
    stem_odds: np.ndarray
    decay: float = 1.0  # lambda and K of the extreme-value distribution
    rate: float = 1.0
    slope: float = 0.0
    offset: float = -30.0


NO_MODEL = Model(*(np.zeros(0, dtype=kind) for kind in (np.uint64, float, np.uint64, float)))


def segments(at: list[int], gains: list[float], loss: float) -> list[tuple[int, int, float]]:
    """All maximal segments as (first word, last word, score), for words with a gain at ``at``.

    Every other word costs ``loss``. A segment is kept with the totals before and after it and a
    link to the nearest earlier segment with a lower total before it, so no step is repeated.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, gain in zip(at, gains):
        before = total - loss * (place - last - 1)
        total, last = before + gain, place
        first, after = place, total
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= after:
                break
            first, before, earlier = found[link][0], found[link][2], found[link][4]
            del found[link:]
            link = earlier
        found.append((first, place, before, after, link))
    return [(first, end, after - before) for first, end, before, after, _ in found]


def _looked_up(hashes: np.ndarray, known: np.ndarray, odds: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    """Odds of the known hashes, from a sorted table."""
    if not len(known):
        return otherwise
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, odds[place], otherwise)


def passages(texts: list[str | None], model: Model) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and all passages of each text."""
    for _, block in blocks(texts):
        words, offsets = word_hashes(block)
        gains = np.zeros(len(words))
        if len(model.stems):
            gains = _looked_up(word_hashes(block, STEM_CHARACTERS)[0], model.stems, model.stem_odds, gains)
        gains = _looked_up(words, model.words, model.odds, gains)
        hits = np.flatnonzero(gains)
        gains, cuts = gains[hits], np.searchsorted(hits, offsets)
        for row in range(len(block)):
            own = slice(cuts[row], cuts[row + 1])
            yield (int(offsets[row + 1] - offsets[row]),
                   segments((hits[own] - offsets[row]).tolist(), gains[own].tolist(), LOSS) if cuts[row] < cuts[row + 1] else [])


def excess(words: int, found: list[tuple[int, int, float]], model: Model) -> float:
    """By how much the passages exceed what harmless text of this length reaches by chance."""
    chance = math.log(max(model.rate * words, 1e-9))
    return math.log1p(sum(max(0.0, model.decay * score - max(chance, 0.0)) for _, _, score in found))


def score(texts: list[str | None], model: Model) -> list[float]:
    """Probability of being toxic, for each text."""
    return [1 / (1 + math.exp(min(700.0, -(model.offset + model.slope * excess(words, found, model)))))
            for words, found in passages(texts, model)]


def toxic_odds(counts: DataFrame, toxic_total: int, other_total: int) -> DataFrame:
    """Add the ``chance`` that a use of a word or stem is toxic, its ``odds``, and if these are ``significant``."""
    share = toxic_total / (toxic_total + other_total)
    toxic, other, both = F.col("toxic"), F.col("other"), F.col("toxic") + F.col("other")

    def surprise(found: Column, expected: float) -> Column:
        return F.when(found > 0, found * F.log(found / (both * expected))).otherwise(0.0)

    ratio = 2 * (surprise(toxic, share) + surprise(other, 1 - share))
    return (counts.withColumn("chance", (toxic + PRIOR_SHARE * both * share) / (both * (1 + PRIOR_SHARE)))
            .withColumn("odds", F.log(F.col("chance") / (1 - F.col("chance"))) - F.lit(math.log(toxic_total / other_total)))
            .withColumn("significant", (ratio > SIGNIFICANT) & (F.col("odds") > LEAST_ODDS)))


def fitted_words(counts: DataFrame) -> tuple[Model, np.ndarray]:
    """Words and stems with their scores, and how often each of the words occurs in harmless text.

    ``counts`` has how many words each ``word`` follows in toxic and in other texts, and its ``stem``.
    The known words are the toxic ones and all that share a toxic stem. The sample bounds their number.
    """
    toxic_total, other_total = counts.agg(F.sum("toxic"), F.sum("other")).first()
    if not toxic_total or not other_total:
        return NO_MODEL, np.zeros(0)
    stems = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    stems = toxic_odds(stems, toxic_total, other_total).where("significant").select(
        "stem", F.col("chance").alias("stem_chance"), F.col("odds").alias("stem_odds"))
    toxic = F.col("toxic") + STEM_COUNTS * F.col("stem_chance")
    other = F.col("other") + STEM_COUNTS * (1 - F.col("stem_chance"))
    by_stem = F.log(toxic / other) - F.lit(math.log(toxic_total / other_total))
    words = (toxic_odds(counts, toxic_total, other_total).join(stems, "stem", "left").where("significant or stem_odds is not null")
             .select("word", "other", "stem", "stem_odds", F.coalesce(by_stem, "odds").alias("odds")).toPandas())
    for name in ("word", "stem"):
        words[name] = words[name].to_numpy(np.int64).view(np.uint64)
    words = words.sort_values("word")
    stems = words.dropna(subset="stem_odds").drop_duplicates("stem").sort_values("stem")
    odds = words["odds"].to_numpy(float)
    return Model(words["word"].to_numpy(), np.where(odds > LEAST_ODDS, odds, 0.0), stems["stem"].to_numpy(),
                 stems["stem_odds"].to_numpy(float)), (words["other"].to_numpy(float) + 0.5) / other_total


def calibrate(model: Model, other: pd.DataFrame, hit_share: np.ndarray) -> None:
    """Fit the extreme-value distribution on harmless texts: ``words`` and ``best`` segment.

    ``hit_share`` is how often each known word occurs in harmless text. The decay is where the expected
    exponential of a word's score is 1; given it, the rate has a closed form.
    """
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        expected = (hit_share * np.exp(np.minimum(middle * model.odds, 600))).sum() + (
            1 - hit_share.sum()) * math.exp(-middle * LOSS)
        low, high = (middle, high) if expected < 1 else (low, middle)
    model.decay = max(low, 0.05)
    total = (other["words"] * np.exp(-model.decay * other["best"])).sum()
    model.rate = len(other) / total if total else 1.0


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression with a small penalty."""
    inputs, found = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weight * (y - p)) - 0.1 * found
        curve = (inputs * (weight * p * (1 - p) + 1e-9)[:, None]).T @ inputs + 0.1 * np.eye(2)
        found = found + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(found[0]), float(found[1])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on the texts of about ``per_class`` documents of each class, chosen by hash of the id."""
    labels = labels.where("toxic is not null").select(F.col("doc_id").alias("_id"), "toxic")
    totals = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if not totals.get(1):
        return NO_MODEL
    shares = {kind: min(1.0, per_class / count) for kind, count in totals.items()}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("toxic")]
    draw = F.pmod(F.xxhash64(F.lit("sample"), "_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.broadcast(labels.where(draw < share))  # at most a few times per_class rows
    texts = saved(docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"))
                  .select("text", "toxic"), "labelled-texts")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, block in blocks(list(batch["text"])):
                words, offsets = word_hashes(block)
                toxic = np.repeat(batch["toxic"].to_numpy()[first:first + len(block)] == 1, np.diff(offsets))
                before = np.concatenate((words[:1], words[:-1]))
                before[offsets[:-1][np.diff(offsets) > 0]] = 0  # nothing comes before the first word
                stems, _ = word_hashes(block, STEM_CHARACTERS)
                yield pd.DataFrame({"word": words.view(np.int64), "stem": stems.view(np.int64), "before": before.view(np.int64),
                                    "toxic": toxic, "other": ~toxic}).drop_duplicates()

    counts = saved(texts.mapInPandas(count, "word long, stem long, before long, toxic boolean, other boolean")
                   .groupBy("word", "stem", "before").agg(F.max("toxic").alias("toxic"), F.max("other").alias("other"))
                   .groupBy("word", "stem").agg(F.count_if("toxic").alias("toxic"), F.count_if("other").alias("other")),
                   "words")
    model, hit_share = fitted_words(counts)
    if model is NO_MODEL:
        return model

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(passages(list(batch["text"]), model))
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [words for words, _ in found],
                                "scores": [[score for _, _, score in parts] for _, parts in found]})

    measured = texts.mapInPandas(measure, "toxic int, words long, scores array<double>").toPandas()
    measured["best"] = [max(scores, default=0.0) for scores in measured["scores"]]
    measured = measured.sort_values(["toxic", "words", "best"])  # the same sums whatever order the rows came in
    calibrate(model, measured[measured["toxic"] != 1], hit_share)
    x = np.array([excess(words, [(0, 0, score) for score in scores], model)
                  for words, scores in zip(measured["words"], measured["scores"])])
    weight = measured["toxic"].map({kind: 1 / share for kind, share in shares.items()}).to_numpy(float)
    model.slope, model.offset = logistic(x, (measured["toxic"] == 1).to_numpy(float), weight / weight.mean())
    return model


def scorer(model: Model) -> Callable[[str], Column]:
    """A column function: text to its probability of being toxic."""
    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(score(list(texts), model))

    return toxicity


def toxic_passages(docs: DataFrame, model: Model) -> DataFrame:
    """One row a passage: ``doc_id``, its first and last word, counted from 0, and its score."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = zip(batch["doc_id"], passages(list(batch["text"]), model))
            yield pd.DataFrame([(key, *part) for key, (_, parts) in found for part in parts],
                               columns=["doc_id", "first_word", "last_word", "score"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, first_word long, last_word long, score double")


def toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score of every document; a quarter of the labels is kept out of the fit."""
    docs, labels = read(spark, corpus_dir, "documents"), read(spark, corpus_dir, "labels")
    rate = scorer(fit(docs, labels.where(~held_out("doc_id", 4, 2))))
    return (docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), rate("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def harmless(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold."""
    return docs.where(scorer(fit(docs, labels))("text") < THRESHOLD)
