"""Quality of texts, learnt from trusted good texts and unlabelled ones.

No text is ever labelled as bad. The classifier minimises the non-negative unbiased risk: what
unlabelled texts lose as bad ones, less the part that good texts among them account for, which is
never allowed below zero. That part needs the share of good texts in the whole corpus, the class
prior. It is estimated first: among the texts that look most like trusted ones, the unlabelled are
hardly ever bad, so their rate over that of the trusted texts is the prior.

A text is described by how its kinds of characters follow each other, its length, and how often words
and lines return. The model is linear. Its risk is summed over all documents in every step of Newton's
method, and only the sums, whose size does not depend on the corpus, reach Spark's driver.

A NULL text counts as the empty one; both are scored like any other text. Rows that repeat count as
often as they occur, and rows without an id are never trusted. Without any trusted text every score is
0.5. An empty table gives no scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewright.llm.tables import held_out, read, saved

GOOD_FROM = 0.3  # texts that score at least this are good
STEPS = 12  # of Newton's method, at most
PENALTY = 0.01  # on the squared weights
SCORE_BINS = 1000  # for the class prior
CONFIDENCE = 0.9  # of the bound that chooses where the class prior is read off

# Kinds of bytes: other signs, small and capital letters, digits, blanks, line ends, punctuation of
# prose, and all bytes beyond ASCII.
KINDS = 8
_KIND = np.zeros(256, dtype=np.uint8)
for _number, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b" \t", b"\r\n", b".,;:?'\"()-", bytes(range(128, 256))], start=1):
    _KIND[list(_bytes)] = _number
FEATURES = KINDS * KINDS + 4


@dataclass
class Model:
    centre: np.ndarray  # mean and spread of every feature
    spread: np.ndarray
    weights: np.ndarray  # the last one is the offset
    prior: float  # estimated share of good texts


def _distinct_share(parts: list[str]) -> float:
    return len(set(parts)) / len(parts) if parts else 1.0


def texture(text: str | None) -> np.ndarray:
    """The features of one text."""
    text = text or ""
    kinds = _KIND[np.frombuffer(f" {text} ".encode("utf-8", "replace"), dtype=np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint8(KINDS) + kinds[1:], minlength=KINDS * KINDS)
    words = text.split()
    return np.concatenate((np.sqrt(pairs / pairs.sum()), [
        np.log1p(len(text)), np.log1p(len(text) / max(len(words), 1)),
        _distinct_share(words), _distinct_share(text.splitlines())])).astype(np.float32)


@F.pandas_udf(T.ArrayType(T.FloatType()))
def textures(texts: pd.Series) -> pd.Series:
    """The features of a column of texts."""
    return pd.Series([texture(text) for text in texts])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(-1, FEATURES).astype(float)


def totals(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum what ``measure`` finds over all rows: a vector from ``features`` and ``trusted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(_matrix(batch), batch.column("trusted").to_numpy(zero_copy_only=False))
        values = np.atleast_1d(total)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(values), dtype=np.int32), "value": values})

    found = (rows.select("features", "trusted").mapInArrow(run, "place int, value double")
             .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
    return found.sort_values("place")["value"].to_numpy()


def _inputs(features: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Features on one scale, with a column for the offset."""
    return np.column_stack((np.clip((features - centre) / spread, -5, 5), np.ones(len(features))))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Risk:
    """Averages over all texts or over the trusted ones, for some weights."""
    as_bad: float  # loss of all texts if taken for bad ones, its slope and its curvature
    as_bad_slope: np.ndarray
    as_bad_curve: np.ndarray
    trusted_as_bad: float  # losses of trusted texts, the slope of the second and its curvature
    trusted_as_good: float
    trusted_as_good_slope: np.ndarray
    trusted_curve: np.ndarray
    trusted_inputs: np.ndarray


def _risk(rows: DataFrame, model: Model) -> Risk:
    size = FEATURES + 1

    def measure(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        parts = []
        inputs = _inputs(features, model.centre, model.spread)
        for own in (inputs, inputs[trusted]):
            z = own @ model.weights
            good = _sigmoid(z)
            parts += [[len(own), np.logaddexp(0, z).sum(), np.logaddexp(0, -z).sum()], own.T @ good, own.sum(axis=0),
                      ((own * (good * (1 - good))[:, None]).T @ own).ravel()]
        return np.concatenate(parts)

    every, trusted = np.split(totals(rows, measure), 2)
    every, trusted = every / every[0], trusted / trusted[0]
    slope, inputs = slice(3, 3 + size), slice(3 + size, 3 + 2 * size)
    return Risk(every[1], every[slope], every[3 + 2 * size:].reshape(size, size), trusted[1], trusted[2],
                trusted[slope] - trusted[inputs], trusted[3 + 2 * size:].reshape(size, size), trusted[inputs])


def _descend(weights: np.ndarray, slope: np.ndarray, curve: np.ndarray, share: float = 1.0) -> np.ndarray:
    step = np.linalg.solve(curve + PENALTY * np.eye(len(weights)), slope + PENALTY * weights) * share
    return weights - step * min(1.0, 5 / max(float(np.linalg.norm(step)), 1e-12))


def resemble_trusted(rows: DataFrame, model: Model) -> None:
    """Weights that tell trusted texts from all texts, by logistic regression."""
    for _ in range(STEPS):
        risk, before = _risk(rows, model), model.weights
        model.weights = _descend(before, risk.as_bad_slope + risk.trusted_as_good_slope,
                                 risk.as_bad_curve + risk.trusted_curve)
        if np.linalg.norm(model.weights - before) < 0.01:
            return


def class_prior(every: np.ndarray, trusted: np.ndarray) -> float:
    """Share of good texts, from how many of all and of the trusted texts fall in each score bin.

    Above any score, the good texts among all are the prior times the rate of the trusted ones. So
    the rate of all texts over that of the trusted is never below the prior, and meets it where no
    bad text scores that high. Rates rest on few texts near the top, hence the margin for chance.
    """
    all_rate = np.cumsum(every[::-1]) / every.sum()
    trusted_rate = np.cumsum(trusted[::-1]) / trusted.sum()
    margin = sum(np.sqrt(np.log(4 / (1 - CONFIDENCE)) / (2 * count.sum())) for count in (every, trusted))
    usable = trusted_rate > 0
    best = np.argmin((all_rate[usable] + margin) / trusted_rate[usable])
    return float(min(1.0, all_rate[usable][best] / trusted_rate[usable][best]))


def minimise_risk(rows: DataFrame, model: Model) -> None:
    """Weights of the least non-negative risk for the model's prior.

    The risk of bad texts is that of all texts less that of the good ones among them. Where it falls
    below zero the model fits chance, and only the risk of good texts is lowered, in shrinking steps.
    The best weights met are kept.
    """
    least, best, corrections = np.inf, model.weights, 0
    for _ in range(STEPS):
        risk, before = _risk(rows, model), model.weights
        bad = risk.as_bad - model.prior * risk.trusted_as_bad
        total = model.prior * risk.trusted_as_good + max(0.0, bad) + PENALTY / 2 * float(before @ before)
        if total < least:
            least, best = total, before
        if bad >= 0:
            slope = risk.as_bad_slope - model.prior * risk.trusted_inputs
        else:
            slope, corrections = model.prior * risk.trusted_as_good_slope, corrections + 1
        model.weights = _descend(before, slope, risk.as_bad_curve, 1 / (1 + corrections))
        if np.linalg.norm(model.weights - before) < 0.01:
            break
    model.weights = best


def scores(features: np.ndarray, model: Model) -> np.ndarray:
    """Probability of being good, one for each row of features."""
    return _sigmoid(_inputs(features, model.centre, model.spread) @ model.weights)


def fit(rows: DataFrame) -> Model:
    """Fit on all rows of a table of ``features`` and ``trusted``."""
    sums = totals(rows, lambda features, trusted: np.concatenate((
        [len(features), trusted.sum()], features.sum(axis=0), (features**2).sum(axis=0))))
    model = Model(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1), 0.5)
    if len(sums) < 2 or not sums[1]:
        return model
    centre, squares = np.split(sums[2:] / sums[0], 2)
    model.centre, model.spread = centre, np.sqrt(np.maximum(squares - centre**2, 0)) + 0.001

    def in_bins(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        place = np.minimum((scores(features, model) * SCORE_BINS).astype(int), SCORE_BINS - 1)
        return np.concatenate([np.bincount(own, minlength=SCORE_BINS) for own in (place, place[trusted])])

    resemble_trusted(rows, model)
    model.prior = class_prior(*np.split(totals(rows, in_bins), 2))
    minimise_risk(rows, model)
    return model


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document.

    Documents are trusted if ``labels`` has their ``doc_id`` with a ``quality`` of 1.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
    rows = saved(docs.select("doc_id", textures("text").alias("features"))
                 .join(good, F.col("doc_id") == F.col("good_id"), "left")
                 .select("doc_id", "features", F.col("good_id").isNotNull().alias("trusted")), "textures")
    model = fit(rows)

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(scores(np.stack(features.to_list()).astype(float), model) if len(features) else [], dtype=float)

    return rows.select("doc_id", score("features").alias("score"))


def quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score of every document; a fifth of the labels is kept out of the fit."""
    docs, labels = read(spark, corpus_dir, "documents"), read(spark, corpus_dir, "labels")
    return (scored(docs, labels.where(~held_out("doc_id", 5, 0)))
            .select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))
