"""Language identification by the nearest centroid of n-gram vectors.

A text becomes a vector of hashed byte trigrams of its lower-case words, weighted by TF-IDF and
scaled to length 1. Each language has several centroids, found by spherical k-means over a bounded
sample of labelled texts. A text gets the language of the centroid with the highest cosine.

A text that is far from every centroid is rejected, and so is a text that is NULL or has no letter,
whose language is ``und`` and whose score is 0. Short texts hold few trigrams, so the least cosine
demanded grows with the number of trigrams. How far is too far is measured on texts kept out of the
fit: those of a taught language against those of a language that was left out. Without labelled texts everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.llm.tables import held_out, read

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 600  # labelled texts that the centroids are fitted on, by hash of the id
CENTROIDS = 4
DIMENSIONS = 4096
# Rejected is a cosine below far * n / (n + HALF) for a text of n trigrams. FAR holds where only one
# language is taught, so that none can be left out.
FAR, HALF = 0.2, 200
MOST_LOST = 0.005  # share of texts in a taught language that may be rejected


@dataclass
class Centroids:
    languages: list[str]  # of each centroid
    weights: np.ndarray  # inverse document frequency by dimension
    vectors: np.ndarray  # one row a centroid
    far: float = FAR


def _letters(text: str) -> bool:
    return any(character.isalpha() for character in text)


def trigram_counts(texts: list[str | None]) -> np.ndarray:
    """One row of hashed trigram counts a text. Everything but letters counts as a space."""
    counts = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
        data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
        gram = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] != 32]
        counts[row] = np.bincount((gram * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * weights)


def _cluster(counts: np.ndarray, labels: np.ndarray, centroids: int, seed: int) -> Centroids:
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype(np.float32)
    vectors, random, found, names = _weighted(counts, weights), np.random.RandomState(seed), [], []
    for language in sorted(set(labels)):
        own = vectors[labels == language]
        centres = own[random.permutation(len(own))[:centroids]]
        for _ in range(15):
            nearest = (own @ centres.T).argmax(axis=1)
            centres = _unit(np.array([own[nearest == k].sum(axis=0) if (nearest == k).any() else centre
                                      for k, centre in enumerate(centres)]))
        found.append(centres)
        names += [language] * len(centres)
    return Centroids(names, weights, np.concatenate(found) if found else np.zeros((0, DIMENSIONS)))


def _nearness(counts: np.ndarray, model: Centroids) -> np.ndarray:
    """Highest cosine of each text, made up for its length."""
    grams = counts.sum(axis=1)
    return (_weighted(counts, model.weights) @ model.vectors.T).max(axis=1) * (grams + HALF) / grams


def least_nearness(counts: np.ndarray, labels: np.ndarray, centroids: int, seed: int) -> float:
    """The limit that best parts texts of taught languages from those of a language left out.

    It rejects no more than ``MOST_LOST`` of the former.
    """
    languages, held = sorted(set(labels)), np.arange(len(labels)) % 4 == 0
    if len(set(labels[~held])) < 2:
        return FAR
    taught = np.sort(_nearness(counts[held], _cluster(counts[~held], labels[~held], centroids, seed)))
    foreign = np.sort(np.concatenate([
        _nearness(counts[held & (labels == language)],
                  _cluster(counts[~held & (labels != language)], labels[~held & (labels != language)], centroids, seed))
        for language in languages if (held & (labels == language)).any()]))
    limits = np.unique(np.concatenate((taught, foreign)))
    limits = np.concatenate((limits[:1], (limits[1:] + limits[:-1]) / 2))
    limits = limits[np.searchsorted(taught, limits) <= MOST_LOST * len(taught)]
    wrong = np.searchsorted(taught, limits) / len(taught) + 1 - np.searchsorted(foreign, limits) / len(foreign)
    best = limits[wrong <= wrong.min() + 1e-9]
    return float(best[len(best) // 2])


def fitted(counts: np.ndarray, labels: np.ndarray, centroids: int = CENTROIDS, seed: int = 0) -> Centroids:
    """Cluster the trigram counts of labelled texts into centroids of each language."""
    model = _cluster(counts, labels, centroids, seed)
    model.far = least_nearness(counts, labels, centroids, seed)
    return model


def fit(sample: list[tuple[str, str]], centroids: int = CENTROIDS, seed: int = 0) -> Centroids:
    """Centroids of labelled texts, given as (text, language)."""
    sample = sorted((language, text) for text, language in sample if _letters(text or ""))
    labels = np.array([language for language, _ in sample], dtype=object)
    return fitted(trigram_counts([text for _, text in sample]), labels, centroids, seed)


def predict(texts: list[str | None], model: Centroids) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine and whether the text is accepted, for each text."""
    languages, scores, accepted = [], np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
    for start in range(0, len(texts), 256):
        block = texts[start:start + 256]
        counts = trigram_counts(block)
        near = _weighted(counts, model.weights) @ model.vectors.T
        for row, text in enumerate(block):
            if not len(model.languages) or not _letters(text or ""):
                languages.append(UNDETERMINED)
                continue
            best, grams = int(near[row].argmax()), counts[row].sum()
            languages.append(model.languages[best])
            scores[start + row] = min(1.0, max(0.0, float(near[row, best])))
            accepted[start + row] = near[row, best] >= model.far * grams / (grams + HALF)
    return languages, scores, accepted


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``lang`` and ``text`` of about ``per_language`` texts of each language, chosen by hash of the id."""
    labelled = docs.where("lang is not null and text is not null")
    totals = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not totals:
        return labelled.select("lang", "text").limit(0)
    share = F.create_map(*(F.lit(x) for name, count in totals.items()
                           for x in (name, min(1.0, per_language / count))))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return labelled.where(draw < share[F.col("lang")]).select("lang", "text")


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Centroids:
    """Centroids of the labelled documents.

    Texts are counted where they lie, so what reaches the driver doesn't depend on their length.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[_letters(text) for text in batch["text"]]]
            for start in range(0, len(batch), 256):
                block = batch.iloc[start:start + 256]
                counts = trigram_counts(list(block["text"]))
                found = [np.flatnonzero(row) for row in counts]
                yield pd.DataFrame({"lang": block["lang"].to_numpy(), "grams": [grams.astype(np.uint16).tobytes() for grams in found],
                                    "counts": [row[grams].tobytes() for row, grams in zip(counts, found)]})

    rows = sorted(map(tuple, labelled_sample(docs, per_language).mapInPandas(
        count, "lang string, grams binary, counts binary").collect()))
    counts = np.zeros((len(rows), DIMENSIONS), dtype=np.float32)
    for row, (_, grams, values) in zip(counts, rows):
        row[np.frombuffer(grams, np.uint16)] = np.frombuffer(values, np.float32)
    return fitted(counts, np.array([row[0] for row in rows], dtype=object))


def identifier(model: Centroids) -> Callable[[str], Column]:
    """A column function: text to a struct of ``lang_pred``, ``score`` and ``accepted``."""
    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        languages, scores, accepted = predict(list(texts), model)
        return pd.DataFrame({"lang_pred": languages, "score": scores, "accepted": accepted})

    return identify


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is kept out of the fit."""
    docs = read(spark, corpus_dir, "documents").withColumn("held_out", held_out("doc_id", 5, 0))
    identify = identifier(learn(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", identify("text").alias("found")).select("doc_id", "held_out", "found.*")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents that are written in one of the languages that the labelled ones teach."""
    identify = identifier(learn(docs))
    return docs.where(identify("text")["accepted"])
