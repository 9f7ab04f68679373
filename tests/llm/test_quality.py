"""Quality scores against held-out labels, with odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from edgewright.llm import quality


def test_held_out_quality(spark, sf_medium):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_medium}/labels.parquet").collect()}
    rows = quality.quality(spark, sf_medium).collect()
    assert len(rows) == spark.read.parquet(f"{sf_medium}/documents.parquet").count()
    rows = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert sum(r.predicted == truth[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_bad_texts_are_told_apart_without_any_labelled_as_bad(spark):
    draw = random.Random(1)
    prose = [" ".join(draw.choices(["one", "two", "three", "four", "five,"], k=60)) + "." for _ in range(400)]
    texts = [text if i % 4 else text.upper().replace(" ", " ## ") for i, text in enumerate(prose)]
    odd = [(None, "no id"), (1001, None), (1002, ""), (1003, "x" * 300_000), (5, texts[5]), (5, texts[5])]
    docs = spark.createDataFrame([*enumerate(texts), *odd], "doc_id long, text string").withColumn("Features", F.lit(1))
    labels = spark.createDataFrame([*((i, 1) for i in range(400) if i % 4 and i % 3 == 0), (None, 1), (7, None)],
                                   "doc_id long, quality int")
    rows = quality.scored(docs, labels).collect()
    assert len(rows) == len(texts) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    found = {r.doc_id: r.score for r in rows}
    assert all((found[i] >= quality.GOOD_FROM) == bool(i % 4) for i in range(400))
    assert {r.score for r in quality.scored(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.scored(docs.limit(0), labels).count() == 0


def test_class_prior_is_read_off_where_no_bad_text_scores():
    good, bad = np.array([0, 100, 300, 600]), np.array([700, 300, 0, 0])
    assert abs(quality.class_prior(2 * good + bad, good) - 2000 / 3000) < 1e-9
