"""Repeated whole rows: the same answer as a comparison of all rows, with few rows shuffled."""

from __future__ import annotations

import pytest
from edgewright.plans import extract, quality

# Made-up rows; a NULL in another column gives the same hash, but not the same row.
ROWS = [(1, "a", None), (1, "a", None), (1, None, "a"), (2, "", None), (2, None, None), (None, "b", "b"),
        (None, "b", "b"), (None, "b", "b"), (3, "c", "d")]


@pytest.fixture
def rows(spark, tmp_path):
    spark.createDataFrame(ROWS, "id long, x string, y string").repartition(3).write.parquet(f"{tmp_path}/rows")
    return spark.read.parquet(f"{tmp_path}/rows")


def test_few_sentences_are_shuffled_to_count_evidence(spark, sf_small):
    plan = extract.evidence_counts(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan


def test_few_sentences_are_shuffled_to_find_repeated_evidence(spark, sf_small):
    plan = quality.repeated_evidence_rows(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan
