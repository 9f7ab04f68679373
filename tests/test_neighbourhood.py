"""The bundle of a neighbourhood selects its edges once, for the files and for the result."""

from __future__ import annotations

from edgewright.plans.graphs import build_neighbourhood


def test_the_returned_edges_are_read_back(spark, sf_small, tmp_path):
    edges = build_neighbourhood(spark, sf_small, str(tmp_path))
    assert "Join" not in edges._jdf.queryExecution().executedPlan().toString()
