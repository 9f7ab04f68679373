"""PageRank against plain power iteration."""

from __future__ import annotations

import pytest

from edgewright.operators.pagerank import pagerank
from edgewright.plans import edges, graphs


def _exact(nodes, links, rounds=300):
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    leaving = dict.fromkeys(nodes, 0)
    for start, _ in links:
        leaving[start] += 1
    for _ in range(rounds):
        idle = sum(value for node, value in rank.items() if not leaving[node])
        new = dict.fromkeys(nodes, (0.15 + 0.85 * idle) / len(nodes))
        for start, end in links:
            new[end] += 0.85 * rank[start] / leaving[start]
        rank = new
    return rank


@pytest.mark.parametrize("links", [
    [],
    [(1, 2), (1, 2), (1, 3), (2, 2), (3, 1)],
    [(i, i % 6 + 1) for i in range(1, 7)] + [(1, 4)],  # a ring, where ranks settle slowly
    [(i, 6) for i in range(1, 6)],
])
def test_small_graphs(spark, links):
    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    found = pagerank(nodes, spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.id: r.importance for r in found} == pytest.approx(_exact(range(1, 7), links), rel=1e-3)


def test_no_nodes(spark):
    nodes = spark.createDataFrame([], "id long")
    assert pagerank(nodes, spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_importance_of_the_importable_graph(spark, sf_small):
    nodes = {r.id for r in edges.clean_nodes(spark, sf_small).select("id").collect()}
    links = [(r.start_id, r.end_id) for r in edges.loadable_edges(spark, sf_small).collect()]
    found = graphs.node_pagerank(spark, sf_small).collect()
    assert len(found) == len(nodes)
    assert {r.id: r.importance for r in found} == pytest.approx(_exact(nodes, links), rel=1e-3)
