"""The hand-written golden graph, from source tables to import files."""

from __future__ import annotations

from collections import Counter

from graphs import (
    BIG,
    GOLDEN_NODES,
    GOLDEN_RELATIONSHIPS,
    NODE_HEADER_LINE,
    RELATIONSHIP_HEADER_LINE,
    golden,
)
from files import part_lines

from edgewright.operators import clean as C
from edgewright.operators import extract as X
from edgewright.operators import graph as G
from edgewright.plans.jobs import write_bundle


def _line(row) -> str:
    return "|".join(str(v) for v in row)


def test_merged_edges_match_golden(spark):
    control, reference, _ = golden(spark)
    merged = G.merged_edges(control, reference)
    assert Counter(_line(r) for r in merged.collect()) == Counter(GOLDEN_RELATIONSHIPS)


def test_bundle_files_match_golden(spark, tmp_path):
    control, reference, node = golden(spark)
    write_bundle(spark, G.merged_edges(control, reference), G.graph_nodes(node), str(tmp_path))
    assert Counter(part_lines(str(tmp_path / "relationships"))) == Counter(GOLDEN_RELATIONSHIPS)
    assert Counter(part_lines(str(tmp_path / "nodes"))) == Counter(GOLDEN_NODES)
    assert part_lines(str(tmp_path / "relationships_header")) == [RELATIONSHIP_HEADER_LINE]
    assert part_lines(str(tmp_path / "nodes_header")) == [NODE_HEADER_LINE]
    assert len(list((tmp_path / "nodes_header").glob("part-*"))) == 1


def test_extracts_of_golden_graph(spark):
    control, reference, node = golden(spark)
    directed = {r.msrc_id: r for r in X.extract_directed(control, reference).collect()}
    assert set(directed) == {1, 3}
    assert directed[1].effect == "negative, positive"
    assert directed[1].organ == "liver, lung"
    assert directed[1].phase == "Phase 2"
    assert directed[1].end_id == 20
    assert directed[3].effect is None
    undirected = X.extract_undirected(control, reference).collect()
    assert [(r.msrc_id, r.inoutkey, r.effect) for r in undirected] == [(2, [30, 10, 20], "None")]
    attribute = sorted((r.msrc_id, r.type) for r in X.extract_attribute(control).collect())
    assert attribute == [(3, "is-a"), (6, None), (7, "part-of")]
    assert X.extract_nodes(node).count() == 4


def test_one_edge_per_undirected_relation_between_first_two_members(spark):
    control, reference, _ = golden(spark)
    edges = C.undirected_edges(X.extract_undirected(control, reference)).collect()
    assert [(r.start_id, r.end_id) for r in edges] == [(30, 10)]


def test_big_ids_stay_exact(spark):
    control, reference, _ = golden(spark)
    ends = {r.end_id for r in G.merged_edges(control, reference).collect()}
    assert BIG in ends
