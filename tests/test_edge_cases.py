"""Edge cases of the cleaning and merge rules, on rows made up for the tests."""

from __future__ import annotations

import pytest
from graphs import control_df, node_df, reference_df
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from edgewright.operators import clean as C
from edgewright.operators import extract as X
from edgewright.operators import graph as G
from edgewright.schemas import EDGE_COLUMNS, EDGE_SCHEMA


def _edge(spark, **values):
    row = {c: None for c in EDGE_COLUMNS}
    row.update({"msrc_id": 1, "start_id": 1, "end_id": 2, "type": "T", "ref_count": 1})
    row.update(values)
    return spark.createDataFrame([tuple(row[c] for c in EDGE_COLUMNS)], EDGE_SCHEMA)


def _merge(spark, *edges):
    directed = edges[0]
    for e in edges[1:]:
        directed = directed.unionByName(e)
    empty_u = spark.createDataFrame([], directed.drop("nct_id", "phase").schema)
    empty_a = spark.createDataFrame([], directed.select("msrc_id", "start_id", "type", "end_id").schema)
    return C.merge_edges(directed, empty_u, empty_a)


def test_same_edge_twice_gives_one_row(spark):
    assert _merge(spark, _edge(spark), _edge(spark)).count() == 1


def test_edges_differing_only_in_msrc_id_both_stay(spark):
    assert _merge(spark, _edge(spark), _edge(spark, msrc_id=2)).count() == 2


def test_type_case_variants_both_stay_and_become_equal(spark):
    rows = _merge(spark, _edge(spark, type="Binding"), _edge(spark, type="BINDING")).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].type == "BINDING"


def test_missing_markers_and_phase_text(spark):
    rows = _merge(spark, _edge(spark, phase="2", effect="None", organ="nan"),
                  _edge(spark, msrc_id=2, phase=None, effect="None, x", organ="")).collect()
    by_id = {r.msrc_id: r for r in rows}
    assert (by_id[1].phase, by_id[1].effect, by_id[1].organ) == ("2", "_", "_")
    assert (by_id[2].phase, by_id[2].effect, by_id[2].organ) == ("_", "None, x", "")
    assert all(v is not None for r in rows for v in r)


def _rollup(spark, values):
    reference = reference_df(spark, [{"id": 1, "effect": v} for v in values])
    return X.evidence_rollup(reference).collect()[0].effect


def test_rollup_sorts_by_code_point_and_drops_nulls(spark):
    assert _rollup(spark, ["b", "B", "a", "b", None]) == "B, a, b"


def test_rollup_keeps_empty_string_as_a_value(spark):
    assert _rollup(spark, ["", "x"]) == ", x"


def test_rollup_keeps_missing_texts(spark):
    assert _rollup(spark, ["None", "x"]) == "None, x"


def test_rollup_of_nulls_is_null(spark):
    assert _rollup(spark, [None, None]) is None


def test_compact_rollup_shuffles_one_set_and_gives_the_same_rows(spark):
    evidence = reference_df(spark, [
        {"id": 1, "effect": "b", "organ": "Ab"}, {"id": 1, "effect": "", "organ": "é, x"}, {"id": 1, "effect": "b"},
        {"id": 1, "effect": "Ba", "phase": "nan"}, {"id": 2}, {"id": None, "tissue": "A\nline"}])
    compact, plain = X.compact_evidence_rollup(evidence), X.evidence_rollup(evidence)
    assert compact.schema == plain.schema
    assert sorted(map(repr, compact.collect())) == sorted(map(repr, plain.collect()))
    plan = compact._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_collect_set(") == 1


def _directed(spark, num_refs=1, effect=None):
    control = control_df(spark, [(1, [10], [20], None, " Binding\t", None, 2, num_refs)])
    reference = reference_df(spark, [{"id": 1, "effect": effect}])
    return control, reference


def test_blank_evidence_cell_becomes_empty_text(spark):
    control, reference = _directed(spark, effect="   ")
    edge = C.directed_edges(X.extract_directed(control, reference)).collect()[0]
    assert edge.effect == "" and edge.type == "Binding"


def test_large_reference_count_stays(spark):
    control, reference = _directed(spark, num_refs=40000)
    assert G.merged_edges(control, reference).collect()[0].ref_count == 40000


def test_null_reference_count_is_rejected_or_raises(spark):
    control, reference = _directed(spark, num_refs=None)
    extract = X.extract_directed(control, reference)
    assert C.directed_edges(extract).count() == 0
    empty_u = X.extract_undirected(control, reference)
    rejects = C.edge_rejects(extract, empty_u).collect()
    assert [(r.msrc_id, r.edge_set, r.reason) for r in rejects] == [(1, "directed", "null_ref_count")]
    with pytest.raises((Py4JJavaError, PySparkException)):
        C.directed_edges(extract, on_reject="raise").collect()


def test_short_member_lists_are_rejected(spark):
    control = control_df(spark, [
        (1, None, None, None, "B", None, 9, 1),
        (2, None, None, [5], "B", None, 9, None),
        (3, [], [], [5, None], "B", None, 9, 1),
        (4, None, None, [5, 6, 7], "B", None, 9, 1),
    ])
    reference = reference_df(spark, [{"id": i} for i in (1, 2, 3, 4)])
    extract = X.extract_undirected(control, reference)
    edges = C.undirected_edges(extract).collect()
    assert [(r.msrc_id, r.start_id, r.end_id) for r in edges] == [(4, 5, 6)]
    rejects = sorted((r.msrc_id, r.reason) for r in
                     C.edge_rejects(X.extract_directed(control, reference), extract).collect())
    assert rejects == [(1, "short_inoutkey"), (2, "null_ref_count"), (2, "short_inoutkey"),
                       (3, "short_inoutkey")]


def test_nodes_keep_repeats_and_token_names(spark):
    nodes = node_df(spark, [(1, "NA", "p"), (1, "NA", "p"), (2, " a;;;b ", " protein")])
    rows = sorted(tuple(r) for r in G.graph_nodes(nodes).collect())
    assert rows == [(1, "NA", "P"), (1, "NA", "P"), (2, "a::b", "PROTEIN")]


def test_strip_removes_unicode_whitespace_only_at_the_ends(spark):
    nodes = node_df(spark, [(1, " 　a b \x1c", "\tx\r\n")])
    assert tuple(G.graph_nodes(nodes).collect()[0]) == (1, "a b", "X")


def test_empty_inputs_give_empty_results_with_schema(spark):
    control = control_df(spark, [])
    reference = reference_df(spark, [])
    merged = G.merged_edges(control, reference)
    assert merged.columns == EDGE_COLUMNS and merged.count() == 0


def test_extra_missing_texts_can_be_marked(spark):
    edge = _edge(spark, effect="NA", organ="N/A", tissue="None")
    empty_u = spark.createDataFrame([], edge.drop("nct_id", "phase").schema)
    default = C.merge_edges(edge, empty_u).collect()[0]
    assert (default.effect, default.organ, default.tissue) == ("NA", "N/A", "_")
    extra = C.merge_edges(edge, empty_u, missing_texts=("nan", "None", "NA", "N/A")).collect()[0]
    assert (extra.effect, extra.organ, extra.tissue) == ("_", "_", "_")
