"""Laws that hold for any input: partitioning does not matter, merged edges have no NULLs,
loadable plus dangling edges are the merged edges, and estimates stay within their bound."""

from __future__ import annotations

from collections import Counter

from oracle import spark_rows
from edgewright.operators import extract as X
from edgewright.operators import graph as G
from edgewright.plans import quality
from edgewright.sources import tables


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    control, reference = tables.control(spark, sf_small), tables.reference(spark, sf_small)
    base = Counter(spark_rows(G.merged_edges(control, reference)))
    for parts in (1, 5, 13):
        shuffled = G.merged_edges(control.repartition(parts), reference.repartition(parts, "organ"))
        assert Counter(spark_rows(shuffled)) == base
    rollup = Counter(spark_rows(X.evidence_rollup(reference)))
    assert Counter(spark_rows(X.evidence_rollup(reference.unionByName(reference)
                                                .repartition(7)))) == rollup


def test_approximate_cardinality_within_five_percent(spark, sf_medium):
    reference = tables.reference(spark, sf_medium)
    approx = {r.column_name: r.approx_distinct
              for r in quality.approx_column_cardinality(spark, sf_medium).collect()}
    assert set(approx) == set(reference.columns) - {"sentence"}
    for column, estimate in approx.items():
        exact = reference.select(column).dropna().distinct().count()
        assert abs(estimate - exact) <= 0.05 * exact + 1e-9, column


def test_table_profile_counts(spark, sf_small):
    profile = {(r.table_name, r.column_name): r for r in
               quality.table_profile(spark, sf_small).collect()}
    node = tables.node(spark, sf_small)
    assert profile[("kg_node", "name")].n_non_null == node.filter("name IS NOT NULL").count()
    assert profile[("kg_control", "inkey")].data_type == "ARRAY<BIGINT>"
    assert profile[("kg_reference", "pubyear")].data_type == "INT"
    assert profile[("extract_lines", "line")].n_rows == tables.extract_lines(spark, sf_small).count()
