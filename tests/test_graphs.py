"""Components, surroundings, importable bundle and release changes, against plain Python."""

from __future__ import annotations

from collections import Counter

from oracle import spark_rows

from edgewright.operators.components import connected_components
from edgewright.plans import edges, graphs, jobs, quality
from edgewright.schemas import EDGE_SCHEMA, RAW_NODE_SCHEMA
from edgewright.sources import delimited


def _components(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i + 1, i) for i in range(100, 160)]
    pairs = [*chain, *((-5, i) for i in range(5)), (7, 7), (8, 9), (8, 9), (9, 8)]
    links = spark.createDataFrame([*pairs, (None, 3), (3, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {node: low for node, low in _components(pairs).items() if node != low}
    assert connected_components(links.limit(0), "a", "b").count() == 0


def test_graph_components_cover_every_node(spark, sf_medium):
    nodes = {r.id for r in edges.clean_nodes(spark, sf_medium).select("id").collect()}
    links = [(r.start_id, r.end_id) for r in edges.loadable_edges(spark, sf_medium).collect()]
    expected = {node: node for node in nodes} | _components(links)
    sizes = Counter(expected.values())
    rows = graphs.graph_components(spark, sf_medium).collect()
    assert sorted(map(tuple, rows)) == sorted((n, c, sizes[c]) for n, c in expected.items())


def test_neighbourhood_holds_all_edges_between_selected_nodes(spark, sf_medium):
    links = spark_rows(edges.loadable_edges(spark, sf_medium))
    names = edges.loadable_edges(spark, sf_medium).columns
    start, end = names.index("start_id"), names.index("end_id")
    selected = {r.id for r in edges.clean_nodes(spark, sf_medium).where("label = 'VIRUS'").collect()}
    for _ in range(2):
        selected |= {x for row in links for x in (row[start], row[end])
                     if row[start] in selected or row[end] in selected}
    expected = Counter(row for row in links if row[start] in selected and row[end] in selected)
    assert Counter(spark_rows(graphs.neighbourhood_bundle(spark, sf_medium))) == expected


def test_importable_graph_has_each_node_once(spark, sf_medium):
    rows = graphs.importable_graph(spark, sf_medium).collect()
    nodes = {tuple(r) for r in edges.clean_nodes(spark, sf_medium).select("id", "name", "label").collect()}
    variants = Counter(node[0] for node in nodes)
    assert {r.id: r.n_variants for r in rows} == variants and len(rows) == len(variants)
    assert all((r.id, r.name, r.label) in nodes for r in rows)


def test_entities_under_several_ids_become_one_node(spark, data_root, tmp_path):
    for folder in ("sf0.01", "odd"):
        source, out = f"{data_root}/{folder}", str(tmp_path / folder)
        rows = {tuple(r) for r in edges.clean_nodes(spark, source).select("id", "name", "label").collect()}
        first, same = {}, []
        for node, name, label in sorted(rows):
            if name.upper() not in {"NA", "N/A", "NONE", "NAN", "NULL", "_", ""}:
                same.append((node, first.setdefault((label, name.upper()), node)))
        entity = {node: node for node, _, _ in rows} | _components(same)
        sizes = Counter(entity.values())
        found = graphs.build_merged_entities(spark, source, out).collect()
        assert sorted(map(tuple, found)) == sorted((n, e, sizes[e]) for n, e in entity.items())

        run = jobs.latest_output(spark, out)
        nodes = [tuple(r) for r in delimited.read_import_text(spark, f"{run}/nodes", RAW_NODE_SCHEMA).collect()]
        assert sorted(node[0] for node in nodes) == sorted(sizes)
        assert {(e, name, label) for e, name, label in nodes} <= {(entity[n], name, label) for n, name, label in rows}
        written = delimited.read_import_text(spark, f"{run}/relationships", EDGE_SCHEMA)
        moved = Counter((r.msrc_id, entity[r.start_id], entity[r.end_id])
                        for r in edges.loadable_edges(spark, source).collect())
        assert Counter((r.msrc_id, r.start_id, r.end_id) for r in written.collect()) == moved


def test_chains_of_shared_names_join_entities(spark):
    # Made-up rows: 3 and 5 share a name, 5 and 9 another; labels and missing names keep the rest apart.
    nodes = spark.createDataFrame([
        (5, "Aspirin", "DRUG"), (3, "ASPIRIN", "DRUG"), (5, "asa", "DRUG"), (9, "ASA", "DRUG"), (9, "ASA", "DRUG"),
        (1, "asa", "GENE"), (7, "None", "DRUG"), (8, "none", "DRUG")], "id long, name string, label string")
    found = {tuple(r) for r in graphs.same_entities(nodes).collect()}
    assert found == {(3, 3, 3), (5, 3, 3), (9, 3, 3), (1, 1, 1), (7, 7, 1), (8, 8, 1)}
    assert graphs.same_entities(nodes.limit(0)).count() == 0


def test_release_delta_matches_repeated_rows_one_by_one(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id long, text string")
    new = spark.createDataFrame([(1, "a"), (2, None), (3, "d"), (3, "d")], "id long, text string")
    rows = sorted(map(tuple, graphs.release_delta(old, new).collect()))
    assert rows == [("add", 3, "d"), ("add", 3, "d"), ("remove", 1, "a"), ("remove", 3, "c")]
    assert graphs.release_delta(old, old).count() == 0


def test_ordered_reports_put_the_most_frequent_first(spark, sf_medium):
    for report in (quality.type_counts, quality.organ_counts, quality.zero_ref_types, quality.label_counts,
                   quality.evidence_value_counts):
        df = report(spark, sf_medium)
        keys = [name for name in df.columns if name in ("edge_set", "column_name")]
        count = next(name for name, kind in df.dtypes if kind == "bigint")
        groups = {}
        for row in df.collect():
            groups.setdefault(tuple(row[key] for key in keys), []).append(row[count])
        assert all(counts == sorted(counts, reverse=True) for counts in groups.values()), report.__name__
