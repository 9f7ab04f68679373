"""Sinks and sources: what is written reads back unchanged."""

from __future__ import annotations

from collections import Counter

from files import part_lines
from graphs import BIG, control_df, node_df, reference_df
from oracle import spark_rows

from edgewright.operators import extract as X
from edgewright.operators import graph as G
from edgewright.plans import jobs, roundtrips
from edgewright.schemas import EDGE_SCHEMA, RAW_DIRECTED_SCHEMA, RAW_NODE_SCHEMA, RAW_UNDIRECTED_SCHEMA
from edgewright.sources import delimited as D
from edgewright.sources import stages as S

# Made-up cell values holding the characters the text dialects must carry.
TRICKY = ["a|b", 'say "hi"', '"open', "line\nbreak", "cr\rhere", " padded ", "bone, marrow",
          "α-β", "", None]


def _directed(spark):
    control = control_df(spark, [(i, [BIG + i], [-BIG - i], None, t, None, i, i)
                                 for i, t in enumerate(TRICKY, start=1)])
    reference = reference_df(spark, [{"id": i, "effect": t, "tissue": t, "phase": t}
                                     for i, t in enumerate(TRICKY, start=1)])
    return X.extract_directed(control, reference)


def test_raw_extract_roundtrip_keeps_tricky_text(spark, tmp_path):
    extract = _directed(spark)
    D.write_pipe_text(extract, str(tmp_path / "d"))
    back = D.read_pipe_text(spark, str(tmp_path / "d"), RAW_DIRECTED_SCHEMA)
    expected = [tuple(None if v == "" else v for v in row) for row in spark_rows(extract)]
    assert Counter(spark_rows(back)) == Counter(expected)


def test_member_lists_roundtrip(spark, tmp_path):
    control = control_df(spark, [(1, None, None, [BIG, 2, 3], "B", "x", 9, 1),
                                 (2, None, None, [], "B", None, 9, 1),
                                 (3, None, None, None, "B", None, 9, 1),
                                 (4, None, None, [5, None], "B", None, 9, 1)])
    reference = reference_df(spark, [{"id": i} for i in (1, 2, 3, 4)])
    extract = X.extract_undirected(control, reference)
    D.write_pipe_text(extract, str(tmp_path / "u"))
    assert sorted(part_lines(str(tmp_path / "u")))[0].startswith(f"1||[{BIG}, 2, 3]|B|x|")
    back = D.read_pipe_text(spark, str(tmp_path / "u"), RAW_UNDIRECTED_SCHEMA)
    assert Counter(spark_rows(back)) == Counter(spark_rows(extract))


def test_import_files_roundtrip(spark, tmp_path):
    control = control_df(spark, [(1, [10], [20], None, "A", None, 2, 1)])
    reference = reference_df(spark, [{"id": 1, "effect": t} for t in TRICKY])
    merged = G.merged_edges(control, reference)
    nodes = G.graph_nodes(node_df(spark, [(10, t, "p") for t in TRICKY if t is not None]))
    D.write_pipe_text(merged.repartition(3), str(tmp_path / "r"))
    D.write_pipe_text(nodes.repartition(3), str(tmp_path / "n"))
    assert Counter(spark_rows(D.read_import_text(spark, str(tmp_path / "r"), EDGE_SCHEMA))) == \
        Counter(spark_rows(merged))
    assert Counter(spark_rows(D.read_import_text(spark, str(tmp_path / "n"), RAW_NODE_SCHEMA))) == \
        Counter(spark_rows(nodes))


def test_unquoted_roundtrip_returns_rows_without_pipes_or_breaks(spark, tmp_path):
    names = ["plain", '"open quote', "a|b", "x\ny", "p\rq", "semi;colon", "None"]
    nodes = X.extract_nodes(node_df(spark, [(i, n, "L") for i, n in enumerate(names)]))
    D.write_unquoted(nodes, str(tmp_path / "nodes_raw"))
    back = roundtrips.read_unquoted_nodes(spark, str(tmp_path / "nodes_raw"))
    assert sorted(tuple(r) for r in back.collect()) == [
        (0, "plain", "L"), (1, '"open quote', "L"), (5, "semi;colon", "L"), (6, "None", "L")]


def test_stage_roundtrip_keeps_types(spark, tmp_path):
    extract = _directed(spark)
    S.save_stage(extract, str(tmp_path / "s"))
    back = S.load_stage(spark, str(tmp_path / "s"), RAW_DIRECTED_SCHEMA)
    assert not S.stage_complete(spark, str(tmp_path / "missing"))
    assert back.schema == extract.schema or back.dtypes == extract.dtypes
    assert Counter(spark_rows(back)) == Counter(spark_rows(extract))
    assert S.stage_complete(spark, str(tmp_path / "s"))


def test_extract_all_counts_match_the_extracts(spark, sf_small, tmp_path):
    counts = {r.dataset: r.n_rows for r in jobs.extract_all(spark, sf_small, str(tmp_path)).collect()}
    run = jobs.latest_output(spark, str(tmp_path))
    from edgewright.plans import extract
    assert counts == {
        "directed": extract.extract_directed(spark, sf_small).count(),
        "undirected": extract.extract_undirected(spark, sf_small).count(),
        "attribute": extract.extract_attribute(spark, sf_small).count(),
        "nodes": extract.extract_nodes(spark, sf_small).count(),
    }
    for folder in ("directional_rels_raw", "nodes_raw"):
        assert not any(line.startswith("msrc_id") or line.startswith("id|")
                       for line in part_lines(f"{run}/{folder}"))


def test_header_inside_data_files_is_an_option(spark, tmp_path):
    from graphs import RELATIONSHIP_HEADER_LINE
    from edgewright.schemas import RELATIONSHIP_HEADER
    control = control_df(spark, [(1, [10], [20], None, "A", None, 2, 1)])
    reference = reference_df(spark, [{"id": 1}])
    merged = G.merged_edges(control, reference).toDF(*RELATIONSHIP_HEADER)
    D.write_pipe_text(merged.coalesce(1), str(tmp_path / "with"), header=True)
    assert part_lines(str(tmp_path / "with"))[0] == RELATIONSHIP_HEADER_LINE
    D.write_pipe_text(merged.coalesce(1), str(tmp_path / "without"))
    assert part_lines(str(tmp_path / "without"))[0].startswith("1|10|A|")


def test_empty_extract_reads_back_empty_with_its_schema(spark, tmp_path):
    empty = spark.createDataFrame([], RAW_DIRECTED_SCHEMA)
    D.write_pipe_text(empty, str(tmp_path / "empty"))
    back = D.read_pipe_text(spark, str(tmp_path / "empty"), RAW_DIRECTED_SCHEMA)
    assert back.count() == 0 and back.schema == RAW_DIRECTED_SCHEMA
