"""Import bundles built from text: the written extracts, raw files read by line, and table dumps."""

from __future__ import annotations

from collections import Counter

from graphs import control_df, golden, node_df, reference_df
from oracle import spark_rows

from edgewright.operators import graph
from edgewright.plans import edges, jobs, raw
from edgewright.schemas import NODE_SCHEMA, RAW_FILES, RAW_NODE_SCHEMA
from edgewright.sources import delimited as D
from edgewright.sources import dump, tables
from edgewright.sources import stages as S

# Made-up cell texts with everything that the extracts have to quote, and texts that look empty.
ODD_TEXTS = ['a|b', '"open', 'in "the" middle', 'two\nlines', 'old\r\nlines', 'cr\rinside', 'back\\slash\\',
             'bone, marrow', '   ', '', 'None', '\\N', '\\t', '#hash', "x\ty"]


def _odd_tables(spark) -> tables.SourceTables:
    ids = range(1, len(ODD_TEXTS) + 1)
    control = control_df(spark, [
        *((i, [i], [i + 1], None, text, None, 0, 1) for i, text in zip(ids, ODD_TEXTS)),
        (101, None, [], [1, 2, 3], "Binding", "x", 0, 4), (102, None, None, [1, None], "Binding", "x", 0, 4),
        (103, [1], [2], None, "Binding", "x", 0, None)])
    evidence = reference_df(spark, [
        *({"id": i, "organ": text, "tissue": text} for i, text in zip(ids, ODD_TEXTS)),
        *({"id": i, "effect": "positive"} for i in (101, 102, 103))])
    return tables.SourceTables(control, evidence, node_df(spark, [(i, t, "Protein") for i, t in zip(ids, ODD_TEXTS)]),
                               "odd texts")


def test_import_of_written_extracts_equals_the_merged_edges(spark, tmp_path):
    source = _odd_tables(spark)
    jobs.extract_all(spark, source, str(tmp_path / "extracts"))
    out = str(tmp_path / "bundle")
    result = jobs.import_extracts(spark, jobs.latest_output(spark, str(tmp_path / "extracts")), out)
    assert Counter(spark_rows(result)) == Counter(spark_rows(graph.merged_edges(source.control, source.reference)))
    run = jobs.latest_output(spark, out)
    rejects = {tuple(r) for r in S.load_stage(spark, f"{run}/edge_rejects").collect()}
    assert rejects == {(102, "undirected", "short_inoutkey"), (103, "directed", "null_ref_count")}
    nodes = D.read_import_text(spark, f"{run}/nodes", RAW_NODE_SCHEMA)
    assert Counter(spark_rows(nodes)) == Counter(spark_rows(graph.graph_nodes(source.node)))


def test_extracts_without_rows_give_an_empty_bundle(spark, tmp_path):
    source = tables.SourceTables(*(t.limit(0) for t in golden(spark)), "empty")
    jobs.extract_all(spark, source, str(tmp_path / "extracts"))
    extracts = jobs.latest_output(spark, str(tmp_path / "extracts"))
    assert jobs.import_extracts(spark, extracts, str(tmp_path / "bundle")).count() == 0


def test_build_takes_tables_from_any_source(spark, tmp_path):
    source = _odd_tables(spark)
    result = jobs.build_graph(spark, source, str(tmp_path))
    assert Counter(spark_rows(result)) == Counter(spark_rows(graph.merged_edges(source.control, source.reference)))


def test_preprocess_reads_a_folder_of_raw_text_files(spark, sf_small, tmp_path):
    lines = tables.extract_lines(spark, sf_small)
    for file in RAW_FILES:
        lines.where(lines.file == file).select("line").write.text(f"{tmp_path}/raw/{file}")
    result = jobs.preprocess(spark, D.read_extract_lines(spark, f"{tmp_path}/raw"), f"{tmp_path}/out")
    assert Counter(spark_rows(result)) == Counter(spark_rows(raw.bundle_edges(spark, sf_small)))


def test_dump_fields_become_the_values_they_stand_for(spark, tmp_path):
    # Made-up dump lines; the third name is a doubled backslash before an n, not a line feed.
    (tmp_path / "nodes").write_text("-5\ta\\tb\\nc\\rd\t\n6\t\\N\t\\\\N\n7\tx\\\\n\\\\\\n\t\"q|\n", encoding="utf-8")
    rows = {tuple(r) for r in dump.read_dump(spark, str(tmp_path / "nodes"), NODE_SCHEMA).collect()}
    assert rows == {(-5, "a\tb\nc\rd", ""), (6, None, "\\N"), (7, "x\\n\\\n", '"q|')}


def test_dumped_member_lists(spark, tmp_path):
    (tmp_path / "control").write_text("1\t{1,NULL}\t{}\t\\N\tt\t\\N\t9\t\\N\n", encoding="utf-8")
    [row] = dump.read_dump(spark, str(tmp_path / "control"), tables.SCHEMAS["kg_control"]).collect()
    assert tuple(row) == (1, [1, None], [], None, "t", None, 9, None)


def test_rejects_need_evidence(spark):
    control = control_df(spark, [(i, [1], [2], None, "t", None, 0, None) for i in (1, 2)])
    evidence = reference_df(spark, [{"id": 2}, {"id": 2}])
    assert [r.msrc_id for r in graph.rejects_of(control, evidence).collect()] == [2]


def test_repeated_ids_are_found_before_names_are_counted(spark, sf_small):
    plan = edges.duplicate_node_ids(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Join")


def test_preprocess_without_lines_gives_an_empty_bundle(spark, sf_small, tmp_path):
    lines = tables.extract_lines(spark, sf_small).limit(0)
    assert jobs.preprocess(spark, lines, f"{tmp_path}/out").count() == 0
    assert jobs.ingest_raw_lines(spark, lines, f"{tmp_path}/ingest").count() == 0
