"""The full build, its resume after a stop, and the preprocessing job over raw lines."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from files import part_lines
from graphs import NODE_HEADER_LINE, RELATIONSHIP_HEADER_LINE
from oracle import spark_rows

from edgewright.plans import edges, jobs, raw
from edgewright.schemas import EDGE_SCHEMA, RAW_NODE_SCHEMA
from edgewright.sources import delimited as D
from edgewright.sources import stages as S
from edgewright.sources import tables


def test_build_writes_bundle_equal_to_merged_edges(spark, sf_small, tmp_path):
    result = jobs.build_graph(spark, sf_small, str(tmp_path))
    out = jobs.latest_output(spark, str(tmp_path))
    expected = Counter(spark_rows(edges.merged_edges(spark, sf_small)))
    assert Counter(spark_rows(result)) == expected
    assert Counter(spark_rows(D.read_import_text(spark, f"{out}/relationships", EDGE_SCHEMA))) == expected
    nodes = Counter(spark_rows(edges.clean_nodes(spark, sf_small)))
    assert Counter(spark_rows(D.read_import_text(spark, f"{out}/nodes", RAW_NODE_SCHEMA))) == nodes
    assert part_lines(f"{out}/relationships_header") == [RELATIONSHIP_HEADER_LINE]
    assert part_lines(f"{out}/nodes_header") == [NODE_HEADER_LINE]
    rejects = Counter(spark_rows(S.load_stage(spark, f"{out}/edge_rejects")))
    assert rejects == Counter(spark_rows(edges.edge_rejects(spark, sf_small)))


def test_rerun_publishes_a_new_run_and_keeps_the_old_one(spark, sf_small, tmp_path):
    jobs.build_graph(spark, sf_small, str(tmp_path))
    first = jobs.latest_output(spark, str(tmp_path))
    jobs.build_graph(spark, sf_small, str(tmp_path))
    second = jobs.latest_output(spark, str(tmp_path))
    assert second > first
    assert os.path.exists(os.path.join(first, "relationships"))
    assert Counter(part_lines(f"{first}/relationships")) == Counter(part_lines(f"{second}/relationships"))


@pytest.mark.parametrize("stop", ["relations_with_evidence", "undirected_edges", "nodes"])
def test_resume_after_stop_equals_uninterrupted_run(spark, sf_small, tmp_path, stop):
    out = str(tmp_path)
    with pytest.raises(jobs.BuildStopped):
        jobs.build_graph(spark, sf_small, out, until=stop)
    [build] = glob.glob(f"{out}/_stages/build-*")
    assert S.stage_complete(spark, os.path.join(build, stop))
    assert S.latest_run(spark, out) is None
    # The stage after the stop point is left half-written: files but no commit marker.
    partial = os.path.join(build, "relationships", S.new_version())
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000-stale.parquet"), "w") as handle:
        handle.write("not parquet")
    result = jobs.build_graph(spark, sf_small, out, resume=True)
    assert S.latest_run(spark, out) is not None
    assert Counter(spark_rows(result)) == Counter(spark_rows(edges.merged_edges(spark, sf_small)))


@pytest.mark.parametrize("job", [jobs.build_graph, jobs.build_loadable_graph])
def test_resume_never_uses_stages_of_another_build(spark, sf_small, tmp_path, job):
    out, other = str(tmp_path / "out"), str(tmp_path / "other")
    for table in ("kg_control", "kg_reference", "kg_node"):
        rows = tables.read_table(spark, sf_small, table)
        (rows.limit(0) if table == "kg_control" else rows).write.parquet(f"{other}/{table}.parquet")
    job(spark, other, out)
    with pytest.raises(jobs.BuildStopped):
        jobs.build_graph(spark, sf_small, out, until="relations_with_evidence")
    assert job(spark, other, out, resume=True).count() == 0
    assert job(spark, sf_small, out, resume=True).count() > 0


def test_preprocess_job_writes_bundle_and_quarantine(spark, sf_small, tmp_path):
    lines = tables.extract_lines(spark, sf_small)
    result = jobs.preprocess(spark, lines, str(tmp_path))
    out = jobs.latest_output(spark, str(tmp_path))
    assert Counter(spark_rows(result)) == Counter(spark_rows(raw.bundle_edges(spark, sf_small)))
    q = S.load_stage(spark, f"{out}/quarantine")
    rejects = Counter(spark_rows(raw.parse_rejects(spark, sf_small)))
    assert rejects - Counter(spark_rows(q.select("line_no", "file", "reason"))) == Counter()
    assert part_lines(f"{out}/relationships_header") == [RELATIONSHIP_HEADER_LINE]
    node_rows = Counter(spark_rows(raw.raw_nodes_cleaned(spark, sf_small).drop("line_no")))
    assert Counter(spark_rows(D.read_import_text(spark, f"{out}/nodes", RAW_NODE_SCHEMA))) == node_rows


def test_ingest_counts_add_up(spark, sf_medium, tmp_path):
    lines = tables.extract_lines(spark, sf_medium)
    counts = jobs.ingest_raw_lines(spark, lines, str(tmp_path)).collect()
    assert len(counts) == 4
    rejects = Counter(r.file for r in raw.parse_rejects(spark, sf_medium).collect())
    for r in counts:
        assert r.n_blank + r.n_rejected + r.n_rows == r.n_lines
        assert r.n_rejected == rejects.get(r.file, 0)


def test_evidence_file_keeps_whole_texts(spark, data_root, tmp_path):
    evidence = jobs.build_cited_graph(spark, f"{data_root}/odd", str(tmp_path))
    run = jobs.latest_output(spark, str(tmp_path))
    written = D.read_pipe_text(spark, f"{run}/evidence", evidence.schema)
    expected = evidence.replace("", None)
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, expected.collect()))
    header = spark.read.text(f"{run}/evidence_header").first()[0].split("|")
    assert [name.split(":")[0] for name in header] == evidence.columns
