"""Batch jobs: extract the raw datasets, ingest raw extract files, preprocess them into an import
bundle, and build the bundle straight from the source tables with resumable stages.

Every job takes its input and output locations as arguments and returns a DataFrame over what it
wrote. Results are read back from typed Parquet stages, which cuts the lineage: a lost executor
costs a re-read of a stage, not a recomputation from the sources. Nothing is ever deleted: each
run writes a new run folder and publishes it when complete, and the newest published run is the
current output (:func:`latest_output`), so a rerun replaces earlier output for every reader.

The ``*_query`` functions run a job on the tables of one source folder, writing below the
session's checkpoint folder, for use as registered queries.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.operators import clean as C
from edgewright.operators import endpoints as E
from edgewright.operators import extract as X
from edgewright.operators import raw as R
from edgewright.operators.repair import repair_nodes
from edgewright.operators.repeats import distinct_rows
from edgewright.plans import extract as P
from edgewright.plans.edges import LOADABLE_EDGES_SQL
from edgewright.schemas import (
    EDGE_SCHEMA,
    EVIDENCE_HEADER,
    NODE_HEADER,
    RAW_ATTRIBUTE_SCHEMA,
    RAW_DIRECTED_SCHEMA,
    RAW_FILES,
    RAW_NODE_SCHEMA,
    RAW_UNDIRECTED_SCHEMA,
    RELATIONSHIP_HEADER,
)
from edgewright.session import run_folder
from edgewright.sources import delimited as D
from edgewright.sources import stages as S
from edgewright.sources import tables
from edgewright.sources.extract_text import BLANK_LINE, NULL_LINE


CLEAN_NODE_SCHEMA = RAW_NODE_SCHEMA


def write_bundle(spark: SparkSession, edges: DataFrame, nodes: DataFrame, run_dir: str) -> None:
    """Write import data files and their separate header files; data files have no header."""
    D.write_pipe_text(edges, f"{run_dir}/relationships")
    D.write_header(spark, RELATIONSHIP_HEADER, f"{run_dir}/relationships_header")
    D.write_pipe_text(nodes, f"{run_dir}/nodes")
    D.write_header(spark, NODE_HEADER, f"{run_dir}/nodes_header")


def latest_output(spark: SparkSession, out_dir: str) -> str:
    """The folder of the newest published run of a job writing below ``out_dir``."""
    run = S.latest_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no published run below {out_dir}")
    return run


# ---------------------------------------------------------------- extract job

EXTRACT_FILES = {
    "directed": ("directional_rels_raw", RAW_DIRECTED_SCHEMA),
    "undirected": ("bidirectional_rels_raw", RAW_UNDIRECTED_SCHEMA),
    "attribute": ("attribute_rels_raw", RAW_ATTRIBUTE_SCHEMA),
    "nodes": ("nodes_raw", RAW_NODE_SCHEMA),
}


def extract_all(spark: SparkSession, source: str | tables.SourceTables, out_dir: str) -> DataFrame:
    """Write the four raw extracts as pipe-delimited text; return rows read back per dataset.

    ``source`` is a folder of Parquet tables, or the tables themselves.

    The files go to a new run folder below ``out_dir``, published when all four are written, so
    the newest published run replaces earlier extracts for every reader. The evidence roll-up and
    join run once, saved as a stage split by relation shape; the directed and undirected extracts
    are written from that stage.
    """
    run = S.new_run(out_dir)
    control, reference, node, _ = tables.source_tables(spark, source)
    stage = f"{run}/_stages/relations_with_evidence"
    relations = X.relations_with_evidence(control, reference)
    S.save_stage(relations, stage, partition_by=["shape"])
    joined = S.load_stage(spark, stage, relations.schema)
    datasets = {
        "directed": X.directed_rows(joined),
        "undirected": X.undirected_rows(joined),
        "attribute": X.extract_attribute(control),
        "nodes": X.extract_nodes(node),
    }
    counts = None
    for name, df in datasets.items():
        folder, schema = EXTRACT_FILES[name]
        D.write_pipe_text(df, f"{run}/{folder}")
        back = D.read_pipe_text(spark, f"{run}/{folder}", schema)
        count = back.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"), "n_rows")
        counts = count if counts is None else counts.unionByName(count)
    S.publish(spark, run)
    return counts


def extract_all_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_all(spark, source_dir, run_folder(spark, "extract"))


# ---------------------------------------------------------------- ingest job

def _ingest(spark: SparkSession, lines: DataFrame, run: str) -> DataFrame:
    """Parse and save all lines in one pass, each with its ``outcome``; returns what was saved."""
    outcome = (F.when(F.col("reason").isNull(), F.lit("rows")).when(F.col("reason") == BLANK_LINE, F.lit("blank"))
               .when(F.col("reason") == NULL_LINE, F.lit("null")).otherwise(F.lit("rejects")))
    typed = R.annotated_files(lines, keep_blank=True).withColumn("outcome", outcome)
    S.save_stage(typed, f"{run}/typed", partition_by=["file", "outcome"])
    # A stage without rows has no files to infer the columns from.
    return S.load_stage(spark, f"{run}/typed", typed.schema)


def ingest_raw_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate every raw line, save typed rows and the quarantine per file, report counts.

    All lines are parsed in one pass and saved once in a new run folder, partitioned by ``file``
    and by ``outcome``: 'rows' holds the typed rows, 'rejects' the quarantine with its reason, and
    'blank' the lines without text, which are only counted.
    """
    run = S.new_run(out_dir)
    typed = _ingest(spark, lines, run)
    S.publish(spark, run)
    return ingest_counts(typed)


def typed_rows(typed: DataFrame, file: str) -> DataFrame:
    """Typed rows of one raw file among the saved lines."""
    return typed.filter((F.col("file") == file) & (F.col("outcome") == "rows")).select(
        "line_no", *R.LAYOUTS[file].names)


def quarantine(typed: DataFrame) -> DataFrame:
    """Rejected lines of all raw files among the saved ones, with the reason."""
    return typed.filter(F.col("outcome") == "rejects").select("line_no", "file", "reason")


def ingest_counts(typed: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, rejected lines and typed rows. Only folder names are read."""
    return typed.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *(F.count_if(F.col("outcome") == outcome).alias(name) for name, outcome in (
            ("n_blank", "blank"), ("n_rejected", "rejects"), ("n_rows", "rows"))))


def raw_extract_ingest_query(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = tables.extract_lines(spark, source_dir)
    return ingest_raw_lines(spark, lines, run_folder(spark, "ingest"))


# ---------------------------------------------------------------- preprocess job

def preprocess(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """From raw extract lines to an import bundle; returns the relationship rows written.

    Lines are ingested with their declared layouts (bad lines quarantined), edge rows that
    cannot become an edge join the quarantine, and the relationship and node files are written
    with their header files, all in a new run folder published at the end.
    """
    run = S.new_run(out_dir)
    typed = _ingest(spark, lines, run)
    rows = {f: typed_rows(typed, f) for f in RAW_FILES}
    unusable = R.unusable_edge_rows(rows)
    S.save_stage(quarantine(typed).unionByName(unusable), f"{run}/quarantine")
    S.save_stage(R.raw_merged_edges(rows), f"{run}/_stages/relationships")
    S.save_stage(R.raw_nodes(rows).select("id", "name", "label"), f"{run}/_stages/nodes")
    edges = S.load_stage(spark, f"{run}/_stages/relationships", EDGE_SCHEMA)
    nodes = S.load_stage(spark, f"{run}/_stages/nodes", CLEAN_NODE_SCHEMA)
    write_bundle(spark, edges, nodes, run)
    S.publish(spark, run)
    return edges


def graph_bundle_query(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = tables.extract_lines(spark, source_dir)
    return preprocess(spark, lines, run_folder(spark, "bundle"))


def import_extracts(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """From the text files of :func:`extract_all` to an import bundle; returns its relationship rows.

    Unlike :func:`preprocess`, which takes single lines, this reads whole records, whose quoted values
    may hold line breaks, and the node file is quoted too. A record that does not fit its layout fails
    the job. Each part file is parsed once, by one task, and saved with its types. Relations that
    cannot become an edge go to ``edge_rejects``.
    """
    run = S.new_run(out_dir)
    rows = {}
    for name, (file, schema) in EXTRACT_FILES.items():
        stage = f"{run}/_stages/{file}"
        S.save_stage(D.read_pipe_text(spark, f"{folder}/{file}", schema), stage)
        rows[name] = S.load_stage(spark, stage, schema)
    S.save_stage(C.edge_rejects(rows["directed"], rows["undirected"]), f"{run}/edge_rejects")
    merged = C.merge_edges(C.directed_edges(rows["directed"]), C.undirected_edges(rows["undirected"]),
                           C.attribute_edges(rows["attribute"]))
    S.save_stage(merged, f"{run}/_stages/relationships")
    edges = S.load_stage(spark, f"{run}/_stages/relationships", EDGE_SCHEMA)
    write_bundle(spark, edges, C.clean_nodes(rows["nodes"]), run)
    S.publish(spark, run)
    return edges


def text_extract_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four raw extracts as text, then build the import bundle from those files alone."""
    folder = run_folder(spark, "text-import")
    extract_all(spark, source_dir, f"{folder}/extracts")
    return import_extracts(spark, latest_output(spark, f"{folder}/extracts"), f"{folder}/bundle")


# ---------------------------------------------------------------- full build from the tables

BUILD_PREFIX = "build-"
BUILD_STAGES = [
    "relations_with_evidence", "attribute_extract", "nodes_extract",
    "directed_edges", "undirected_edges", "attribute_edges", "nodes", "relationships",
]


class BuildStopped(Exception):
    """Raised by :func:`build_graph` after the stage named by ``until``."""


def _build_folder(spark: SparkSession, source_name: str, out_dir: str, resume: bool) -> str:
    """Folder for the stages of one build from one source.

    It is a new one, or with ``resume`` that of the newest build, provided that this build is of the
    same source and was not finished.
    """
    source = hashlib.sha256(source_name.encode()).hexdigest()[:16]
    fs, builds = S.filesystem(spark, f"{out_dir}/_stages")
    names = [status.getPath().getName() for status in fs.listStatus(builds)] if fs.exists(builds) else []
    newest = max((name for name in names if name.startswith(BUILD_PREFIX)), default="")
    folder = f"{out_dir}/_stages/{newest}"
    if resume and newest.endswith(f".{source}") and not S.exists(spark, f"{folder}/_published"):
        return folder
    return f"{out_dir}/_stages/{S.new_version(BUILD_PREFIX)}.{source}"


def _build_stages(spark: SparkSession, source: tables.SourceTables, stage_dir: str,
                  until: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(relationships, nodes, rejects) of the build, each read back from its stage."""
    control, reference, node, _ = source

    def stage(name: str, build, schema=None, partition_by=None) -> DataFrame:
        path = f"{stage_dir}/{name}"
        if not S.stage_complete(spark, path):
            S.save_stage(build(), path, partition_by)
        df = S.load_stage(spark, path, schema or build().schema)
        if name == until:
            raise BuildStopped(name)
        return df

    joined = stage("relations_with_evidence",
                   lambda: X.relations_with_evidence(control, reference, rollup=X.compact_evidence_rollup),
                   partition_by=["shape"])
    directed_extract = X.directed_rows(joined)
    undirected_extract = X.undirected_rows(joined)
    attribute_extract = stage("attribute_extract", lambda: X.extract_attribute(control),
                              RAW_ATTRIBUTE_SCHEMA)
    nodes_extract = stage("nodes_extract", lambda: X.extract_nodes(node), RAW_NODE_SCHEMA)
    directed = stage("directed_edges", lambda: C.directed_edges(directed_extract))
    undirected = stage("undirected_edges", lambda: C.undirected_edges(undirected_extract))
    attribute = stage("attribute_edges", lambda: C.attribute_edges(attribute_extract))
    nodes = stage("nodes", lambda: C.clean_nodes(nodes_extract), CLEAN_NODE_SCHEMA)
    edges = stage("relationships", lambda: C.merge_edges(directed, undirected, attribute, distinct=distinct_rows),
                  EDGE_SCHEMA)
    return edges, nodes, C.edge_rejects_of_joined(joined)


def build_graph(spark: SparkSession, source: str | tables.SourceTables, out_dir: str, resume: bool = False,
                until: str | None = None) -> DataFrame:
    """Build the import bundle from the source tables through typed stages.

    ``source`` is a folder of Parquet tables, or the tables themselves, read from a database or a dump.

    Each build has a folder of its own in ``out_dir/_stages``. With ``resume``, the newest build goes
    on if it was of the same source and did not finish: complete stages (those with Spark's commit
    marker) are read back, an interrupted one is redone. Otherwise a new build starts. The tables of
    a source must not change between a stop and the resume. ``until`` stops after the
    named stage, raising :class:`BuildStopped`. The bundle and the rejected relations
    (``edge_rejects``) go to a new run folder, published when complete, which replaces earlier
    runs for readers of :func:`latest_output`. Returns the relationship rows.
    """
    if until is not None and until not in BUILD_STAGES:
        raise ValueError(f"unknown stage {until!r}")
    source = tables.source_tables(spark, source)
    build = _build_folder(spark, source.name, out_dir, resume)
    edges, nodes, rejects = _build_stages(spark, source, build, until)
    run = S.new_run(out_dir)
    S.save_stage(rejects, f"{run}/edge_rejects")
    write_bundle(spark, edges, nodes, run)
    S.publish(spark, run)
    S.publish(spark, build)
    return edges


def graph_import_from_tables_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_graph(spark, source_dir, run_folder(spark, "graph"))


def graph_import_resume_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a build after the cleaned directed edges, then resume it to the end."""
    out_dir = run_folder(spark, "graph-resume")
    try:
        build_graph(spark, source_dir, out_dir, until="directed_edges")
    except BuildStopped:
        pass
    return build_graph(spark, source_dir, out_dir, resume=True)


def _write_loadable(spark: SparkSession, source: tables.SourceTables, out_dir: str,
                    resume: bool) -> tuple[str, str, DataFrame]:
    """Write a run of loadable edges, not yet published: (run folder, build folder, loadable edges).

    Loadable and dangling edges come from one annotated stage, so together they are exactly the
    merged relationship set.
    """
    build = _build_folder(spark, source.name, out_dir, resume)
    edges, nodes, rejects = _build_stages(spark, source, build, None)
    S.save_stage(E.annotate_endpoints(edges, nodes), f"{build}/checked_relationships")
    checked = S.load_stage(spark, f"{build}/checked_relationships")
    ok = F.col("start_known") & F.col("end_known")
    loadable = checked.filter(ok).select(*EDGE_SCHEMA.names)
    missing = (F.when(~F.col("start_known") & ~F.col("end_known"), F.lit("both"))
               .when(~F.col("start_known"), F.lit("start")).otherwise(F.lit("end")))
    dangling = checked.filter(~ok).select(*EDGE_SCHEMA.names, missing.alias("missing"))
    run = S.new_run(out_dir)
    S.save_stage(rejects, f"{run}/edge_rejects")
    write_bundle(spark, loadable, nodes, run)
    D.write_pipe_text(dangling, f"{run}/dangling_relationships")
    return run, build, loadable


def build_loadable_graph(spark: SparkSession, source: str | tables.SourceTables, out_dir: str,
                         resume: bool = False) -> DataFrame:
    """Import bundle of the edges whose endpoints exist; dangling edges written as rejects."""
    run, build, loadable = _write_loadable(spark, tables.source_tables(spark, source), out_dir, resume)
    S.publish(spark, run)
    S.publish(spark, build)
    return loadable


def build_cited_graph(spark: SparkSession, source: str | tables.SourceTables, out_dir: str,
                      resume: bool = False) -> DataFrame:
    """The bundle of :func:`build_loadable_graph` with the literature; returns the evidence rows.

    ``evidence`` holds every distinct evidence row of a relation that has a loadable edge, unchanged
    and once, however many edges the relation has.
    """
    source = tables.source_tables(spark, source)
    run, build, loadable = _write_loadable(spark, source, out_dir, resume)
    S.save_stage(loadable.select(F.col("msrc_id").alias("id")).distinct(), f"{run}/_stages/cited")
    cited = E.broadcast_if_few(S.load_stage(spark, f"{run}/_stages/cited"))
    # Whole rows are long; most of them need not be shuffled to find the repeated ones.
    kept = distinct_rows(source.reference.join(cited, "id", "left_semi"))
    S.save_stage(kept.withColumnRenamed("id", "msrc_id"), f"{run}/_stages/evidence")
    evidence = S.load_stage(spark, f"{run}/_stages/evidence")
    D.write_pipe_text(evidence, f"{run}/evidence")
    D.write_header(spark, EVIDENCE_HEADER, f"{run}/evidence_header")
    S.publish(spark, run)
    S.publish(spark, build)
    return evidence


def loadable_graph_bundle_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_loadable_graph(spark, source_dir, run_folder(spark, "loadable"))


def cited_graph_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evidence that goes along with the loadable graph."""
    return build_cited_graph(spark, source_dir, run_folder(spark, "cited"))


# ---------------------------------------------------------------- node file repair

def repair_node_file(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read a node file with quotes honoured, recover swallowed records, clean and write them.

    Returns the repaired node rows, read back from their typed stage; the node data file and its
    header file are written to a new run folder below ``out_dir``.
    """
    run = S.new_run(out_dir)
    quoted = D.read_quoted_nodes(spark, path)
    S.save_stage(repair_nodes(quoted), f"{run}/_stages/nodes")
    nodes = S.load_stage(spark, f"{run}/_stages/nodes", CLEAN_NODE_SCHEMA)
    D.write_pipe_text(nodes, f"{run}/nodes")
    D.write_header(spark, NODE_HEADER, f"{run}/nodes_header")
    S.publish(spark, run)
    return nodes


def _extract_counts_sql() -> str:
    parts = {
        "directed": P.EXTRACT_DIRECTED_SQL,
        "undirected": P.EXTRACT_UNDIRECTED_SQL,
        "attribute": P.EXTRACT_ATTRIBUTE_SQL,
        "nodes": P.EXTRACT_NODES_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS dataset, count(*) AS n_rows FROM ({sql})" for name, sql in parts.items())


# Reference SQL: rows per raw extract, which reading the written files back must reproduce.
EXTRACT_ALL_SQL = _extract_counts_sql()

# Reference SQL: the evidence file of the bundle with literature.
CITED_GRAPH_BUNDLE_SQL = f"""
SELECT DISTINCT id AS msrc_id, * EXCLUDE (id) FROM kg_reference
WHERE id IN (SELECT msrc_id FROM ({LOADABLE_EDGES_SQL}))
"""
