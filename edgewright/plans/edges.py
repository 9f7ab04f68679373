"""Edge and node queries: the cleaned edge sets, the merged relationship set, nodes, endpoint
checks, and reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.functions import normalize_cell
from edgewright.operators import clean as C
from edgewright.operators import endpoints as E
from edgewright.operators import extract as X
from edgewright.operators import graph as G
from edgewright.plans.extract import EXTRACT_DIRECTED_SQL, EXTRACT_UNDIRECTED_SQL
from edgewright.plans.sqltext import clean, mark, strip
from edgewright.schemas import EDGE_COLUMNS, EVIDENCE_COLUMNS
from edgewright.sources import tables


def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.control(spark, source_dir), tables.reference(spark, source_dir)


def directed_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned directed edges: trimmed text, typed ids and count."""
    return C.directed_edges(X.extract_directed(*_sources(spark, source_dir)))


def undirected_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned undirected edges between the first two stored members."""
    return C.undirected_edges(X.extract_undirected(*_sources(spark, source_dir)))


def attribute_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned attribute edges, typed by their relationship with '-' as '_'."""
    return C.attribute_edges(X.extract_attribute(tables.control(spark, source_dir)))


def edge_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relations of the directed and undirected extracts that cannot become an edge."""
    return G.rejects_of(*_sources(spark, source_dir))


def merged_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """All edges in one 17-column relationship set."""
    return G.merged_edges(*_sources(spark, source_dir))


def clean_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned node rows; repeats kept."""
    return G.graph_nodes(tables.node(spark, source_dir))


def loadable_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged edges whose endpoints both exist as cleaned node ids."""
    return E.loadable_edges(merged_edges(spark, source_dir), clean_nodes(spark, source_dir),
                            E.possible_endpoints(tables.control(spark, source_dir)))


def loadable_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """``start_id`` and ``end_id`` of the loadable edges, as often as there, without rolling up their texts."""
    control, reference = _sources(spark, source_dir)
    return E.loadable_edges(G.counted_links(control, reference), clean_nodes(spark, source_dir),
                            E.possible_endpoints(control))


def dangling_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged edges with a missing start or end node, and which side is missing."""
    return E.dangling_edges(merged_edges(spark, source_dir), clean_nodes(spark, source_dir),
                            E.possible_endpoints(tables.control(spark, source_dir)))


def duplicate_node_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Node ids on more than one cleaned node row, which an importer rejects."""
    nodes = clean_nodes(spark, source_dir)
    # Two distinct counts multiply their rows, so only those of repeated ids get there.
    repeated = nodes.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    return (nodes.join(repeated, "id").groupBy("id", "n_rows")
            .agg(F.count_distinct("name").alias("n_names"), F.count_distinct("label").alias("n_labels")))


def parallel_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """(start, end, type) triples held by edges of two or more relations."""
    edges = merged_edges(spark, source_dir)
    return (edges.groupBy("start_id", "end_id", "type")
            .agg(F.count(F.lit(1)).alias("n_edges"),
                 F.count_distinct("msrc_id").alias("n_relations"))
            .filter(F.col("n_relations") > 1))


def normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evidence cells as the merged output shows them: trimmed, missing texts as '_'."""
    reference = tables.reference(spark, source_dir)
    return reference.select("id", *[normalize_cell(c).alias(c) for c in EVIDENCE_COLUMNS])


# Reference SQL: cleaned edge sets as the three extracts followed by the cleaning rules.
_DIRECTED_EXTRACT = f"SELECT * EXCLUDE (id2) FROM ({EXTRACT_DIRECTED_SQL})"

_UNDIRECTED_EXTRACT = f"""
SELECT * REPLACE (inoutkey[1] AS start_id, inoutkey[2] AS end_id) FROM ({EXTRACT_UNDIRECTED_SQL})
"""


def _cleaned(columns: list[str]) -> str:
    return ", ".join(
        c if c in ("msrc_id", "start_id", "end_id", "ref_count") else f"{clean(c)} AS {c}"
        for c in columns)


_UNDIRECTED_COLUMNS = [c for c in EDGE_COLUMNS if c not in ("nct_id", "phase")]

DIRECTED_EDGES_SQL = f"""
SELECT {_cleaned(EDGE_COLUMNS)} FROM ({_DIRECTED_EXTRACT}) WHERE ref_count IS NOT NULL
"""

UNDIRECTED_EDGES_SQL = f"""
SELECT {_cleaned(_UNDIRECTED_COLUMNS)} FROM ({_UNDIRECTED_EXTRACT})
WHERE ref_count IS NOT NULL AND start_id IS NOT NULL AND end_id IS NOT NULL
"""

ATTRIBUTE_EDGES_SQL = f"""
SELECT id AS msrc_id, inkey[1] AS start_id, replace({strip('relationship')}, '-', '_') AS type,
       outkey[1] AS end_id
FROM kg_control
WHERE id = attributes AND inkey[1] IS NOT NULL AND outkey[1] IS NOT NULL
  AND relationship <> ''
"""

EDGE_REJECTS_SQL = """
SELECT c.id AS msrc_id, 'directed' AS edge_set, 'null_ref_count' AS reason
FROM kg_control c WHERE c.inkey[1] IS NOT NULL AND c.outkey[1] IS NOT NULL
  AND c.num_refs IS NULL AND c.id IN (SELECT id FROM kg_reference)
UNION ALL
SELECT c.id, 'undirected', 'null_ref_count'
FROM kg_control c WHERE c.inkey[1] IS NULL AND c.outkey[1] IS NULL
  AND c.num_refs IS NULL AND c.id IN (SELECT id FROM kg_reference)
UNION ALL
SELECT c.id, 'undirected', 'short_inoutkey'
FROM kg_control c WHERE c.inkey[1] IS NULL AND c.outkey[1] IS NULL
  AND (c.inoutkey[1] IS NULL OR c.inoutkey[2] IS NULL) AND c.id IN (SELECT id FROM kg_reference)
"""


def _marked(columns: list[str]) -> str:
    out = []
    for c in columns:
        if c in ("msrc_id", "start_id", "end_id"):
            out.append(c)
        elif c == "ref_count":
            out.append("CAST(coalesce(ref_count, 0) AS INTEGER) AS ref_count")
        else:
            out.append(f"{mark(c)} AS {c}")
    return ", ".join(out)


_ALL = ", ".join(EDGE_COLUMNS)

MERGED_EDGES_SQL = f"""
WITH u AS (
  SELECT {_ALL} FROM ({DIRECTED_EDGES_SQL})
  UNION ALL
  SELECT {", ".join(c if c in _UNDIRECTED_COLUMNS else f"CAST(NULL AS VARCHAR) AS {c}"
                    for c in EDGE_COLUMNS)} FROM ({UNDIRECTED_EDGES_SQL})
  UNION ALL
  SELECT {", ".join(c if c in ("msrc_id", "start_id", "type", "end_id")
                    else ("CAST(NULL AS INTEGER) AS ref_count" if c == "ref_count"
                          else f"CAST(NULL AS VARCHAR) AS {c}")
                    for c in EDGE_COLUMNS)} FROM ({ATTRIBUTE_EDGES_SQL})
), d AS (SELECT DISTINCT {_marked(EDGE_COLUMNS)} FROM u)
SELECT {", ".join("upper(type) AS type" if c == "type" else c for c in EDGE_COLUMNS)} FROM d
"""

CLEAN_NODES_SQL = f"""
SELECT id, regexp_replace({strip('name')}, ';;?', ':', 'g') AS name, upper({strip('nodetype')}) AS label
FROM kg_node WHERE id IS NOT NULL AND name IS NOT NULL AND nodetype IS NOT NULL
"""

LOADABLE_EDGES_SQL = f"""
SELECT m.* FROM ({MERGED_EDGES_SQL}) m
WHERE m.start_id IN (SELECT id FROM ({CLEAN_NODES_SQL}))
  AND m.end_id IN (SELECT id FROM ({CLEAN_NODES_SQL}))
"""

DANGLING_EDGES_SQL = f"""
WITH n AS (SELECT DISTINCT id FROM ({CLEAN_NODES_SQL})),
m AS (SELECT *, start_id IN (SELECT id FROM n) AS s_ok, end_id IN (SELECT id FROM n) AS e_ok
      FROM ({MERGED_EDGES_SQL}))
SELECT {_ALL}, CASE WHEN NOT s_ok AND NOT e_ok THEN 'both' WHEN NOT s_ok THEN 'start'
                    ELSE 'end' END AS missing
FROM m WHERE NOT (s_ok AND e_ok)
"""

DUPLICATE_NODE_IDS_SQL = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT name) AS n_names, count(DISTINCT label) AS n_labels
FROM ({CLEAN_NODES_SQL}) GROUP BY id HAVING count(*) > 1
"""

PARALLEL_EDGES_SQL = f"""
SELECT start_id, end_id, type, count(*) AS n_edges, count(DISTINCT msrc_id) AS n_relations
FROM ({MERGED_EDGES_SQL}) GROUP BY start_id, end_id, type HAVING count(DISTINCT msrc_id) > 1
"""

NORMALIZE_TEXT_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = '' OR {strip(c)} IN ('nan', 'None') THEN '_' "
    f"ELSE {strip(c)} END AS {c}" for c in EVIDENCE_COLUMNS) + " FROM kg_reference"


def node_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per endpoint id of the merged set: out-, in- and total degree, and whether it is a node.

    Both endpoints of every edge feed one aggregation, combined map-side, so a hub node that a
    large share of edges points at costs one partial count per task.
    """
    ends = merged_edges(spark, source_dir).select(F.inline(F.array(
        F.struct(F.col("start_id").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("end_id").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    degrees = ends.groupBy("id").agg(F.sum("o").cast("long").alias("out_degree"),
                                     F.sum("i").cast("long").alias("in_degree"))
    known = clean_nodes(spark, source_dir).select("id").distinct().withColumn(
        "is_node", F.lit(True))
    return degrees.join(known, "id", "left").select(
        "id", "out_degree", "in_degree", (F.col("out_degree") + F.col("in_degree")).alias("degree"),
        F.coalesce("is_node", F.lit(False)).alias("is_node"))


def label_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged edges per (start label, type, end label); a missing node has label NULL.

    An id with several cleaned rows takes its smallest label, so every edge counts once.
    """
    merged = merged_edges(spark, source_dir)
    labels = clean_nodes(spark, source_dir).groupBy("id").agg(F.min("label").alias("label"))
    starts = labels.select(F.col("id").alias("start_id"), F.col("label").alias("start_label"))
    ends = labels.select(F.col("id").alias("end_id"), F.col("label").alias("end_label"))
    return (merged.select("start_id", "type", "end_id")
            .join(starts, "start_id", "left").join(ends, "end_id", "left")
            .groupBy("start_label", "type", "end_label").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "start_label", "type", "end_label"))


NODE_DEGREES_SQL = f"""
WITH e AS (SELECT start_id, end_id FROM ({MERGED_EDGES_SQL})),
d AS (SELECT id, sum(o) AS out_degree, sum(i) AS in_degree
      FROM (SELECT start_id AS id, 1 AS o, 0 AS i FROM e UNION ALL
            SELECT end_id, 0, 1 FROM e) GROUP BY id)
SELECT id, CAST(out_degree AS BIGINT) AS out_degree, CAST(in_degree AS BIGINT) AS in_degree,
       CAST(out_degree + in_degree AS BIGINT) AS degree,
       id IN (SELECT id FROM ({CLEAN_NODES_SQL})) AS is_node
FROM d
"""

LABEL_PAIR_COUNTS_SQL = f"""
WITH l AS (SELECT id, min(label) AS label FROM ({CLEAN_NODES_SQL}) GROUP BY id)
SELECT s.label AS start_label, m.type, t.label AS end_label, count(*) AS n
FROM ({MERGED_EDGES_SQL}) m LEFT JOIN l s ON m.start_id = s.id LEFT JOIN l t ON m.end_id = t.id
GROUP BY ALL
"""
