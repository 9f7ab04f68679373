"""Extract queries over the source tables and the relation-placement reports built on them.

Each query is a function of a session and the folder holding the source tables. The ``*_SQL``
constants state the same results in DuckDB SQL, written in the join-then-group shape of a
database extract, as an independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.functions import first_member, member, member_count
from edgewright.operators import extract as X
from edgewright.operators.repeats import repeated_rows
from edgewright.plans.sqltext import rollups
from edgewright.schemas import CONTEXT_COLUMNS
from edgewright.sources import tables


def extract_directed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directed relations with evidence: endpoints, type, count and twelve evidence roll-ups."""
    return X.extract_directed(tables.control(spark, source_dir),
                              tables.reference(spark, source_dir))


def extract_undirected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undirected relations with evidence: member list, relationship and ten roll-ups."""
    return X.extract_undirected(tables.control(spark, source_dir),
                                tables.reference(spark, source_dir))


def extract_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute relations (id equals attributes) with both endpoints."""
    return X.extract_attribute(tables.control(spark, source_dir))


def extract_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete node rows: id, name and label all present."""
    return X.extract_nodes(tables.node(spark, source_dir))


def evidence_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per evidence id: row count and the twelve distinct-value roll-ups."""
    return X.evidence_rollup(tables.reference(spark, source_dir), count_rows=True)


def endpoint_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per relation, the endpoint candidates the edge rules look at."""
    return tables.control(spark, source_dir).select(
        "id",
        first_member("inkey").alias("in_first"),
        first_member("outkey").alias("out_first"),
        member("inoutkey", 1).alias("io_first"),
        member("inoutkey", 2).alias("io_second"),
        member_count("inoutkey").alias("n_io"),
    )


def _placement(spark: SparkSession, source_dir: str) -> DataFrame:
    control = X.with_endpoints(tables.control(spark, source_dir))
    evidence_ids = tables.reference(spark, source_dir).select("id").distinct()
    flagged = control.join(evidence_ids.withColumn("has_evidence", F.lit(True)), "id", "left")
    has_evidence = F.coalesce(F.col("has_evidence"), F.lit(False))
    shape = F.col("shape")
    directed = (shape == X.DIRECTED) & has_evidence
    undirected = (shape == X.UNDIRECTED) & has_evidence
    attribute = (shape == X.DIRECTED) & F.coalesce(F.col("id") == F.col("attributes"), F.lit(False))
    return flagged.select(
        "id", "controltype", "shape",
        has_evidence.alias("has_evidence"),
        directed.alias("directed"),
        undirected.alias("undirected"),
        attribute.alias("attribute"),
        (directed | undirected | attribute).alias("placed"),
    )


def relation_edge_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every relation, which of the directed, undirected and attribute sets it lands in."""
    return _placement(spark, source_dir).select(
        "id", "has_evidence", "directed", "undirected", "attribute", "placed")


def unplaced_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relations in no edge set, with the reason."""
    placement = _placement(spark, source_dir)
    reason = F.when(F.col("shape") == X.ONE_ENDPOINT, F.lit("one_endpoint")).otherwise(
        F.lit("no_evidence"))
    return placement.filter(~F.col("placed")).select("id", reason.alias("reason"), "controltype")


def relations_without_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relations no evidence row refers to, which the evidence join drops."""
    evidence_ids = tables.reference(spark, source_dir).select("id").distinct()
    return (tables.control(spark, source_dir)
            .join(evidence_ids, "id", "left_anti")
            .select("id", "controltype", "num_refs"))


def orphan_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evidence ids matching no relation, with their row counts."""
    counts = tables.reference(spark, source_dir).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(tables.control(spark, source_dir).select("id"), "id", "left_anti")


def evidence_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per relation: evidence rows, distinct whole evidence rows, and the stored count.

    All rows are counted per relation; the surplus copies of repeated rows are then taken off. So no
    relation's rows are gathered in one place, and few sentences are shuffled.
    """
    reference = tables.reference(spark, source_dir)
    surplus = repeated_rows(reference).select("id", F.lit(0).cast("long").alias("n"), (F.col("n_copies") - 1).alias("surplus"))
    counted = reference.groupBy("id").agg(F.count("*").alias("n")).select("id", "n", F.lit(0).cast("long").alias("surplus"))
    per_id = counted.union(surplus).groupBy("id").agg(
        F.sum("n").alias("n_evidence"), F.sum(F.col("n") - F.col("surplus")).alias("n_distinct_evidence"))
    return tables.control(spark, source_dir).select("id", "num_refs").join(
        per_id, "id", "left").select(
        "id",
        F.coalesce("n_evidence", F.lit(0)).cast("long").alias("n_evidence"),
        F.coalesce("n_distinct_evidence", F.lit(0)).cast("long").alias("n_distinct_evidence"),
        "num_refs",
    )


def undirected_extra_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undirected relations whose member list holds more than the two members an edge uses."""
    extract = extract_undirected(spark, source_dir)
    n = F.size("inoutkey")
    return extract.filter(n > 2).select(
        "msrc_id",
        member("inoutkey", 1).alias("start_id"),
        member("inoutkey", 2).alias("end_id"),
        n.alias("n_members"),
        (n - 2).alias("ignored"),
    )


def untyped_attribute_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute relations dropped from the graph because their relationship type is missing."""
    extract = extract_attribute(spark, source_dir)
    state = F.when(F.col("type").isNull(), F.lit("null")).when(F.col("type") == "", F.lit("empty"))
    return extract.select("msrc_id", "start_id", "end_id", state.alias("type_state")).filter(
        F.col("type_state").isNotNull())


def evidence_year_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per relation with evidence: first and last publication year and the rows with a year.

    One aggregation, combined map-side; evidence of ids absent from the relation table is left
    out by a join with the (one row per id) result.
    """
    spans = tables.reference(spark, source_dir).groupBy("id").agg(
        F.min("pubyear").alias("first_year"), F.max("pubyear").alias("last_year"),
        F.count("pubyear").alias("n_dated"), F.count(F.lit(1)).alias("n_rows"))
    return tables.control(spark, source_dir).select("id").join(spans, "id")


EXTRACT_ATTRIBUTE_SQL = """
SELECT id AS msrc_id, inkey[1] AS start_id, attributes AS id2, relationship AS type,
       outkey[1] AS end_id
FROM kg_control
WHERE id = attributes AND inkey[1] IS NOT NULL AND outkey[1] IS NOT NULL
"""

EXTRACT_NODES_SQL = """
SELECT id, name, nodetype AS label FROM kg_node
WHERE id IS NOT NULL AND name IS NOT NULL AND nodetype IS NOT NULL
"""

EVIDENCE_ROLLUP_SQL = f"""
SELECT id, count(*) AS n_rows, {rollups()} FROM kg_reference GROUP BY id
"""

# Relations with their roll-ups; both kinds of edge start from these rows.
RELATIONS_WITH_EVIDENCE_SQL = f"""
SELECT c.*, e.* EXCLUDE (id) FROM kg_control c JOIN ({EVIDENCE_ROLLUP_SQL}) e ON e.id = c.id
"""

EXTRACT_DIRECTED_SQL = f"""
SELECT id AS msrc_id, inkey[1] AS start_id, controltype AS type, effect, mechanism,
       num_refs AS ref_count, outkey[1] AS end_id, id AS id2, {', '.join(CONTEXT_COLUMNS)}, nct_id, phase
FROM ({RELATIONS_WITH_EVIDENCE_SQL}) WHERE inkey[1] IS NOT NULL AND outkey[1] IS NOT NULL
"""

EXTRACT_UNDIRECTED_SQL = f"""
SELECT id AS msrc_id, NULL::BIGINT AS start_id, inoutkey, controltype AS type, relationship, effect,
       mechanism, num_refs AS ref_count, NULL::BIGINT AS end_id, id AS id2, {', '.join(CONTEXT_COLUMNS)}
FROM ({RELATIONS_WITH_EVIDENCE_SQL}) WHERE inkey[1] IS NULL AND outkey[1] IS NULL
"""

ENDPOINT_PAIRS_SQL = """
SELECT id, inkey[1] AS in_first, outkey[1] AS out_first, inoutkey[1] AS io_first,
       inoutkey[2] AS io_second, CAST(coalesce(len(inoutkey), 0) AS INTEGER) AS n_io
FROM kg_control
"""

_PLACEMENT_CTE = """
WITH p AS (
  SELECT id, controltype, inkey[1] AS s, outkey[1] AS e, attributes,
         id IN (SELECT id FROM kg_reference) AS has_evidence
  FROM kg_control
), q AS (
  SELECT *, (s IS NOT NULL AND e IS NOT NULL AND has_evidence) AS directed,
            (s IS NULL AND e IS NULL AND has_evidence) AS undirected,
            (s IS NOT NULL AND e IS NOT NULL AND coalesce(id = attributes, false)) AS attribute
  FROM p
)
"""

RELATION_EDGE_SETS_SQL = _PLACEMENT_CTE + """
SELECT id, has_evidence, directed, undirected, attribute,
       directed OR undirected OR attribute AS placed
FROM q
"""

UNPLACED_RELATIONS_SQL = _PLACEMENT_CTE + """
SELECT id, CASE WHEN (s IS NULL) <> (e IS NULL) THEN 'one_endpoint' ELSE 'no_evidence' END
       AS reason, controltype
FROM q WHERE NOT (directed OR undirected OR attribute)
"""

RELATIONS_WITHOUT_EVIDENCE_SQL = """
SELECT id, controltype, num_refs FROM kg_control
WHERE id NOT IN (SELECT id FROM kg_reference)
"""

ORPHAN_EVIDENCE_SQL = """
SELECT id, count(*) AS n_rows FROM kg_reference
WHERE id NOT IN (SELECT id FROM kg_control) GROUP BY id
"""

EVIDENCE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM kg_reference)
SELECT c.id,
       (SELECT count(*) FROM kg_reference r WHERE r.id = c.id) AS n_evidence,
       (SELECT count(*) FROM d WHERE d.id = c.id) AS n_distinct_evidence,
       c.num_refs
FROM kg_control c
"""

UNDIRECTED_EXTRA_MEMBERS_SQL = """
SELECT id AS msrc_id, inoutkey[1] AS start_id, inoutkey[2] AS end_id,
       CAST(len(inoutkey) AS INTEGER) AS n_members, CAST(len(inoutkey) - 2 AS INTEGER) AS ignored
FROM kg_control
WHERE inkey[1] IS NULL AND outkey[1] IS NULL AND len(inoutkey) > 2
  AND id IN (SELECT id FROM kg_reference)
"""

UNTYPED_ATTRIBUTE_RELATIONS_SQL = """
SELECT id AS msrc_id, inkey[1] AS start_id, outkey[1] AS end_id,
       CASE WHEN relationship IS NULL THEN 'null' ELSE 'empty' END AS type_state
FROM kg_control
WHERE id = attributes AND inkey[1] IS NOT NULL AND outkey[1] IS NOT NULL
  AND (relationship IS NULL OR relationship = '')
"""

# The directed extract as it reads back from text: an empty roll-up becomes NULL.
EXTRACT_DIRECTED_SQL_READ_BACK = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in ("type", "effect", "mechanism", *CONTEXT_COLUMNS, "nct_id",
                                        "phase") else c
    for c in ["msrc_id", "start_id", "type", "effect", "mechanism", "ref_count", "end_id", "id2",
              *CONTEXT_COLUMNS, "nct_id", "phase"]) + f" FROM ({EXTRACT_DIRECTED_SQL})"

EVIDENCE_YEAR_SPAN_SQL = """
SELECT r.id, min(r.pubyear) AS first_year, max(r.pubyear) AS last_year,
       count(r.pubyear) AS n_dated, count(*) AS n_rows
FROM kg_reference r WHERE r.id IN (SELECT id FROM kg_control) GROUP BY r.id
"""
