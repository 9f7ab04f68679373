"""Data-quality reports: frequencies, null and missing-token profiles, table profiles, node
name checks and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.functions import colons_for_semicolons, strip
from edgewright.functions.text import TOKEN_NAMES
from edgewright.operators import clean as C
from edgewright.operators import extract as X
from edgewright.operators import graph as G
from edgewright.operators import profile as P
from edgewright.operators.repeats import repeated_rows
from edgewright.plans.edges import (
    ATTRIBUTE_EDGES_SQL,
    CLEAN_NODES_SQL,
    DIRECTED_EDGES_SQL,
    MERGED_EDGES_SQL,
    UNDIRECTED_EDGES_SQL,
)
from edgewright.plans.edges import clean_nodes as clean_nodes_query
from edgewright.plans.edges import merged_edges as merged_edges_query
from edgewright.plans.sqltext import strip as sql_strip
from edgewright.schemas import (
    ATTRIBUTE_EDGE_COLUMNS,
    CONTROL_TABLE,
    EDGE_COLUMNS,
    EVIDENCE_COLUMNS,
    EXTRACT_LINES_TABLE,
    NODE_TABLE,
    REFERENCE_TABLE,
    UNDIRECTED_EDGE_COLUMNS,
)
from edgewright.sources import tables


def type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edges per type in each cleaned edge set and in the merged set, most frequent first.

    An edge of the merged set is a group of equal rows, which share their relation id, so a group is
    small. Each group lists the sets and types that its rows came from and adds itself as a merged
    edge. Thus one aggregation serves both counts, and the evidence is rolled up once. Hashing the
    attribute edges by relation id, as the roll-up join hashes the others, saves a shuffle of the edges.
    """
    control = tables.control(spark, source_dir)
    reference = tables.reference(spark, source_dir)
    attribute = (C.attribute_edges(X.extract_attribute(control))
                 .withColumn(G.EDGE_SET, F.lit("attribute")).repartition("msrc_id"))
    sets = G.evidence_edges(control, reference).unionByName(attribute, allowMissingColumns=True)
    merged = (sets.select(F.struct(G.EDGE_SET, "type").alias("origin"), *C.marked_edge())
              .groupBy(*EDGE_COLUMNS).agg(F.collect_list("origin").alias("origins")))
    as_merged = F.struct(F.lit("merged").alias(G.EDGE_SET), F.upper("type").alias("type"))
    return (merged.select(F.explode(F.concat("origins", F.array(as_merged))).alias("edge")).select("edge.*")
            .filter(F.col("type").isNotNull()).groupBy(G.EDGE_SET, "type").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "type", G.EDGE_SET))


def organ_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged edges per whole organ roll-up value, most frequent first."""
    return P.frequencies(merged_edges_query(spark, source_dir), "organ")


def zero_ref_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types of merged edges whose reference count is zero, with counts."""
    merged = merged_edges_query(spark, source_dir)
    return P.frequencies(merged.filter(F.col("ref_count") == 0), "type")


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL cells per column of each cleaned edge set and of their padded union.

    One aggregation grouped by edge set counts the NULLs of every column; the union's counts
    are the sums over the sets, a column a set lacks counting as NULL on all its rows.
    """
    control = tables.control(spark, source_dir)
    reference = tables.reference(spark, source_dir)
    per_set = G.all_edge_sets(control, reference).groupBy(G.EDGE_SET).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in EDGE_COLUMNS])
    # Edge sets without rows are reported too.
    sets = spark.createDataFrame([(name,) for name in SET_COLUMNS], f"{G.EDGE_SET} string")
    per_set = sets.join(per_set, G.EDGE_SET, "left").na.fill(0)
    long = per_set.unpivot([G.EDGE_SET, "n_rows"], EDGE_COLUMNS, "column_name", "n_null")
    columns = F.create_map(*[x for name, cols in SET_COLUMNS.items()
                             for x in (F.lit(name), F.array(*[F.lit(c) for c in cols]))])
    own = long.filter(F.array_contains(columns[F.col(G.EDGE_SET)], F.col("column_name")))
    union = long.groupBy("column_name").agg(F.sum("n_null").alias("n_null"),
                                            F.sum("n_rows").alias("n_rows"))
    return own.select(G.EDGE_SET, "column_name", "n_null", "n_rows").unionByName(
        union.select(F.lit("union").alias(G.EDGE_SET), "column_name",
                     F.col("n_null").cast("long"), F.col("n_rows").cast("long")))


SET_COLUMNS = {
    "directed": EDGE_COLUMNS,
    "undirected": UNDIRECTED_EDGE_COLUMNS,
    "attribute": ATTRIBUTE_EDGE_COLUMNS,
}


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column types and non-null counts of each source table."""
    out = None
    for name in (CONTROL_TABLE, REFERENCE_TABLE, NODE_TABLE, EXTRACT_LINES_TABLE):
        part = P.non_null_counts(tables.read_table(spark, source_dir, name)).select(
            F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


LONGEST_NAMES_K = 20
PREVIEW_ROWS_N = 10


def longest_names(spark: SparkSession, source_dir: str, k: int = LONGEST_NAMES_K) -> DataFrame:
    """The k cleaned nodes with the longest names (in code points), ties by id then name."""
    nodes = clean_nodes_query(spark, source_dir).withColumn("name_length", F.length("name"))
    return P.top_k(nodes, k, F.desc("name_length"), "id", "name")


def semicolon_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Node rows whose names contain ';', with the name they get once cleaned."""
    nodes = X.extract_nodes(tables.node(spark, source_dir))
    return nodes.filter(F.col("name").contains(";")).select(
        "id", "name", F.col("name").contains(";;").alias("has_double"),
        colons_for_semicolons(strip("name")).alias("cleaned_name"))


def preview_rows(spark: SparkSession, source_dir: str, n: int = PREVIEW_ROWS_N) -> DataFrame:
    """The first n cleaned node rows by id, then name, then label."""
    return P.top_k(clean_nodes_query(spark, source_dir), n, "id", "name", "label")


def nodes_with_id(nodes: DataFrame, node_id: int) -> DataFrame:
    """Every row of ``nodes`` with exactly this 64-bit id."""
    return nodes.filter(F.col("id") == F.lit(node_id).cast("long"))


def node_by_id(spark: SparkSession, source_dir: str, node_id: int | None = None) -> DataFrame:
    """Cleaned node rows with the given id; without one, the rows of the largest node id."""
    nodes = clean_nodes_query(spark, source_dir)
    if node_id is not None:
        return nodes_with_id(nodes, node_id)
    largest = nodes.agg(F.max("id").alias("id"))
    return nodes.join(F.broadcast(largest), "id").select("id", "name", "label")


def label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned nodes per label, with distinct ids, most frequent first."""
    nodes = clean_nodes_query(spark, source_dir)
    return (nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_distinct("id").alias("n_ids"))
            .orderBy(F.desc("n"), "label"))


def evidence_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per exact non-null value of each evidence column."""
    return P.value_counts(tables.reference(spark, source_dir), EVIDENCE_COLUMNS)


def missing_token_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per evidence column: NULL, empty, blank, 'None' and 'nan' cells."""
    reference = tables.reference(spark, source_dir)
    kinds = ("n_null", "n_empty", "n_blank", "n_none", "n_nan")

    def counts(c: str):
        col = F.col(c)
        stripped = strip(col)
        return F.struct(
            F.count_if(col.isNull()).alias("n_null"),
            F.count_if(col == "").alias("n_empty"),
            F.count_if((col != "") & (stripped == "")).alias("n_blank"),
            F.count_if(stripped == "None").alias("n_none"),
            F.count_if(stripped == "nan").alias("n_nan"),
        ).alias(c)

    row = reference.agg(*[counts(c) for c in EVIDENCE_COLUMNS])
    long = row.unpivot([], EVIDENCE_COLUMNS, "column_name", "counts")
    return long.select("column_name", *[F.col(f"counts.{k}").alias(k) for k in kinds])


# Base-2 logarithm of the registers of a distinct-count sketch: estimates have a standard error of
# 0.8%, so they land within 5% of the exact count with a wide margin.
SKETCH_SIZE = 14


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct values per evidence-table column (HyperLogLog sketches of the values' hashes)."""
    reference = tables.reference(spark, source_dir)
    columns = [c for c in reference.columns if c != "sentence"]
    row = reference.agg(F.count(F.lit(1)).alias("n_rows"), *[
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SKETCH_SIZE))
        .cast("double").alias(c) for c in columns])
    return row.unpivot(["n_rows"], columns, "column_name", "approx_distinct").select(
        "column_name", "approx_distinct", "n_rows")


def repeated_evidence_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole evidence rows loaded two or more times, with their number of copies."""
    reference = tables.reference(spark, source_dir)
    return repeated_rows(reference.select("id", *EVIDENCE_COLUMNS, "sentence", "pubyear"))


def token_named_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned nodes named by a missing-value text or nothing."""
    return clean_nodes_query(spark, source_dir).filter(F.col("name").isin(*TOKEN_NAMES))


def export_unsafe_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Node names that break an unquoted pipe-delimited export."""
    nodes = X.extract_nodes(tables.node(spark, source_dir))
    name = F.col("name")
    stripped = strip(name)
    quotes = F.length(stripped) - F.length(F.replace(stripped, F.lit('"'), F.lit("")))
    flagged = nodes.select(
        "id", "name",
        name.contains("|").alias("has_pipe"),
        (name.contains("\r") | name.contains("\n")).alias("has_break"),
        (stripped.startswith('"') & (quotes == 1)).alias("unclosed_quote"),
    )
    return flagged.filter(F.col("has_pipe") | F.col("has_break") | F.col("unclosed_quote"))


ORGAN_COUNTS_SQL = f"""
SELECT organ, count(*) AS n FROM ({MERGED_EDGES_SQL}) GROUP BY organ
"""

ZERO_REF_TYPES_SQL = f"""
SELECT type, count(*) AS n FROM ({MERGED_EDGES_SQL}) WHERE ref_count = 0 GROUP BY type
"""

LABEL_COUNTS_SQL = f"""
SELECT label, count(*) AS n, count(DISTINCT id) AS n_ids FROM ({CLEAN_NODES_SQL}) GROUP BY label
"""

SEMICOLON_NAMES_SQL = f"""
SELECT id, name, contains(name, ';;') AS has_double,
       regexp_replace({sql_strip('name')}, ';;?', ':', 'g') AS cleaned_name
FROM kg_node
WHERE id IS NOT NULL AND name IS NOT NULL AND nodetype IS NOT NULL AND contains(name, ';')
"""

TOKEN_NAMED_NODES_SQL = f"""
SELECT * FROM ({CLEAN_NODES_SQL})
WHERE name IN ('NA', 'N/A', 'None', 'nan', 'NULL', 'null', '_', '')
"""

LONGEST_NAMES_SQL = f"""
SELECT id, name, label, CAST(length(name) AS INTEGER) AS name_length FROM ({CLEAN_NODES_SQL})
ORDER BY length(name) DESC, id, name LIMIT {LONGEST_NAMES_K}
"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_NODES_SQL}) ORDER BY id, name, label LIMIT {PREVIEW_ROWS_N}
"""

NODE_BY_ID_SQL = f"""
SELECT * FROM ({CLEAN_NODES_SQL}) WHERE id = (SELECT max(id) FROM ({CLEAN_NODES_SQL}))
"""

EVIDENCE_VALUE_COUNTS_SQL = """
SELECT column_name, value, count(*) AS n
FROM (UNPIVOT (SELECT effect, mechanism, biomarkertype, celllinename, celltype, changetype,
                      organ, organism, quantitativetype, tissue, nct_id, phase FROM kg_reference)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
"""

MISSING_TOKEN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS n_null, "
    f"count_if({c} = '') AS n_empty, count_if({c} <> '' AND {sql_strip(c)} = '') AS n_blank, "
    f"count_if({sql_strip(c)} = 'None') AS n_none, count_if({sql_strip(c)} = 'nan') AS n_nan "
    f"FROM kg_reference" for c in EVIDENCE_COLUMNS)

REPEATED_EVIDENCE_ROWS_SQL = f"""
SELECT id, {", ".join(EVIDENCE_COLUMNS)}, sentence, pubyear, count(*) AS n_copies
FROM kg_reference GROUP BY ALL HAVING count(*) > 1
"""

EXPORT_UNSAFE_NAMES_SQL = f"""
SELECT * FROM (
  SELECT id, name, contains(name, '|') AS has_pipe,
         contains(name, chr(13)) OR contains(name, chr(10)) AS has_break,
         starts_with({sql_strip('name')}, '"')
           AND length({sql_strip('name')}) - length(replace({sql_strip('name')}, '"', '')) = 1
           AS unclosed_quote
  FROM kg_node WHERE id IS NOT NULL AND name IS NOT NULL AND nodetype IS NOT NULL)
WHERE has_pipe OR has_break OR unclosed_quote
"""

_SETS = [("directed", DIRECTED_EDGES_SQL, EDGE_COLUMNS),
         ("undirected", UNDIRECTED_EDGES_SQL, UNDIRECTED_EDGE_COLUMNS),
         ("attribute", ATTRIBUTE_EDGES_SQL, ATTRIBUTE_EDGE_COLUMNS)]

TYPE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{name}' AS edge_set, type, count(*) AS n FROM ({sql}) WHERE type IS NOT NULL "
     f"GROUP BY type" for name, sql, _ in _SETS]
    + [f"SELECT 'merged', type, count(*) FROM ({MERGED_EDGES_SQL}) GROUP BY type"])


def _null_counts_sql(name: str, sql: str, columns) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS edge_set, '{c}' AS column_name, count_if({c} IS NULL) AS n_null, "
        f"count(*) AS n_rows FROM ({sql})" for c in columns)


_UNION_SQL = " UNION ALL ".join(
    "SELECT " + ", ".join(c if c in cols else f"NULL AS {c}" for c in EDGE_COLUMNS)
    + f" FROM ({sql})" for _, sql, cols in _SETS)

NULL_PROFILE_SQL = " UNION ALL ".join(
    [_null_counts_sql(name, sql, cols) for name, sql, cols in _SETS]
    + [_null_counts_sql("union", _UNION_SQL, EDGE_COLUMNS)])


def _table_profile_sql() -> str:

    parts = []
    for table, schema in tables.SCHEMAS.items():
        for field in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                f"'{field.dataType.simpleString().upper()}' AS data_type, count(*) AS n_rows, "
                f"count({field.name}) AS n_non_null FROM {table}")
    return " UNION ALL ".join(parts)


TABLE_PROFILE_SQL = _table_profile_sql()
