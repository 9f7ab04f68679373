"""Round trips through the package's sinks and sources: what is written reads back unchanged.

Each query writes below a fresh folder of the session's checkpoint folder and returns the rows
read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.operators import clean as C
from edgewright.operators import extract as X
from edgewright.operators import graph as G
from edgewright.operators import raw as R
from edgewright.schemas import EDGE_SCHEMA, NODES_FILE, RAW_DIRECTED_SCHEMA, RAW_NODE_SCHEMA
from edgewright.session import run_folder
from edgewright.sources import delimited as D
from edgewright.sources import stages as S
from edgewright.sources import tables


def raw_extract_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The directed extract written in the extract dialect and read back with its schema."""
    extract = X.extract_directed(tables.control(spark, source_dir),
                                 tables.reference(spark, source_dir))
    path = f"{run_folder(spark, 'raw-roundtrip')}/directional_rels_raw"
    D.write_pipe_text(extract, path)
    return D.read_pipe_text(spark, path, RAW_DIRECTED_SCHEMA)


def read_unquoted_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Node rows of an unquoted node file: each line split at every '|', bad lines left out."""
    lines = D.read_lines(spark, path).withColumn("file", F.lit(NODES_FILE))
    return R.parsed_file(lines, NODES_FILE).select("id", "name", "label")


def unquoted_extract_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The node extract written unquoted (NULL as 'None') and read back without quoting.

    Rows that hold a pipe or a line break would come back as other rows. They are saved apart.
    """
    nodes = X.extract_nodes(tables.node(spark, source_dir))
    out = run_folder(spark, "unquoted-roundtrip")
    unsafe = F.concat_ws("", "name", "label").rlike(r"[|\r\n]")
    S.save_stage(nodes.filter(unsafe), f"{out}/rejects")
    D.write_unquoted(nodes.filter(~unsafe), f"{out}/nodes_raw")
    return read_unquoted_nodes(spark, f"{out}/nodes_raw")


def stage_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned directed edges saved as a typed stage and reloaded."""
    edges = C.directed_edges(X.extract_directed(tables.control(spark, source_dir),
                                                tables.reference(spark, source_dir)))
    path = f"{run_folder(spark, 'stage-roundtrip')}/directed_edges"
    S.save_stage(edges, path)
    return S.load_stage(spark, path, EDGE_SCHEMA)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether both have the same rows, each as often. Digests of the rows are compared, as they are short."""
    def digests(df: DataFrame, n: int) -> DataFrame:
        return df.select(F.unhex(F.sha2(F.to_json(F.struct(*left.columns)), 256)).alias("digest"), F.lit(n).alias("n"))

    counted = digests(left, 1).union(digests(right, -1)).groupBy("digest").agg(F.sum("n").alias("n"))
    return counted.where("n != 0").isEmpty()


def import_file_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relationship and node files in the importer's format; returns the node rows read back.

    The relationship files are read back too; any difference from the merged edges is an error.
    """
    out = run_folder(spark, "import-roundtrip")
    S.save_stage(G.merged_edges(tables.control(spark, source_dir), tables.reference(spark, source_dir)),
                 f"{out}/_stages/relationships")
    edges = S.load_stage(spark, f"{out}/_stages/relationships", EDGE_SCHEMA)
    nodes = G.graph_nodes(tables.node(spark, source_dir))
    D.write_pipe_text(edges, f"{out}/relationships")
    D.write_pipe_text(nodes, f"{out}/nodes")
    back = D.read_import_text(spark, f"{out}/relationships", EDGE_SCHEMA)
    if not same_rows(edges, back):
        raise ValueError(f"the relationship files in {out} differ from the merged edges")
    return D.read_import_text(spark, f"{out}/nodes", RAW_NODE_SCHEMA)


# Reference SQL: the node rows an unquoted export can carry intact.
UNQUOTED_EXTRACT_ROUNDTRIP_SQL = """
SELECT id, name, nodetype AS label FROM kg_node
WHERE id IS NOT NULL AND name IS NOT NULL AND nodetype IS NOT NULL
  AND NOT contains(name, '|') AND NOT contains(name, chr(13)) AND NOT contains(name, chr(10))
"""
