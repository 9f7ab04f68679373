"""Declared schemas and column lists of the source tables, extracts and graph outputs.

Every reader in the package applies one of these schemas instead of inferring types, so 64-bit
ids stay exact and numeric-looking text stays text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Evidence columns rolled up onto directed edges, in output order.
EVIDENCE_COLUMNS = [
    "effect", "mechanism", "biomarkertype", "celllinename", "celltype", "changetype",
    "organ", "organism", "quantitativetype", "tissue", "nct_id", "phase",
]
# The eight experimental and biological context columns.
CONTEXT_COLUMNS = EVIDENCE_COLUMNS[2:10]
# Undirected relations carry no clinical-trial columns.
UNDIRECTED_EVIDENCE_COLUMNS = EVIDENCE_COLUMNS[:10]

CONTROL_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("inkey", T.ArrayType(T.LongType())),
    T.StructField("outkey", T.ArrayType(T.LongType())),
    T.StructField("inoutkey", T.ArrayType(T.LongType())),
    T.StructField("controltype", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("attributes", T.LongType()),
    T.StructField("num_refs", T.IntegerType()),
])

REFERENCE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EVIDENCE_COLUMNS]
    + [T.StructField("pubyear", T.IntegerType()), T.StructField("sentence", T.StringType())]
)

NODE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nodetype", T.StringType()),
])

EXTRACT_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Raw extract layouts, field by field, in file order.
RAW_DIRECTED_COLUMNS = [
    "msrc_id", "start_id", "type", "effect", "mechanism", "ref_count", "end_id", "id2",
    *CONTEXT_COLUMNS, "nct_id", "phase",
]
RAW_UNDIRECTED_COLUMNS = [
    "msrc_id", "start_id", "inoutkey", "type", "relationship", "effect", "mechanism",
    "ref_count", "end_id", "id2", *CONTEXT_COLUMNS,
]
RAW_ATTRIBUTE_COLUMNS = ["msrc_id", "start_id", "id2", "type", "end_id"]
NODE_COLUMNS = ["id", "name", "label"]

# Cleaned edge sets.
EDGE_COLUMNS = [c for c in RAW_DIRECTED_COLUMNS if c != "id2"]
UNDIRECTED_EDGE_COLUMNS = [c for c in EDGE_COLUMNS if c not in ("nct_id", "phase")]
ATTRIBUTE_EDGE_COLUMNS = ["msrc_id", "start_id", "type", "end_id"]

_LONG_COLUMNS = {"msrc_id", "start_id", "end_id", "id2", "id", "line_no"}
_INT_COLUMNS = {"ref_count"}


def _field(name: str) -> T.StructField:
    if name in _LONG_COLUMNS:
        return T.StructField(name, T.LongType())
    if name in _INT_COLUMNS:
        return T.StructField(name, T.IntegerType())
    if name == "inoutkey":
        return T.StructField(name, T.ArrayType(T.LongType()))
    return T.StructField(name, T.StringType())


def struct_of(columns: list[str]) -> T.StructType:
    """Schema for a list of the package's column names."""
    return T.StructType([_field(c) for c in columns])


RAW_DIRECTED_SCHEMA = struct_of(RAW_DIRECTED_COLUMNS)
RAW_UNDIRECTED_SCHEMA = struct_of(RAW_UNDIRECTED_COLUMNS)
RAW_ATTRIBUTE_SCHEMA = struct_of(RAW_ATTRIBUTE_COLUMNS)
RAW_NODE_SCHEMA = struct_of(NODE_COLUMNS)
EDGE_SCHEMA = struct_of(EDGE_COLUMNS)
UNDIRECTED_EDGE_SCHEMA = struct_of(UNDIRECTED_EDGE_COLUMNS)
ATTRIBUTE_EDGE_SCHEMA = struct_of(ATTRIBUTE_EDGE_COLUMNS)

# Column names the graph database's bulk importer expects, in file order.
RELATIONSHIP_HEADER = [
    "msrc_id", ":START_ID", "type:TYPE", "effect", "mechanism", "ref_count:int", ":END_ID",
    *CONTEXT_COLUMNS, "nct_id", "phase",
]
NODE_HEADER = [":ID", "name", ":LABEL"]
EVIDENCE_HEADER = ["msrc_id", *EVIDENCE_COLUMNS, "pubyear:int", "sentence"]

# File names of the four raw extracts.
DIRECTED_FILE = "directional_rels_raw"
UNDIRECTED_FILE = "bidirectional_rels_raw"
ATTRIBUTE_FILE = "attribute_rels_raw"
NODES_FILE = "nodes_raw"
RAW_FILES = [DIRECTED_FILE, UNDIRECTED_FILE, ATTRIBUTE_FILE, NODES_FILE]

# Default names of the source tables inside a source folder.
CONTROL_TABLE = "kg_control"
REFERENCE_TABLE = "kg_reference"
NODE_TABLE = "kg_node"
EXTRACT_LINES_TABLE = "extract_lines"
