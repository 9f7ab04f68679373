"""Operators over the raw extract files: typed parsing per file, quarantine, and the cleaning of
parsed rows into edges and nodes (the preprocessing half of the pipeline)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewright.functions import drop_trailing_cr
from edgewright.operators import clean as C
from edgewright.schemas import (
    ATTRIBUTE_FILE,
    DIRECTED_FILE,
    NODES_FILE,
    RAW_FILES,
    UNDIRECTED_FILE,
)
from edgewright.sources import extract_text as P

LAYOUTS = {
    DIRECTED_FILE: P.DIRECTED_LAYOUT,
    UNDIRECTED_FILE: P.UNDIRECTED_LAYOUT,
    ATTRIBUTE_FILE: P.ATTRIBUTE_LAYOUT,
    NODES_FILE: P.NODE_LAYOUT,
}


def annotated_file(lines: DataFrame, file: str) -> DataFrame:
    """The non-blank lines of one file, typed by its layout, with a reject ``reason``."""
    return P.annotate(lines.filter(F.col("file") == file), LAYOUTS[file])


def parsed_file(lines: DataFrame, file: str) -> DataFrame:
    """Typed rows of one raw extract file (good lines only), with line_no."""
    return P.good_rows(annotated_file(lines, file), LAYOUTS[file])


def annotated_files(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """All raw lines in one pass, typed by their file's layout, with a reject ``reason``."""
    return P.annotate_files(lines, LAYOUTS, keep_blank)


def parse_rejects(lines: DataFrame) -> DataFrame:
    """Lines of any raw file that fail that file's declared layout, with the reason."""
    return P.rejected_lines(annotated_files(lines))


def inoutkey_pairs(undirected_rows: DataFrame) -> DataFrame:
    """Endpoint pair from the member-list text of parsed undirected rows."""
    return P.member_pair(undirected_rows).select(
        "line_no", "msrc_id", "start_id", "end_id", "n_members", "valid")


def clean_raw_nodes(node_rows: DataFrame) -> DataFrame:
    """Parsed node-file rows cleaned as graph nodes; line_no kept."""
    return C.clean_nodes(node_rows)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(file, line) texts that occur on two or more non-blank lines of that file."""
    text = drop_trailing_cr("line")
    return (lines.select("file", text.alias("line"), "line_no")
            .filter(F.col("line") != "")
            .groupBy("file", "line")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
            .filter(F.col("n_copies") > 1))


def parsed_files(lines: DataFrame) -> dict[str, DataFrame]:
    """Typed rows of each of the four raw files, parsed lazily from the lines."""
    return {f: parsed_file(lines, f) for f in RAW_FILES}


def raw_edge_sets(rows: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned directed, undirected and attribute edges from typed rows of the raw files.

    Directed and undirected rows need a reference count; undirected rows take their endpoints
    from the member-list text and need a valid pair. Attribute rows need every field.
    """
    directed = C.directed_edges(rows[DIRECTED_FILE])
    undirected = C.paired_undirected_edges(P.member_pair(rows[UNDIRECTED_FILE]))
    attribute_rows = rows[ATTRIBUTE_FILE].filter(
        F.col("start_id").isNotNull() & F.col("id2").isNotNull() & F.col("end_id").isNotNull())
    return directed, undirected, C.attribute_edges(attribute_rows)


def unusable_edge_rows(rows: dict[str, DataFrame]) -> DataFrame:
    """Parsed edge rows that cannot become an edge: no reference count, or no valid pair."""
    directed = rows[DIRECTED_FILE].filter(F.col("ref_count").isNull()).select(
        "line_no", F.lit(DIRECTED_FILE).alias("file"), F.lit(C.NULL_REF_COUNT).alias("reason"))
    paired = P.member_pair(rows[UNDIRECTED_FILE])
    undirected = paired.filter(F.col("ref_count").isNull() | ~F.col("valid")).select(
        "line_no", F.lit(UNDIRECTED_FILE).alias("file"),
        F.when(F.col("ref_count").isNull(), F.lit(C.NULL_REF_COUNT))
        .otherwise(F.lit(C.SHORT_INOUTKEY)).alias("reason"))
    return directed.unionByName(undirected)


def raw_merged_edges(rows: dict[str, DataFrame]) -> DataFrame:
    """The relationship set of the preprocessing job, from typed rows of the raw files."""
    return C.merge_edges(*raw_edge_sets(rows))


def raw_nodes(rows: dict[str, DataFrame]) -> DataFrame:
    """Cleaned node rows of the raw node file, with line_no."""
    return clean_raw_nodes(rows[NODES_FILE])
