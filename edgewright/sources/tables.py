"""Readers for the source tables, stored as Parquet in one folder, with declared schemas.

Declaring the schema skips inference and keeps Parquet's column pruning and filter pushdown: a
query that needs two columns of the evidence table reads only those two.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from edgewright.schemas import (
    CONTROL_SCHEMA,
    CONTROL_TABLE,
    EXTRACT_LINES_SCHEMA,
    EXTRACT_LINES_TABLE,
    NODE_SCHEMA,
    NODE_TABLE,
    REFERENCE_SCHEMA,
    REFERENCE_TABLE,
)

SCHEMAS = {
    CONTROL_TABLE: CONTROL_SCHEMA,
    REFERENCE_TABLE: REFERENCE_SCHEMA,
    NODE_TABLE: NODE_SCHEMA,
    EXTRACT_LINES_TABLE: EXTRACT_LINES_SCHEMA,
}


class SourceTables(NamedTuple):
    """The three source tables of a graph, read from wherever they are kept.

    ``name`` tells sources apart: a build resumes only for the source that it was started with.
    """

    control: DataFrame
    reference: DataFrame
    node: DataFrame
    name: str


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table; known tables get their declared schema."""
    reader = spark.read
    if table in SCHEMAS:
        reader = reader.schema(SCHEMAS[table])
    return reader.parquet(table_path(source_dir, table))


def control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asserted relations: id, endpoint arrays, type, attribute link and stored count."""
    return read_table(spark, source_dir, CONTROL_TABLE)


def reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literature evidence, many rows per relation."""
    return read_table(spark, source_dir, REFERENCE_TABLE)


def node(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities: id, name, node type."""
    return read_table(spark, source_dir, NODE_TABLE)


def extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the raw extract files: line_no, file, line."""
    return read_table(spark, source_dir, EXTRACT_LINES_TABLE)


def source_tables(spark: SparkSession, source: str | SourceTables) -> SourceTables:
    """The source tables of a Parquet folder; tables that are given already come back as they are."""
    if isinstance(source, SourceTables):
        return source
    return SourceTables(control(spark, source), reference(spark, source), node(spark, source), source.rstrip("/"))
