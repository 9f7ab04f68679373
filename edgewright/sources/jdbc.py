"""Read source tables from a relational database over JDBC, in parallel id ranges.

A table is read as one partition per id range plus one partition for rows whose id is NULL, so
the range split never loses them. Ranges are given to Spark as explicit predicates, which also
covers ids below the lower or above the upper bound. Bounds default to the table's min and max
id, fetched with one aggregate query.

Partitioned reads open one connection per partition and therefore do not share a snapshot by
default. Pass ``session_init_statement`` to run a statement on every connection before it reads;
on PostgreSQL, importing a snapshot exported by a transaction the caller holds open
(``snapshot_statement``) gives all partitions one consistent state.

The tests check the range split itself; reading from a live database is not covered by them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewright.operators import extract as X
from edgewright.schemas import EVIDENCE_COLUMNS


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses covering every value of ``column``: ``parts`` ranges and one for NULL."""
    if parts < 1:
        raise ValueError("parts must be at least 1")
    span = upper - lower + 1
    cuts = [lower + span * i // parts for i in range(1, parts)]
    cuts = sorted(set(c for c in cuts if lower < c <= upper))
    predicates = []
    previous = None
    for cut in cuts:
        low = f"{column} >= {previous} AND " if previous is not None else ""
        predicates.append(f"{low}{column} < {cut}")
        previous = cut
    predicates.append(f"{column} >= {previous}" if previous is not None else f"{column} IS NOT NULL")
    predicates.append(f"{column} IS NULL")
    return predicates


def snapshot_statement(snapshot_id: str) -> str:
    """PostgreSQL statement that makes a connection read the given exported snapshot."""
    return ("BEGIN ISOLATION LEVEL REPEATABLE READ; "
            f"SET TRANSACTION SNAPSHOT '{snapshot_id}'")


def _options(properties: dict[str, str] | None, fetch_size: int,
             session_init_statement: str | None) -> dict[str, str]:
    options = {"fetchsize": str(fetch_size), **(properties or {})}
    if session_init_statement:
        options["sessionInitStatement"] = session_init_statement
    return options


def id_bounds(spark: SparkSession, url: str, relation: str, column: str = "id",
              properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """(min, max) of the id column, or None for a table without ids."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_in_ranges(spark: SparkSession, url: str, relation: str, column: str = "id",
                   parts: int = 64, bounds: tuple[int, int] | None = None,
                   properties: dict[str, str] | None = None, fetch_size: int = 10_000,
                   session_init_statement: str | None = None) -> DataFrame:
    """Every row of a table or parenthesised subquery, read in ``parts`` id ranges + NULL ids."""
    if bounds is None:
        bounds = id_bounds(spark, url, relation, column, properties)
    predicates = range_predicates(column, *bounds, parts) if bounds else [f"{column} IS NULL",
                                                                          f"{column} IS NOT NULL"]
    return spark.read.jdbc(url, relation, predicates=predicates,
                           properties=_options(properties, fetch_size, session_init_statement))


def read_node_table(spark: SparkSession, url: str, table: str = "node", **kwargs) -> DataFrame:
    """The entity table (id, name, nodetype), every row included."""
    return read_in_ranges(spark, url, f"(SELECT id, name, nodetype FROM {table}) nodes", **kwargs)


def extract_directed_from_database(spark: SparkSession, url: str, control: str = "control",
                                   reference: str = "reference",
                                   evidence_columns: Sequence[str] = EVIDENCE_COLUMNS,
                                   **kwargs) -> DataFrame:
    """The directed extract over relation and evidence tables that live in a database.

    Only what the extract needs crosses the connection: directed relations (the first-member
    test runs in the database, with PostgreSQL's 1-based array subscripts) and the id and
    evidence columns. The roll-up and join then run in Spark.
    """
    relations = read_in_ranges(spark, url, (
        f"(SELECT id, inkey, outkey, inoutkey, controltype, relationship, attributes, num_refs "
        f"FROM {control} WHERE inkey[1] IS NOT NULL AND outkey[1] IS NOT NULL) relations"),
        **kwargs)
    evidence = read_in_ranges(spark, url, (
        f"(SELECT id, {', '.join(evidence_columns)} FROM {reference}) evidence"), **kwargs)
    return X.extract_directed(relations, evidence)
