"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return [tuple(_norm(v) for v in row.values()) for row in table.to_pylist()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    table = rel.arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    return table.column_names, [tuple(_norm(v) for v in row.values()) for row in table.to_pylist()]


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert equal columns and equal rows (as multisets); return the row count."""
    columns, expected = duck_rows(con, sql)
    assert df.columns == columns, (df.columns, columns)
    actual = spark_rows(df)
    a, e = Counter(actual), Counter(expected)
    if a != e:
        only_spark = list((a - e).elements())[:5]
        only_duck = list((e - a).elements())[:5]
        raise AssertionError(
            f"{len(actual)} Spark rows vs {len(expected)} DuckDB rows\n"
            f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}")
    return len(actual)
