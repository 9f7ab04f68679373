"""Profiles of DataFrames: frequency tables, null counts, column profiles and top-k lists.

Each profile is one aggregation pass (partial aggregation runs map-side) followed by an
``unpivot`` of its single result row, so the work grows with the rows scanned, never with a
driver-side loop over columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequencies(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Rows per non-null value of a column, most frequent first, then by value."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.col(column)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_null, n_rows) for each column, in column order."""
    columns = list(columns or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return row.unpivot(["n_rows"], columns, "column_name", "n_null").select(
        "column_name", "n_null", "n_rows")


def non_null_counts(df: DataFrame) -> DataFrame:
    """(column_name, data_type, n_rows, n_non_null) for each column; types in Spark SQL form."""
    columns = df.columns
    row = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(c)).alias(c) for c in columns])
    types = F.create_map(*[x for f in df.schema.fields
                           for x in (F.lit(f.name), F.lit(f.dataType.simpleString().upper()))])
    return row.unpivot(["n_rows"], columns, "column_name", "n_non_null").select(
        "column_name", types[F.col("column_name")].alias("data_type"), "n_rows", "n_non_null")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n) over the non-null values of several text columns."""
    long = df.unpivot([], list(columns), "column_name", "value")
    return (long.filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("column_name", F.desc("n"), "value"))


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """The first k rows in the given order; each task keeps its own k best before merging."""
    return df.orderBy(*order).limit(k)
