"""Records cut by many tasks against the CSV reader, which reads each file in one task.

The names are made up for the tests, with quotes and line breaks wherever they can do harm.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from oracle import spark_rows
from pyspark.sql import functions as F

from edgewright.schemas import NODES_FILE
from edgewright.sources import delimited as D
from edgewright.sources import tables


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("2000", "0")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_lines_without_breaks_in_quotes_are_not_shuffled(spark, small_splits, tmp_path):
    written = spark.range(2000).selectExpr("id", "if(id % 3 = 0, 'a|\"b', 'c') AS name")
    D.write_pipe_text(written.coalesce(1), f"{tmp_path}/nodes")
    found = D.read_pipe_text(spark, f"{tmp_path}/nodes", written.schema, large_file_bytes=1000)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert Counter(spark_rows(found)) == Counter(spark_rows(written))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unclosed_quotes_swallow_the_same_lines(spark, small_splits, tmp_path, data_root, folder):
    lines = tables.extract_lines(spark, f"{data_root}/{folder}").where(F.col("file") == NODES_FILE)
    lines.orderBy("line_no").coalesce(1).select("line").write.text(f"{tmp_path}/nodes")

    def rows(large_file_bytes: int) -> Counter:
        """The last record may run to the end of the file, whose line feed only one reader keeps."""
        found = spark_rows(D.read_quoted_nodes(spark, f"{tmp_path}/nodes", large_file_bytes))
        return Counter(tuple(cell and cell.removesuffix("\n") for cell in row) for row in found)

    assert rows(1000) == rows(D.LARGE_FILE_BYTES)
