"""The id-range split of database reads covers every row exactly once, NULL ids included."""

from __future__ import annotations

import pytest

from edgewright.sources.jdbc import range_predicates, snapshot_statement

LOW, HIGH = -(2**63), 2**63 - 1


@pytest.mark.parametrize("parts", [1, 2, 7, 64])
def test_predicates_partition_the_ids(spark, parts):
    # Made-up ids at the edges of the 64-bit range, plus NULLs.
    ids = [LOW, -7235442027224814239, -1, 0, 1, 3, 2**53 + 1, HIGH, None, None]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    predicates = range_predicates("id", -7235442027224814239, 2**53 + 1, parts)
    assert len(predicates) <= parts + 1
    counts = [df.filter(p).count() for p in predicates]
    assert sum(counts) == len(ids)
    assert counts[-1] == 2


def test_full_range_bounds_do_not_overflow(spark):
    predicates = range_predicates("id", LOW, HIGH, 16)
    df = spark.createDataFrame([(LOW,), (HIGH,), (0,)], "id bigint")
    assert sum(df.filter(p).count() for p in predicates) == 3


def test_snapshot_statement_names_the_snapshot():
    assert "SET TRANSACTION SNAPSHOT '00000003-0000001B-1'" in snapshot_statement(
        "00000003-0000001B-1")
