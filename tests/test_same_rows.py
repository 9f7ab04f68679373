"""Comparing files with the rows that were written."""

from __future__ import annotations

import pytest

from edgewright.plans.roundtrips import same_rows

ROWS = [(1, "a", None), (1, "a", None), (2, "", "b")]


@pytest.mark.parametrize(("other", "same"), [
    (ROWS[::-1], True), (ROWS[1:], False), ([(1, None, "a"), *ROWS[1:]], False), ([*ROWS[:2], (2, None, "b")], False)])
def test_rows_count_with_their_copies(spark, other, same):
    left, right = (spark.createDataFrame(rows, "id long, x string, y string") for rows in (ROWS, other))
    assert same_rows(left, right) is same
