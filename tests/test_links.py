"""Links without their texts: the same number between two nodes as among the merged edges."""

from __future__ import annotations

from collections import Counter

from graphs import control_df, reference_df

from edgewright.operators.graph import counted_links, merged_edges


def test_links_are_counted_like_merged_edges(spark):
    control = control_df(spark, [
        (1, [10], [20], None, "Binding", "Binding", 1, 0),
        (2, [10], [20], None, "Binding", "Binding", 2, 0),
        (3, [10], [20], None, "Binding", "Binding", 3, 4),
        (4, [10], [30], None, "Binding", "part-of", 4, 0),
        (5, None, None, [30, 10], "Binding", None, None, 0),
        (6, [10], [20], None, "Binding", None, None, None),
    ])
    reference = reference_df(spark, [{"id": 1}, {"id": 1, "organ": "None"}, {"id": 2, "organ": "liver"}, {"id": 3},
                                     {"id": 4}, {"id": 5}, {"id": 5}, {"id": 6}])
    found = Counter(map(tuple, counted_links(control, reference).collect()))
    assert found == Counter(map(tuple, merged_edges(control, reference).select("start_id", "end_id").collect()))
    assert found == {(10, 20): 5, (10, 30): 2, (30, 10): 1}
