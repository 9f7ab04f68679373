"""Repair of a node file whose unclosed quote swallowed later records."""

from __future__ import annotations

from edgewright.operators.repair import damaged_rows, repair_nodes
from edgewright.sources.delimited import read_quoted_nodes

# A made-up node file: record 2 opens a quote that record 4 closes.
DAMAGED = '1|ok|P\n2|"broken|P\n3|next|D\n4|end"x|D\n5|fine|D\n'
# Made-up file whose quote is never closed, with stray CRs, a pipe in a name and a cut line.
OPEN_TO_END = '1|ok|P\r\n2|a|b|P\n3|"open|Q\n4|x|R\n5|y\r\nz|S\n6||T\r\n'


def _write(tmp_path, text):
    path = tmp_path / "nodes_raw.txt"
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_quote_aware_read_swallows_records(spark, tmp_path):
    quoted = read_quoted_nodes(spark, _write(tmp_path, DAMAGED))
    assert quoted.count() == 3
    assert damaged_rows(quoted).count() == 1


def test_repair_recovers_all_five_records(spark, tmp_path):
    quoted = read_quoted_nodes(spark, _write(tmp_path, DAMAGED))
    rows = sorted(tuple(r) for r in repair_nodes(quoted).collect())
    assert rows == [(1, "ok", "P"), (2, '"broken', "P"), (3, "next", "D"), (4, 'end"x', "D"),
                    (5, "fine", "D")]


def test_repair_keeps_quotes_and_leaves_out_lines_of_four_fields(spark, tmp_path):
    # Made-up names in quotes, one of them with a pipe.
    quoted = read_quoted_nodes(spark, _write(tmp_path, '1|"abc"|P\n2|a|b|c\n3|"d|e"|Q\n4|x|R\n'))
    assert sorted(tuple(r) for r in repair_nodes(quoted).collect()) == [(1, '"abc"', "P"), (4, "x", "R")]


def test_repair_keeps_only_well_formed_lines(spark, tmp_path):
    quoted = read_quoted_nodes(spark, _write(tmp_path, OPEN_TO_END))
    rows = sorted(tuple(r) for r in repair_nodes(quoted).collect())
    assert rows == [(1, "ok", "P"), (3, '"open', "Q"), (4, "x", "R"), (6, "", "T")]
