"""The raw-line parser against a direct Python statement of the extract dialect's rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from edgewright.sources import extract_text as P


def reference_split(line: str):
    """Fields of a quoted-dialect line, or None when the line is malformed (brute force)."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    break
                value.append(line[j])
                j += 1
            fields.append("".join(value))
            i = j + 1
            if i == n:
                return fields
            if line[i] != "|":
                return None
            i += 1
        else:
            j = line.find("|", i)
            if j < 0:
                fields.append(line[i:] or None)
                return fields
            fields.append(line[i:j] or None)
            i = j + 1


LAYOUT = P.Layout([("a", P.TEXT), ("b", P.TEXT), ("c", P.TEXT)])

# Generated, made-up lines over the characters that matter to the dialect.
alphabet = st.sampled_from(['"', "|", "a", "b", " ", "\r", "é"])
lines = st.lists(alphabet, max_size=12).map("".join)


def _parse(spark, texts):
    df = spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)],
                               "line_no long, file string, line string")
    return {r.line_no: r for r in P.annotate(df, LAYOUT).collect()}


@settings(max_examples=20, deadline=None)
@given(st.lists(lines, min_size=1, max_size=40))
def test_parser_matches_reference_rules(spark, texts):
    parsed = _parse(spark, texts)
    for i, text in enumerate(texts):
        body = text[:-1] if text.endswith("\r") else text
        if body == "":
            assert i not in parsed
            continue
        fields = reference_split(body)
        row = parsed[i]
        if fields is None or len(fields) != 3:
            assert row.reason == "field_count", (text, fields, row)
        else:
            assert row.reason is None
            assert [row.a, row.b, row.c] == fields, (text, fields, row)


def test_numbers_must_be_plain_integers_in_range(spark):
    layout = P.Layout([("n", P.LONG), ("m", P.OPTIONAL_INT)])
    texts = ["1|2", "-5|", "+1|2", " 1|2", "1|2a", "9223372036854775807|2147483647",
             "9223372036854775808|1", "1|2147483648", "|1"]
    df = spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)],
                               "line_no long, file string, line string")
    got = {r.line_no: (r.n, r.m, r.reason) for r in P.annotate(df, layout).collect()}
    assert got[0] == (1, 2, None)
    assert got[1] == (-5, None, None)
    assert got[5] == (9223372036854775807, 2147483647, None)
    for i in (2, 3, 4, 6, 7, 8):
        assert got[i][2] == "bad_number", texts[i]


def test_member_list_text(spark):
    df = spark.createDataFrame([(1, "[1, 2, 3]"), (2, "[ 5 ,x]"), (3, None), (4, "[7]")],
                               "line_no long, inoutkey string")
    got = {r.line_no: (r.start_id, r.end_id, r.n_members, r.valid)
           for r in P.member_pair(df).collect()}
    assert got == {1: (1, 2, 3, True), 2: (5, None, 2, False), 3: (None, None, 0, False),
                   4: (7, None, 1, False)}


def test_lines_of_an_unknown_file_are_rejected(spark):
    from edgewright.operators import raw as R

    # Made-up lines: one of a known file, one of a file without a layout.
    df = spark.createDataFrame([(1, "nodes_raw", "5|a|P"), (2, "other_file", "x|y")],
                               "line_no long, file string, line string")
    got = {r.line_no: r.reason for r in R.annotated_files(df).collect()}
    assert got == {1: None, 2: "unknown_file"}
