"""Parse lines of the raw extract files into typed rows, quarantining lines that do not fit.

The files are '|'-separated UTF-8 text without a header. The edge files quote a field with '"'
when it holds '|', '"', CR or LF, doubling inner quotes; an unquoted empty field is NULL. The node
file is written without any quoting. A line is one record here: the input is a table of
physical lines, so every line parses on its own and the work spreads over any number of tasks.

Parsing is a handful of regular expressions evaluated by Spark itself: one pattern validates the
whole line (possessive quantifiers keep it linear in the line length), a second one cuts the
fields of valid lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewright.functions import drop_trailing_cr, parse_int, parse_long, strip

# One field of the quoted dialect: a quoted field ('""' inside stands for '"') or an unquoted
# field that does not start with a quote. Either may be absent, giving an empty field.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED = r'[^"|][^|]*+'
LINE_PATTERN = rf"^(?:{_QUOTED}|{_UNQUOTED})?+(?:\|(?:{_QUOTED}|{_UNQUOTED})?+)*+\z"
# Applied to '|' + line: each match is a separator followed by one raw field.
FIELD_PATTERN = rf"\|({_QUOTED}|[^|]*+)"

FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

# Kinds of declared fields.
TEXT = "text"
LONG = "long"            # required BIGINT
OPTIONAL_LONG = "long?"  # BIGINT or empty
OPTIONAL_INT = "int?"    # INT or empty
SKIP = "skip"            # a field that is checked for presence but not returned


@dataclass(frozen=True)
class Layout:
    """Declared layout of one extract file: field names and kinds in file order."""

    fields: Sequence[tuple[str, str]]
    quoted: bool = True
    strip_numbers: bool = False

    @property
    def names(self) -> list[str]:
        return [n for n, k in self.fields if k != SKIP]


def unquote(raw: Column) -> Column:
    """Raw field text to its value: quotes removed and '""' undone; unquoted empty is NULL."""
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return (F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
            .when(raw != "", raw))


def _cut(text: Column, quoted: bool) -> Column:
    """Field values of a line (quotes undone, unquoted empty as NULL); NULL for a malformed
    quoted-dialect line."""
    if quoted:
        raw = F.regexp_extract_all(F.concat(F.lit("|"), text), F.lit(FIELD_PATTERN), 1)
        return F.when(text.rlike(LINE_PATTERN), F.transform(raw, unquote))
    return F.split(text, r"\|", -1)


def _texts(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", "file", drop_trailing_cr("line").alias("_text"))


def _non_blank(lines: DataFrame) -> DataFrame:
    return _texts(lines).filter(F.col("_text") != "")


def _cut_once(stage: DataFrame, values: Column, *kept: Column) -> DataFrame:
    # The fields are cut once per line. Emitting them from a generator keeps a later filter on
    # the reject reason from being pushed below this step, which would inline the extraction
    # into every reference to a field and repeat it dozens of times per line.
    return stage.select("line_no", "file", *kept, F.explode(F.array(values)).alias("_values"))


def _value(i: int) -> Column:
    return F.try_element_at(F.col("_values"), F.lit(i))


def _typed_fields(layout: Layout) -> dict[str, Column]:
    """Typed value of every returned field, from the cut values."""
    out = {}
    for i, (name, kind) in enumerate(layout.fields, start=1):
        if kind == SKIP:
            continue
        value = _value(i)
        text = strip(value) if layout.strip_numbers else value
        out[name] = (parse_long(text) if kind in (LONG, OPTIONAL_LONG)
                     else parse_int(text) if kind == OPTIONAL_INT else value)
    return out


def _reason(layout: Layout) -> Column:
    """Reject reason of a line from its cut values and the typed columns of its layout."""
    bad = F.lit(False)
    for i, (name, kind) in enumerate(layout.fields, start=1):
        value = _value(i)
        if kind == LONG:
            bad = bad | F.col(name).isNull()
        elif kind in (OPTIONAL_LONG, OPTIONAL_INT):
            bad = bad | (value.isNotNull() & F.col(name).isNull())
        elif kind == SKIP:
            continue
    wrong_shape = F.coalesce(F.size("_values") != len(layout.fields), F.lit(True))
    return F.when(wrong_shape, F.lit(FIELD_COUNT)).when(bad, F.lit(BAD_NUMBER))


def annotate(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every non-blank line with its typed fields and ``reason`` (NULL for a good line).

    A trailing CR is dropped first; lines that are then empty are left out. ``reason`` is
    'field_count' for a wrong number of fields or an open quote, else 'bad_number' when a
    required or non-empty integer field does not parse.
    """
    stage = _cut_once(_non_blank(lines), _cut(F.col("_text"), layout.quoted))
    typed = _typed_fields(layout)
    stage = stage.select("line_no", "file", "_values", *[c.alias(n) for n, c in typed.items()])
    return stage.select("line_no", "file", *typed, _reason(layout).alias("reason"))


UNKNOWN_FILE = "unknown_file"
BLANK_LINE = "blank_line"
NULL_LINE = "null_line"


def annotate_files(lines: DataFrame, layouts: dict[str, Layout], keep_blank: bool = False) -> DataFrame:
    """Lines of several files in one pass, each typed by the layout of its ``file``.

    The result has every field name of every layout (NULL where a file's layout lacks it) and
    ``reason``; lines of a file without a layout are rejected as 'unknown_file'. One scan of the
    lines serves all files. With ``keep_blank``, lines without text stay, as 'blank_line' or 'null_line'.
    """
    file = F.col("file")
    text = F.col("_text")
    quoted = [f for f, layout in layouts.items() if layout.quoted]
    unquoted = [f for f, layout in layouts.items() if not layout.quoted]
    values = (F.when(file.isin(*unquoted), _cut(text, False))
              .when(file.isin(*quoted), _cut(text, True)))
    empty = F.when(text == "", F.lit(BLANK_LINE)).when(text.isNull(), F.lit(NULL_LINE))
    stage = _cut_once(_texts(lines) if keep_blank else _non_blank(lines), values, empty.alias("_empty"))
    columns: dict[str, Column] = {}
    for name, layout in layouts.items():
        for column, value in _typed_fields(layout).items():
            previous = columns.get(column)
            columns[column] = (F.when(file == name, value) if previous is None
                               else previous.when(file == name, value))
    stage = stage.select("line_no", "file", "_empty", "_values", *[c.alias(n) for n, c in columns.items()])
    reason = F.when(F.col("_empty").isNotNull(), F.col("_empty")).when(~file.isin(*layouts), F.lit(UNKNOWN_FILE))
    for name, layout in layouts.items():
        reason = reason.when(file == name, _reason(layout))
    return stage.select("line_no", "file", *columns, reason.alias("reason"))


def good_rows(annotated: DataFrame, layout: Layout) -> DataFrame:
    return annotated.filter(F.col("reason").isNull()).select("line_no", *layout.names)


def rejected_lines(annotated: DataFrame) -> DataFrame:
    return annotated.filter(F.col("reason").isNotNull()).select("line_no", "file", "reason")


_CONTEXT = ["biomarkertype", "celllinename", "celltype", "changetype", "organ", "organism",
            "quantitativetype", "tissue"]

DIRECTED_LAYOUT = Layout([
    ("msrc_id", LONG), ("start_id", LONG), ("type", TEXT), ("effect", TEXT),
    ("mechanism", TEXT), ("ref_count", OPTIONAL_INT), ("end_id", LONG), ("id2", LONG),
    *[(c, TEXT) for c in _CONTEXT], ("nct_id", TEXT), ("phase", TEXT),
])

UNDIRECTED_LAYOUT = Layout([
    ("msrc_id", LONG), ("start_id", SKIP), ("inoutkey", TEXT), ("type", TEXT),
    ("relationship", TEXT), ("effect", TEXT), ("mechanism", TEXT), ("ref_count", OPTIONAL_INT),
    ("end_id", SKIP), ("id2", LONG), *[(c, TEXT) for c in _CONTEXT],
])

ATTRIBUTE_LAYOUT = Layout([
    ("msrc_id", LONG), ("start_id", OPTIONAL_LONG), ("id2", OPTIONAL_LONG), ("type", TEXT),
    ("end_id", OPTIONAL_LONG),
])

NODE_LAYOUT = Layout([("id", LONG), ("name", TEXT), ("label", TEXT)],
                     quoted=False, strip_numbers=True)


def member_items(c: Column | str) -> Column:
    """Items of a bracketed member list text: brackets removed, split at ',', stripped, no empties."""
    c = F.col(c) if isinstance(c, str) else c
    items = F.transform(F.split(F.translate(c, "[]", ""), ","), lambda x: strip(x))
    return F.filter(items, lambda x: x != "")


def member_pair(df: DataFrame, column: str = "inoutkey") -> DataFrame:
    """Add start_id, end_id (first two list items as BIGINT), n_members and valid."""
    items = member_items(column)
    return df.withColumn("_items", items).withColumns({
        "start_id": parse_long(F.try_element_at("_items", F.lit(1))),
        "end_id": parse_long(F.try_element_at("_items", F.lit(2))),
        "n_members": F.when(F.col("_items").isNull(), F.lit(0)).otherwise(F.size("_items")),
    }).withColumn(
        "valid", F.col("start_id").isNotNull() & F.col("end_id").isNotNull()
    ).drop("_items")
