"""Repair of a node table whose names swallowed later records through an unclosed quote.

When a name of an unquoted node file starts with '"' and a quote-aware reader reads it, the
field runs on over the following lines, so one row holds several records. The repair rebuilds
the physical lines each row came from, splits them at line feeds and parses every line again
with the file's real, unquoted layout. A damaged row is thereby replaced by every record it
swallowed, including the last one; intact rows come back as they were; lines of other shapes are
left out rather than invented. It is a per-row expansion, so it runs in parallel over any
number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewright.operators import clean as C
from edgewright.schemas import NODES_FILE
from edgewright.sources import extract_text as P
from edgewright.sources.delimited import CORRUPT_RECORD, FOURTH_FIELD

_BREAK = r"[\r\n]"


def swallowed(name: Column) -> Column:
    """True for a name holding a line break followed by what looks like another record."""
    return name.rlike(r"[\r\n]+-?[0-9]+\|")


def _requoted(name: Column) -> Column:
    """The name's field text as written: a reader that dropped the quotes gets them back."""
    return (F.when(name.startswith('"'), name)
            .otherwise(F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))))


def source_text(quoted: DataFrame) -> DataFrame:
    """Each quote-aware row as the text it was read from (several lines for a damaged row).

    Only rows of four fields lack that text. They are put together again from their fields; the line
    they begin with is no node record, but those after a line break may be.
    """
    fields = [F.coalesce(F.col(name), F.lit("")) for name in ("id", "name", "label", FOURTH_FIELD)]
    rebuilt = F.concat_ws("|", *(F.when(field.rlike(_BREAK), _requoted(field)).otherwise(field) for field in fields))
    return quoted.select(F.coalesce(F.col(CORRUPT_RECORD), rebuilt).alias("text"))


def recover_records(quoted: DataFrame) -> DataFrame:
    """Typed node rows (id, name, label) of every well-formed line behind the quote-aware rows."""
    lines = source_text(quoted).select(
        F.monotonically_increasing_id().alias("line_no"),
        F.lit(NODES_FILE).alias("file"),
        F.explode(F.split("text", "\n", -1)).alias("line"))
    return P.good_rows(P.annotate(lines, P.NODE_LAYOUT), P.NODE_LAYOUT).select(
        "id", "name", "label")


def repair_nodes(quoted: DataFrame) -> DataFrame:
    """Recovered node records, cleaned as graph nodes."""
    return C.clean_nodes(recover_records(quoted))


def damaged_rows(quoted: DataFrame) -> DataFrame:
    """Quote-aware rows whose name holds swallowed records."""
    return quoted.filter(swallowed(F.coalesce(F.col("name"), F.lit(""))))
