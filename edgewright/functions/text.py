"""Column expressions for cleaning text cells.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as outer whitespace: every code point Python's str.isspace() accepts,
# that is Unicode whitespace plus the separators U+001C-U+001F (29 characters).
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Whole-cell texts that mean "no value" in the merged relationship set.
MISSING_TEXTS = ("nan", "None")
# Marker written for a missing value in the graph files.
MISSING_MARKER = "_"
# Texts a curator should review when they appear as a node name.
TOKEN_NAMES = ("NA", "N/A", "None", "nan", "NULL", "null", "_", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer whitespace (see WHITESPACE) from a whole cell; inner text is untouched."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_cell(c: Column | str) -> Column:
    """NULL or '' becomes NULL; any other cell is stripped, so a blank cell becomes ''."""
    c = _col(c)
    return F.when(c != "", strip(c))


def mark_missing(c: Column | str, marker: str = MISSING_MARKER,
                 missing_texts: tuple[str, ...] = MISSING_TEXTS) -> Column:
    """NULL, or a cell equal to one of ``missing_texts`` ('nan', 'None'), becomes the marker."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*missing_texts), F.lit(marker)).otherwise(c)


def normalize_cell(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """A cell as the merged output shows it: cleaned, then missing texts marked."""
    return mark_missing(clean_cell(c), marker)


def colons_for_semicolons(c: Column | str) -> Column:
    """Each ';;' and each remaining ';' becomes ':', left to right, so ';;;' gives '::'."""
    return F.regexp_replace(_col(c), ";;?", ":")


def hyphens_to_underscores(c: Column | str) -> Column:
    return F.translate(_col(c), "-", "_")


def drop_trailing_cr(c: Column | str) -> Column:
    """Drop one carriage return at the very end of a line."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


INTEGER_PATTERN = r"^-?[0-9]+\z"


def parse_long(c: Column | str) -> Column:
    """Optional '-' and digits within the signed 64-bit range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def parse_int(c: Column | str) -> Column:
    """Optional '-' and digits within the signed 32-bit range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))
