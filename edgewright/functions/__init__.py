"""Column-level building blocks: text cleaning, array members and roll-up aggregates."""

from edgewright.functions.arrays import (
    distinct_rollup,
    first_member,
    member,
    member_count,
    members_text,
)
from edgewright.functions.text import (
    MISSING_MARKER,
    WHITESPACE,
    clean_cell,
    colons_for_semicolons,
    drop_trailing_cr,
    hyphens_to_underscores,
    mark_missing,
    normalize_cell,
    parse_int,
    parse_long,
    strip,
)

__all__ = [
    "MISSING_MARKER", "WHITESPACE", "clean_cell", "colons_for_semicolons", "distinct_rollup",
    "drop_trailing_cr", "first_member", "hyphens_to_underscores", "mark_missing", "member",
    "member_count", "members_text", "normalize_cell", "parse_int", "parse_long", "strip",
]
