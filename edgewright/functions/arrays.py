"""Column expressions over member arrays and evidence value sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROLLUP_SEPARATOR = ", "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member(c: Column | str, position: int) -> Column:
    """The member at a 1-based position; NULL when the array is NULL, too short or holds NULL there.

    ``try_element_at`` keeps ANSI mode from raising on short arrays, and unlike ``a[i]`` it counts
    from one.
    """
    return F.try_element_at(_col(c), F.lit(position))


def first_member(c: Column | str) -> Column:
    return member(c, 1)


def member_count(c: Column | str) -> Column:
    """Array length, 0 for NULL (``size`` alone gives -1 or NULL there, depending on settings)."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def distinct_rollup(c: Column | str, separator: str = ROLLUP_SEPARATOR) -> Column:
    """Aggregate: distinct non-null values sorted by code point and joined; NULL when none.

    ``collect_set`` merges partial sets map-side before the shuffle, so a relation with very
    many evidence rows sends one small set per task, not its rows.
    """
    values = F.collect_set(_col(c))
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), separator))


def members_text(c: Column | str) -> Column:
    """A member array as the extract files write it: '[a, b]', '[]' when empty, NULL when NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.lit("["), F.array_join(c, ", ", "None"), F.lit("]")))
