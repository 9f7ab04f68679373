"""Clean operators: the raw extracts as typed edge sets and node rows ready to merge and export.

Each operator is one projection (plus a filter), so Spark fuses it into the scan or join stage
that feeds it. A relation that cannot become an edge (no reference count, unusable member list)
is left out and reported by :func:`edge_rejects`; with ``on_reject="raise"`` the first such row
fails the job instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewright.functions import (
    MISSING_MARKER,
    clean_cell,
    colons_for_semicolons,
    hyphens_to_underscores,
    mark_missing,
    member,
    strip,
)
from edgewright.functions.text import MISSING_TEXTS
from edgewright.schemas import ATTRIBUTE_EDGE_COLUMNS, EDGE_COLUMNS, UNDIRECTED_EDGE_COLUMNS

NULL_REF_COUNT = "null_ref_count"
SHORT_INOUTKEY = "short_inoutkey"

_ID_COLUMNS = ("msrc_id", "start_id", "end_id")
_TEXT_EDGE_COLUMNS = [c for c in EDGE_COLUMNS if c not in (*_ID_COLUMNS, "ref_count")]


def _keep(df: DataFrame, good: Column, on_reject: str, what: str) -> DataFrame:
    if on_reject == "drop":
        return df.filter(good)
    if on_reject == "raise":
        check = F.when(~good, F.raise_error(F.lit(f"relation cannot become {what}")))
        return df.filter(check.isNull())
    raise ValueError(f"on_reject must be 'drop' or 'raise', not {on_reject!r}")


def clean_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns``, cleaning the edge text columns among them (see ``clean_cell``)."""
    return df.select(*[
        clean_cell(c).alias(c) if c in _TEXT_EDGE_COLUMNS else F.col(c) for c in columns
    ])


def directed_edges(extract: DataFrame, on_reject: str = "drop") -> DataFrame:
    """Directed extract rows as edges: id2 dropped, text cleaned, count kept."""
    good = F.col("ref_count").isNotNull()
    return clean_text(_keep(extract, good, on_reject, "a directed edge"), EDGE_COLUMNS)


def undirected_pair(extract: DataFrame) -> DataFrame:
    """Replace start_id and end_id by the first two members of inoutkey, in stored order."""
    return extract.withColumns({
        "start_id": member("inoutkey", 1),
        "end_id": member("inoutkey", 2),
    })


def undirected_edges(extract: DataFrame, on_reject: str = "drop") -> DataFrame:
    """Undirected extract rows as one edge each between the first two members."""
    return paired_undirected_edges(undirected_pair(extract), on_reject)


def paired_undirected_edges(paired: DataFrame, on_reject: str = "drop") -> DataFrame:
    """Undirected rows whose start_id and end_id are already chosen, cleaned as edges."""
    good = (F.col("ref_count").isNotNull() & F.col("start_id").isNotNull()
            & F.col("end_id").isNotNull())
    return clean_text(_keep(paired, good, on_reject, "an undirected edge"),
                       UNDIRECTED_EDGE_COLUMNS)


def attribute_edges(extract: DataFrame) -> DataFrame:
    """Typed attribute extract rows with the stripped relationship as type, '-' as '_'."""
    typed = extract.filter(F.col("type").isNotNull() & (F.col("type") != ""))
    return typed.select(
        "msrc_id", "start_id", hyphens_to_underscores(strip("type")).alias("type"), "end_id",
    ).select(*ATTRIBUTE_EDGE_COLUMNS)


def edge_rejects(extract_directed: DataFrame, extract_undirected: DataFrame) -> DataFrame:
    """Relations of the directed and undirected extracts that cannot become an edge, with why."""
    directed = extract_directed.filter(F.col("ref_count").isNull()).select(
        "msrc_id", F.lit("directed").alias("edge_set"), F.lit(NULL_REF_COUNT).alias("reason"))
    paired = undirected_pair(extract_undirected)
    reasons = F.filter(
        F.array(
            F.when(F.col("ref_count").isNull(), F.lit(NULL_REF_COUNT)),
            F.when(F.col("start_id").isNull() | F.col("end_id").isNull(), F.lit(SHORT_INOUTKEY)),
        ),
        lambda r: r.isNotNull(),
    )
    undirected = paired.select(
        "msrc_id", F.lit("undirected").alias("edge_set"), F.explode(reasons).alias("reason"))
    return directed.unionByName(undirected)


def edge_rejects_of_joined(joined: DataFrame) -> DataFrame:
    """Rejects of relations already joined to their evidence (one row per relation and shape)."""
    directed = F.col("shape") == "directed"
    short = F.try_element_at("inoutkey", F.lit(1)).isNull() | F.try_element_at(
        "inoutkey", F.lit(2)).isNull()
    reasons = F.filter(
        F.array(
            F.when(F.col("num_refs").isNull(), F.lit(NULL_REF_COUNT)),
            F.when(~directed & short, F.lit(SHORT_INOUTKEY)),
        ),
        lambda r: r.isNotNull(),
    )
    return joined.select(F.col("id").alias("msrc_id"), F.col("shape").alias("edge_set"),
                         F.explode(reasons).alias("reason"))


def marked_edge(marker: str = MISSING_MARKER, missing_texts: tuple[str, ...] = MISSING_TEXTS) -> list[Column]:
    """The 17 edge columns with missing counts as 0 and missing texts as ``marker``."""
    return [
        F.coalesce(F.col(c), F.lit(0)).alias(c) if c == "ref_count"
        else mark_missing(c, marker, missing_texts).alias(c) if c in _TEXT_EDGE_COLUMNS
        else F.col(c)
        for c in EDGE_COLUMNS
    ]


def merge_edges(*edge_sets: DataFrame, marker: str = MISSING_MARKER,
                missing_texts: tuple[str, ...] = MISSING_TEXTS,
                distinct: Callable[[DataFrame], DataFrame] = DataFrame.dropDuplicates) -> DataFrame:
    """One relationship set of 17 columns: union, missing markers, exact dedup, uppercase type.

    Takes the directed, undirected and attribute edge sets (or any split of them). Text cells
    that are NULL or equal one of ``missing_texts`` become ``marker``; pass more texts (such as
    'NA' or 'N/A') to treat them as missing too. Dedup runs before uppercasing, so rows that
    differed only in the case of their type both stay. The dedup is one shuffle with a map-side
    partial step; for edge sets saved as files, ``distinct`` can be one that shuffles less.
    """
    union = edge_sets[0].select(*[c for c in EDGE_COLUMNS if c in edge_sets[0].columns])
    for edges in edge_sets[1:]:
        union = union.unionByName(edges, allowMissingColumns=True)
    merged = distinct(union.select(*marked_edge(marker, missing_texts)))
    return merged.withColumn("type", F.upper("type")).select(*EDGE_COLUMNS)


def clean_nodes(nodes: DataFrame) -> DataFrame:
    """Node rows with stripped cells, uppercased labels and ';'/';;' in names as ':'; no dedup.

    Other columns, such as a line number, pass through unchanged.
    """
    return nodes.withColumns({
        "name": colons_for_semicolons(strip("name")),
        "label": F.upper(strip("label")),
    })

