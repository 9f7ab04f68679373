"""Extract operators: relations and nodes of the source tables as the four raw datasets.

A relation's endpoints are the first members of ``inkey`` and ``outkey``. Both present makes it
directed, both missing undirected, one missing places it nowhere. Directed and undirected
relations need evidence; their evidence columns become distinct-value roll-ups.

Evidence is rolled up *before* it is joined to the relations. ``control.id`` is unique, so this
equals joining first and grouping after, but the aggregation is combined map-side and the join
then sees one row per relation instead of every evidence row; a relation cited by a tenth of the
table costs one partial set per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewright.functions import distinct_rollup, first_member
from edgewright.functions.arrays import ROLLUP_SEPARATOR
from edgewright.schemas import (
    CONTEXT_COLUMNS,
    EVIDENCE_COLUMNS,
    UNDIRECTED_EVIDENCE_COLUMNS,
)

DIRECTED = "directed"
UNDIRECTED = "undirected"
ONE_ENDPOINT = "one_endpoint"


def endpoint_shape(start: Column, end: Column) -> Column:
    """'directed' when both endpoints exist, 'undirected' when neither, else 'one_endpoint'."""
    return (
        F.when(start.isNotNull() & end.isNotNull(), F.lit(DIRECTED))
        .when(start.isNull() & end.isNull(), F.lit(UNDIRECTED))
        .otherwise(F.lit(ONE_ENDPOINT))
    )


def with_endpoints(control: DataFrame) -> DataFrame:
    """Add start_id, end_id (first members of inkey, outkey) and the relation's shape."""
    start = first_member("inkey")
    end = first_member("outkey")
    return control.withColumns({
        "start_id": start,
        "end_id": end,
        "shape": endpoint_shape(start, end),
    })


def evidence_rollup(
    reference: DataFrame,
    columns: Sequence[str] = EVIDENCE_COLUMNS,
    count_rows: bool = False,
) -> DataFrame:
    """One row per evidence id: each column's distinct non-null values, sorted and joined.

    With ``count_rows`` an ``n_rows`` column counts the evidence rows, repeats included.
    """
    aggs = [distinct_rollup(c).alias(c) for c in columns]
    if count_rows:
        aggs.insert(0, F.count(F.lit(1)).alias("n_rows"))
    return reference.groupBy("id").agg(*aggs)


def compact_evidence_rollup(reference: DataFrame, columns: Sequence[str] = EVIDENCE_COLUMNS) -> DataFrame:
    """The rows of :func:`evidence_rollup`, with about half as much to shuffle if all columns are needed.

    Most evidence fills few columns, and a set for each column is shuffled even if it is empty. Here a relation
    has one set, in which each value starts with a letter for its column.
    """
    letters = {name: chr(ord("A") + place) for place, name in enumerate(columns)}
    # NULL texts drop out; evidence without any value keeps its relation.
    values = F.array_compact(F.array(*(F.concat(F.lit(letter), F.col(name)) for name, letter in letters.items())))
    sets = (reference.select("id", F.explode_outer(values).alias("value"))
            .groupBy("id").agg(F.array_sort(F.collect_set("value")).alias("values")))

    def rollup(letter: str) -> Column:
        own = F.filter("values", lambda value: value.startswith(letter))
        texts = F.transform(own, lambda value: F.substr(value, F.lit(2)))
        return F.when(F.size(own) > 0, F.array_join(texts, ROLLUP_SEPARATOR))

    return sets.select("id", *(rollup(letter).alias(name) for name, letter in letters.items()))


def relations_with_evidence(
    control: DataFrame,
    reference: DataFrame,
    shapes: Sequence[str] = (DIRECTED, UNDIRECTED),
    columns: Sequence[str] = EVIDENCE_COLUMNS,
    rollup: Callable[[DataFrame, Sequence[str]], DataFrame] = evidence_rollup,
) -> DataFrame:
    """Relations of the given shapes that have evidence, joined to their roll-ups.

    Rolling up once and joining once serves both edge sets of the full build.
    """
    relations = (
        with_endpoints(control)
        .filter(F.col("shape").isin(*shapes))
        .select("id", "start_id", "end_id", "inoutkey", "controltype", "relationship",
                "num_refs", "shape")
    )
    return relations.join(rollup(reference.select("id", *columns), columns), "id")


def directed_rows(joined: DataFrame) -> DataFrame:
    """The raw directed extract layout (18 columns) of directed relations with evidence."""
    return joined.filter(F.col("shape") == DIRECTED).select(
        F.col("id").alias("msrc_id"), "start_id", F.col("controltype").alias("type"),
        "effect", "mechanism", F.col("num_refs").alias("ref_count"), "end_id",
        F.col("id").alias("id2"), *CONTEXT_COLUMNS, "nct_id", "phase",
    )


def undirected_rows(joined: DataFrame) -> DataFrame:
    """The raw undirected extract layout (18 columns) of undirected relations with evidence."""
    return joined.filter(F.col("shape") == UNDIRECTED).select(
        F.col("id").alias("msrc_id"), "start_id", "inoutkey", F.col("controltype").alias("type"),
        "relationship", "effect", "mechanism", F.col("num_refs").alias("ref_count"), "end_id",
        F.col("id").alias("id2"), *CONTEXT_COLUMNS,
    )


def extract_directed(control: DataFrame, reference: DataFrame) -> DataFrame:
    """Directed relations with evidence and their twelve evidence roll-ups."""
    return directed_rows(relations_with_evidence(control, reference, (DIRECTED,)))


def extract_undirected(control: DataFrame, reference: DataFrame) -> DataFrame:
    """Undirected relations with evidence, their member list and ten evidence roll-ups."""
    return undirected_rows(
        relations_with_evidence(control, reference, (UNDIRECTED,), UNDIRECTED_EVIDENCE_COLUMNS)
    )


def extract_attribute(control: DataFrame) -> DataFrame:
    """Attribute relations (id equals attributes) with both endpoints; no evidence needed."""
    start = first_member("inkey")
    end = first_member("outkey")
    return control.filter(
        (F.col("id") == F.col("attributes")) & start.isNotNull() & end.isNotNull()
    ).select(
        F.col("id").alias("msrc_id"), start.alias("start_id"), F.col("attributes").alias("id2"),
        F.col("relationship").alias("type"), end.alias("end_id"),
    )


def extract_nodes(node: DataFrame) -> DataFrame:
    """Node rows with id, name and type all present; repeats stay."""
    return node.filter(
        F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("nodetype").isNotNull()
    ).select("id", "name", F.col("nodetype").alias("label"))
