"""Compositions of the extract and clean steps into the graph's edge sets and nodes.

The evidence is rolled up and joined to the relations once; directed and undirected edges are
then chosen row by row from that one join. Splitting it into two filtered branches instead would
let the optimizer prune each branch differently and run the roll-up, the most expensive step,
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewright.functions import member
from edgewright.operators import clean as C
from edgewright.operators import extract as X
from edgewright.operators.endpoints import broadcast_if_few
from edgewright.schemas import CONTEXT_COLUMNS, EDGE_COLUMNS

EDGE_SET = "edge_set"


def evidence_edges(control: DataFrame, reference: DataFrame) -> DataFrame:
    """Cleaned directed and undirected edges in one set, with an ``edge_set`` column.

    Directed edges run from the first member of inkey to that of outkey; undirected ones between
    the first two stored members of inoutkey and carry no clinical-trial columns. Relations that
    cannot become an edge (see :func:`rejects_of`) are left out.
    """
    joined = X.relations_with_evidence(control, reference)
    directed = F.col("shape") == X.DIRECTED
    chosen = joined.select(
        F.col("id").alias("msrc_id"),
        F.when(directed, F.col("start_id")).otherwise(member("inoutkey", 1)).alias("start_id"),
        F.col("controltype").alias("type"),
        "effect", "mechanism",
        F.col("num_refs").alias("ref_count"),
        F.when(directed, F.col("end_id")).otherwise(member("inoutkey", 2)).alias("end_id"),
        *CONTEXT_COLUMNS,
        F.when(directed, F.col("nct_id")).alias("nct_id"),
        F.when(directed, F.col("phase")).alias("phase"),
        F.col("shape").alias(EDGE_SET),
    )
    good = (F.col("ref_count").isNotNull() & F.col("start_id").isNotNull()
            & F.col("end_id").isNotNull())
    return C.clean_text(chosen.filter(good), [*EDGE_COLUMNS, EDGE_SET])


def rejects_of(control: DataFrame, reference: DataFrame) -> DataFrame:
    """Relations with evidence that cannot become a directed or undirected edge, with why."""
    relations = X.with_endpoints(control).filter(F.col("shape").isin(X.DIRECTED, X.UNDIRECTED))
    # The few unusable relations are found first; each only needs to know whether it has evidence.
    return C.edge_rejects_of_joined(relations).join(
        reference.select(F.col("id").alias("msrc_id")).distinct(), "msrc_id", "left_semi")


def all_edge_sets(control: DataFrame, reference: DataFrame) -> DataFrame:
    """Every cleaned edge of the three sets, before the merge, with its ``edge_set``."""
    attribute = C.attribute_edges(X.extract_attribute(control)).withColumn(
        EDGE_SET, F.lit("attribute"))
    return evidence_edges(control, reference).unionByName(attribute, allowMissingColumns=True)


def merged_edges(control: DataFrame, reference: DataFrame, **marking) -> DataFrame:
    """The 17-column relationship set of the graph; ``marking`` goes to ``merge_edges``.

    Rows equal in all 17 columns share their relation id, so hashing by relation id is enough
    for the exact dedup. The evidence edges leave the roll-up join hashed by relation id already;
    hashing the much smaller attribute set the same way lets the dedup run where the rows are,
    without shuffling every edge with its roll-up text once more.
    """
    attribute = C.attribute_edges(X.extract_attribute(control)).repartition("msrc_id")
    return C.merge_edges(evidence_edges(control, reference).drop(EDGE_SET), attribute, **marking)


def linked_ids(control: DataFrame, reference: DataFrame) -> DataFrame:
    """``start_id`` and ``end_id`` of the merged edges, for questions that need nothing else of them.

    Repeats differ from the merged set's. As no text is asked for, none is read or rolled up.
    """
    ends = ["start_id", "end_id"]
    return (evidence_edges(control, reference).select(*ends)
            .union(C.attribute_edges(X.extract_attribute(control)).select(*ends)))


def counted_links(control: DataFrame, reference: DataFrame) -> DataFrame:
    """``start_id`` and ``end_id`` of every merged edge, repeats as in the merged set.

    Two edges are merged only if they are equal in all columns. As relation ids are unique, these can
    only be a relation's evidence edge and its attribute edge, whose count is 0. Texts are rolled up for
    such relations alone.
    """
    doubtful = F.coalesce((F.col("id") == F.col("attributes")) & (F.col("num_refs") == 0), F.lit(False))
    few = control.where(doubtful)
    evidence = reference.join(broadcast_if_few(few.select("id")), "id", "left_semi")
    return linked_ids(control.where(~doubtful), reference).union(merged_edges(few, evidence).select("start_id", "end_id"))


def graph_nodes(node: DataFrame) -> DataFrame:
    """The graph's node rows: complete rows of the node table, cleaned."""
    return C.clean_nodes(X.extract_nodes(node))
