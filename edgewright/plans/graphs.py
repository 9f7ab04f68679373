"""Jobs on the finished graph: components, surroundings of a kind of entity, changes of a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewright.functions.text import TOKEN_NAMES
from edgewright.operators.communities import communities
from edgewright.operators.components import connected_components
from edgewright.operators.endpoints import broadcast_if_few
from edgewright.operators.pagerank import pagerank
from edgewright.plans import edges as Q
from edgewright.plans import jobs
from edgewright.schemas import EDGE_SCHEMA
from edgewright.session import run_folder
from edgewright.sources import delimited as D
from edgewright.sources import stages as S


def graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per node, the smallest id of its connected component and the component's number of nodes."""
    nodes = Q.clean_nodes(spark, source_dir).select("id").distinct()
    reached = connected_components(Q.loadable_links(spark, source_dir), "start_id", "end_id")
    placed = nodes.join(reached, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("component_id"))
    sizes = placed.groupBy("component_id").agg(F.count("*").alias("n_nodes"))
    return placed.join(sizes, "component_id").select("id", "component_id", "n_nodes")


def node_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of every node of the importable graph, by the edges that lead to it."""
    nodes = Q.clean_nodes(spark, source_dir).select("id").distinct()
    return pagerank(nodes, Q.loadable_links(spark, source_dir), "start_id", "end_id")


def graph_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per node, the smallest id of its community of densely linked nodes and the community's size."""
    nodes = Q.clean_nodes(spark, source_dir).select("id").distinct()
    placed = communities(nodes, Q.loadable_links(spark, source_dir), "start_id", "end_id")
    sizes = placed.groupBy("community_id").agg(F.count("*").alias("n_nodes"))
    return placed.join(sizes, "community_id").select("id", "community_id", "n_nodes")


def within_steps(edges: DataFrame, seeds: DataFrame, steps: int) -> DataFrame:
    """Distinct ``id`` of the seeds and all nodes at most ``steps`` edges away, in any direction."""
    links = edges.select("start_id", "end_id").union(edges.select("end_id", "start_id")).distinct()
    selected = seeds.select("id").distinct()
    for _ in range(steps):
        reached = links.join(selected, F.col("start_id") == F.col("id"), "left_semi").select(
            F.col("end_id").alias("id"))
        selected = selected.union(reached).distinct()
    return selected


def build_neighbourhood(spark: SparkSession, source_dir: str, out_dir: str, label: str = "VIRUS",
                        steps: int = 2) -> DataFrame:
    """Import bundle of the nodes with a label and what lies around them; returns its edges."""
    run = S.new_run(out_dir)
    S.save_stage(Q.loadable_edges(spark, source_dir), f"{run}/_stages/edges")
    edges = S.load_stage(spark, f"{run}/_stages/edges", EDGE_SCHEMA)
    nodes = Q.clean_nodes(spark, source_dir)
    S.save_stage(within_steps(edges, nodes.where(F.col("label") == label), steps), f"{run}/_stages/selected")
    selected = S.load_stage(spark, f"{run}/_stages/selected")
    # Which edges lie inside is found from ids alone, so that their texts are shuffled once at most.
    ids = ["msrc_id", "start_id", "end_id"]
    kept = (edges.select(*ids).join(selected, F.col("start_id") == F.col("id"), "left_semi")
            .join(selected, F.col("end_id") == F.col("id"), "left_semi"))
    S.save_stage(edges.join(kept, ids, "left_semi"), f"{run}/_stages/inside")
    inside = S.load_stage(spark, f"{run}/_stages/inside", EDGE_SCHEMA)
    jobs.write_bundle(spark, inside, nodes.join(selected, "id", "left_semi"), run)
    S.publish(spark, run)
    return inside


def neighbourhood_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surroundings of all viruses, two steps out."""
    return build_neighbourhood(spark, source_dir, run_folder(spark, "neighbourhood"))


def build_importable_graph(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Import bundle with each node id once and no edge without its nodes; returns the node rows.

    Of the different rows of an id, the first by name and label is used; the others are written to
    ``node_variants``, and edges without their nodes to ``dangling_relationships``.
    """
    run = S.new_run(out_dir)
    rows = Q.clean_nodes(spark, source_dir).select("id", "name", "label").distinct()
    chosen = rows.groupBy("id").agg(F.min(F.struct("name", "label")).alias("row"), F.count("*").alias("n_variants"))
    S.save_stage(chosen.select("id", "row.*", "n_variants"), f"{run}/_stages/nodes")
    nodes = S.load_stage(spark, f"{run}/_stages/nodes")
    own = nodes.select("id", "name", "label")
    jobs.write_bundle(spark, Q.loadable_edges(spark, source_dir), own, run)
    D.write_pipe_text(rows.exceptAll(own), f"{run}/node_variants")
    D.write_pipe_text(Q.dangling_edges(spark, source_dir), f"{run}/dangling_relationships")
    S.publish(spark, run)
    return nodes


def importable_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nodes of a bundle that a graph importer accepts as it stands."""
    return build_importable_graph(spark, source_dir, run_folder(spark, "importable"))


def same_entities(nodes: DataFrame) -> DataFrame:
    """Per distinct ``id``: ``entity_id``, the least id of its entity, and ``n_ids``, that entity's ids.

    Ids are one entity if they share label and name, ignoring case, or if a chain of such ids joins them.
    Names that stand for a missing value join nothing.
    """
    named = (nodes.select("id", "label", F.upper("name").alias("name")).distinct()
             .where(~F.col("name").isin(*{name.upper() for name in TOKEN_NAMES})))
    shared = (named.groupBy("label", "name").agg(F.min("id").alias("least"), F.max("id").alias("most"))
              .where("least != most").select("label", "name", "least"))
    joined = connected_components(named.join(shared, ["label", "name"]), "id", "least")
    placed = nodes.select("id").distinct().join(joined, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("entity_id"))
    sizes = placed.groupBy("entity_id").agg(F.count("*").alias("n_ids"))
    return placed.join(sizes, "entity_id").select("id", "entity_id", "n_ids")


def build_merged_entities(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Import bundle in which an entity entered under several ids is one node; returns who became whom.

    Edges lead to the entity's node, also those that now start and end there. A node takes name and
    label from one of its rows, preferably one with a real name. ``entities`` lists all ids with the id of
    their entity.
    """
    run = S.new_run(out_dir)
    rows = Q.clean_nodes(spark, source_dir)
    S.save_stage(same_entities(rows), f"{run}/_stages/entities")
    entities = S.load_stage(spark, f"{run}/_stages/entities")
    nodes = (rows.join(entities, "id").groupBy("entity_id")
             .agg(F.min(F.struct(F.col("name").isin(*TOKEN_NAMES).alias("unnamed"), "name", "label")).alias("row"))
             .select("entity_id", "row.name", "row.label"))
    edges = Q.loadable_edges(spark, source_dir)
    moved = broadcast_if_few(entities.where("id != entity_id").select("id", "entity_id"))
    for end in ("start_id", "end_id"):
        edges = (edges.join(moved, F.col(end) == F.col("id"), "left")
                 .withColumn(end, F.coalesce("entity_id", end)).drop("id", "entity_id"))
    jobs.write_bundle(spark, edges, nodes, run)
    D.write_pipe_text(entities, f"{run}/entities")
    D.write_header(spark, entities.columns, f"{run}/entities_header")
    S.publish(spark, run)
    return entities


def merged_entity_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which ids are the same entity, with the bundle that has one node for each."""
    return build_merged_entities(spark, source_dir, run_folder(spark, "entities"))


def release_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows to remove from and to add to the old release to get the new one, with ``change``.

    Both are counted in one aggregation over all columns, so repeated rows are matched one by one.
    """
    columns = old.columns
    counted = (old.withColumn("_more", F.lit(-1)).unionByName(new.withColumn("_more", F.lit(1)))
               .groupBy(*columns).agg(F.sum("_more").alias("_more")).where("_more != 0"))
    change = F.when(F.col("_more") > 0, "add").otherwise("remove")
    return counted.select(change.alias("change"), *columns,
                          F.explode(F.sequence(F.lit(1), F.abs("_more"))).alias("_copy")).drop("_copy")
