"""Questions that biologists ask of the graph: signed links, leads for new uses of drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewright.functions import strip
from edgewright.operators import endpoints as E
from edgewright.operators import extract as X
from edgewright.operators import graph as G
from edgewright.plans.edges import CLEAN_NODES_SQL, DIRECTED_EDGES_SQL, LOADABLE_EDGES_SQL, clean_nodes
from edgewright.plans.sqltext import strip as strip_sql
from edgewright.session import run_folder
from edgewright.sources import stages as S
from edgewright.sources import tables

POSITIVE, NEGATIVE = "positive", "negative"
TASK_PATHS = 1_000_000  # paths over shared neighbours that one task makes or receives
PARTS_OF_TASK = 8  # a node with more paths than this share of a task's is split


def signed_links(control: DataFrame, reference: DataFrame) -> DataFrame:
    """One row for each ordered pair of entities whose evidence says activation or inhibition.

    Each distinct evidence row with a positive or negative effect is a vote, over all directed relations
    of the pair. ``sign`` is that of the majority, 0 for a draw. Repeated evidence rows count once.
    """
    effect = F.lower(strip("effect"))
    # Sentences are long, so their digests are compared instead. Votes are told apart by all columns,
    # which spreads a relation with much evidence over many tasks.
    votes = (reference.where(effect.isin(POSITIVE, NEGATIVE))
             .withColumn("sentence", F.sha2("sentence", 256)).distinct())
    counted = votes.groupBy("id").agg(F.count_if(effect == POSITIVE).alias("n_positive"),
                                      F.count_if(effect == NEGATIVE).alias("n_negative"))
    relations = X.with_endpoints(control).where((F.col("shape") == X.DIRECTED) & F.col("num_refs").isNotNull())
    return (relations.select("id", "start_id", "end_id").join(counted, "id").groupBy("start_id", "end_id")
            .agg(F.sum("n_positive").alias("n_positive"), F.sum("n_negative").alias("n_negative"),
                 F.count("*").alias("n_relations"))
            .select("start_id", "end_id", F.signum(F.col("n_positive") - F.col("n_negative")).cast("int").alias("sign"),
                    "n_positive", "n_negative", "n_relations"))


def signed_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed links between entities, for causal pathway analyses."""
    return signed_links(tables.control(spark, source_dir), tables.reference(spark, source_dir))


def shared_neighbour_paths(of_target: DataFrame, of_candidate: DataFrame, task_paths: int = TASK_PATHS) -> DataFrame:
    """``target``, ``candidate`` and ``n_total`` for each ``via`` node that the two share.

    A hub has as many paths as the product of its two kinds of neighbours. So the paths of each node are
    counted first; its candidates are split into parts of bounded work, and parts are dealt out to as many
    tasks as there are paths for. No task then makes or receives much more than ``task_paths`` of them.
    """
    counted = (of_target.groupBy("via").agg(F.count("*").alias("n_targets"))
               .join(of_candidate.groupBy("via").agg(F.count("*").alias("n_candidates")), "via")
               .select("via", (F.col("n_targets") * F.col("n_candidates")).alias("n_paths")))
    tasks = (counted.agg(F.sum("n_paths")).first()[0] or 0) // task_paths + 1
    parts = counted.select("via", F.ceil(F.col("n_paths") * PARTS_OF_TASK / task_paths).alias("parts"))
    split = (of_candidate.join(parts, "via").withColumn("part", F.pmod(F.xxhash64("candidate"), "parts"))
             .drop("parts").repartition(tasks, "via", "part"))
    copied = (of_target.join(parts, "via").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .drop("parts").repartition(tasks, "via", "part"))
    return (copied.join(split, ["via", "part"]).where("target != candidate").select("target", "candidate", "n_total")
            .repartition(tasks, "target", "candidate"))


def shared_neighbour_leads(links: DataFrame, nodes: DataFrame, target: str, via: str, candidate: str,
                           k: int, task_paths: int = TASK_PATHS) -> DataFrame:
    """For each node labelled ``target``, the ``k`` best ``candidate`` nodes that it isn't linked to.

    ``links`` has each linked pair ``a``, ``b`` once in either order. Best is who shares the most ``via``
    nodes with the target, then who has the fewest of them in total, then the smallest id. The work grows
    with the number of paths from a target over a shared node to a candidate; hubs are not left out.
    """
    def labelled(label: str, name: str) -> DataFrame:
        return nodes.where(F.col("label") == label).select(F.col("id").alias(name)).distinct()

    to_via = links.join(labelled(via, "b"), "b", "left_semi").withColumnRenamed("b", "via")
    of_target = to_via.withColumnRenamed("a", "target").join(labelled(target, "target"), "target", "left_semi")
    of_candidate = to_via.withColumnRenamed("a", "candidate").join(
        labelled(candidate, "candidate"), "candidate", "left_semi")
    # The total goes along with each path; joined later, it would take a shuffle of all pairs.
    totals = of_candidate.groupBy("candidate").agg(F.count("*").alias("n_total"))
    shared = (shared_neighbour_paths(of_target, of_candidate.join(totals, "candidate"), task_paths)
              .groupBy("target", "candidate", "n_total").agg(F.count("*").alias("n_shared"))
              .join(links.toDF("target", "candidate"), ["target", "candidate"], "left_anti"))
    best_first = Window.partitionBy("target").orderBy(F.desc("n_shared"), "n_total", "candidate")
    return (shared.withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k).select("target", "candidate", "rank", "n_shared", "n_total"))


def repurposing_candidates(spark: SparkSession, source_dir: str, disease: str = "DISEASE", protein: str = "PROTEIN",
                           drug: str = "SMALLMOL", k: int = 10) -> DataFrame:
    """For each disease, the small molecules not yet linked to it that share the most proteins with it."""
    control, nodes = tables.control(spark, source_dir), clean_nodes(spark, source_dir)
    ends = E.loadable_edges(G.linked_ids(control, tables.reference(spark, source_dir)), nodes,
                            E.possible_endpoints(control)).where("start_id != end_id")
    folder = f"{run_folder(spark, 'repurposing')}/links"
    S.save_stage(ends.union(ends.select("end_id", "start_id")).toDF("a", "b").distinct(), folder)
    return shared_neighbour_leads(S.load_stage(spark, folder), nodes, disease, protein, drug, k).toDF(
        "disease_id", "drug_id", "rank", "n_proteins", "n_drug_proteins")


# Reference SQL.
_EFFECT = f"lower({strip_sql('effect')})"

SIGNED_NETWORK_SQL = f"""
WITH votes AS (
  SELECT id, {_EFFECT} AS effect FROM (SELECT DISTINCT * FROM kg_reference)
  WHERE {_EFFECT} IN ('positive', 'negative')
), counted AS (
  SELECT start_id, end_id, count(*) FILTER (effect = 'positive') AS n_positive,
         count(*) FILTER (effect = 'negative') AS n_negative, count(DISTINCT msrc_id) AS n_relations
  FROM (SELECT msrc_id, start_id, end_id FROM ({DIRECTED_EDGES_SQL})) e JOIN votes ON votes.id = e.msrc_id
  GROUP BY start_id, end_id
)
SELECT start_id, end_id, CAST(sign(n_positive - n_negative) AS INTEGER) AS sign, n_positive, n_negative, n_relations
FROM counted
"""

REPURPOSING_CANDIDATES_SQL = f"""
WITH nodes AS MATERIALIZED (SELECT DISTINCT id, label FROM ({CLEAN_NODES_SQL})),
edges AS MATERIALIZED (SELECT start_id, end_id FROM ({LOADABLE_EDGES_SQL}) WHERE start_id <> end_id),
links AS MATERIALIZED (SELECT start_id AS a, end_id AS b FROM edges UNION SELECT end_id, start_id FROM edges),
proteins AS MATERIALIZED (SELECT a, b FROM links WHERE b IN (SELECT id FROM nodes WHERE label = 'PROTEIN')),
shared AS (
  SELECT d.a AS disease_id, m.a AS drug_id, count(*) AS n_proteins
  FROM proteins d JOIN proteins m ON d.b = m.b AND d.a <> m.a
  WHERE d.a IN (SELECT id FROM nodes WHERE label = 'DISEASE')
    AND m.a IN (SELECT id FROM nodes WHERE label = 'SMALLMOL')
  GROUP BY ALL
)
SELECT disease_id, drug_id,
       CAST(row_number() OVER (PARTITION BY disease_id ORDER BY n_proteins DESC, n_drug_proteins, drug_id) AS INTEGER) AS rank,
       n_proteins, n_drug_proteins
FROM shared JOIN (SELECT a AS drug_id, count(*) AS n_drug_proteins FROM proteins GROUP BY a) USING (drug_id)
WHERE NOT EXISTS (SELECT 1 FROM links WHERE a = disease_id AND b = drug_id)
QUALIFY rank <= 10
"""
