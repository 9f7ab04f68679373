"""Leads over shared neighbours: a hub's paths are split over tasks, with the same counts."""

from __future__ import annotations

from edgewright.plans.analysis import shared_neighbour_leads, shared_neighbour_paths


def test_paths_of_a_hub_are_spread_over_tasks(spark):
    # Made-up links: one shared node with 40 targets and 100 candidates, another with one of each.
    targets = spark.range(40).selectExpr("1 AS via", "id AS target").union(spark.sql("SELECT 2, 0"))
    candidates = spark.range(100, 200).selectExpr("1 AS via", "id AS candidate", "1 AS n_total").union(
        spark.sql("SELECT 2, 100, 1"))
    paths = shared_neighbour_paths(targets, candidates, task_paths=400)
    assert paths.count() == 40 * 100 + 1 and paths.distinct().count() == 40 * 100
    sizes = [len(rows) for rows in paths.rdd.glom().collect()]
    assert len(sizes) == 11 and max(sizes) < 800


def test_leads_do_not_depend_on_the_split(spark):
    nodes = spark.range(60).selectExpr("id", "element_at(array('D', 'P', 'M'), int(id % 3) + 1) AS label")
    links = spark.range(60).crossJoin(spark.range(60).toDF("b")).where("id < b AND (id * b) % 7 < 3").toDF("a", "b")
    links = links.union(links.select("b", "a"))
    found = [sorted(shared_neighbour_leads(links, nodes, "D", "P", "M", 4, task_paths=n).collect()) for n in (50, 10**6)]
    assert found[0] == found[1] and len(found[0]) > 20
