"""Communities: as good as the plain, one-at-a-time Louvain method, and never across components."""

from __future__ import annotations

from collections import Counter, defaultdict

from edgewright.operators.communities import communities
from edgewright.plans import edges, graphs


def _modularity(links, community):
    ends = Counter(community[x] for link in links for x in link)
    inner = sum(community[a] == community[b] for a, b in links)
    return inner / len(links) - sum((d / (2 * len(links))) ** 2 for d in ends.values())


def _louvain(links):
    """Community of each linked node; nodes move one after the other."""
    weights, member, total = Counter(links), {x: x for link in links for x in link}, len(links)
    while True:
        near, degree = defaultdict(Counter), Counter()
        for (a, b), n in weights.items():
            degree[a] += n
            degree[b] += n
            if a != b:
                near[a][b] += n
                near[b][a] += n
        own, sums, moved, any_moved = {x: x for x in degree}, Counter(degree), True, False
        while moved:
            moved = False
            for x in degree:
                into = Counter({own[x]: 0})
                for y, n in near[x].items():
                    into[own[y]] += n
                sums[own[x]] -= degree[x]
                gain = {c: n - degree[x] * sums[c] / (2 * total) for c, n in into.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[own[x]] + 1e-9:
                    own[x], moved, any_moved = best, True, True
                sums[own[x]] += degree[x]
        if not any_moved:
            return member
        member = {x: own[c] for x, c in member.items()}
        merged = Counter()
        for (a, b), n in weights.items():
            merged[own[a], own[b]] += n
        weights = merged


def test_communities_are_nearly_as_good_as_one_by_one(spark, sf_medium):
    rows = graphs.graph_communities(spark, sf_medium).collect()
    found = {r.id: r.community_id for r in rows}
    links = [(r.start_id, r.end_id) for r in edges.loadable_edges(spark, sf_medium).select("start_id", "end_id").collect()]
    assert len(rows) == len(found) == edges.clean_nodes(spark, sf_medium).select("id").distinct().count()
    sizes, least = Counter(found.values()), {}
    for node, community in found.items():
        least[community] = min(node, least.get(community, node))
    assert all(r.n_nodes == sizes[r.community_id] for r in rows) and all(c == x for c, x in least.items())
    assert _modularity(links, found) >= 0.92 * _modularity(links, _louvain(links))


def test_cliques_lone_nodes_and_self_links(spark):
    cliques = [(10 * c + i, 10 * c + j) for c in range(4) for i in range(6) for j in range(i)]
    links = spark.createDataFrame([*cliques, (0, 10), (20, 30), (20, 21), (99, 99)], "a long, b long")
    nodes = spark.createDataFrame([(10 * c + i,) for c in range(4) for i in range(6)] + [(99,), (-7,)], "id long")
    found = {r.id: r.community_id for r in communities(nodes, links, "a", "b").collect()}
    assert found == {10 * c + i: 10 * c for c in range(4) for i in range(6)} | {99: 99, -7: -7}
    alone = communities(nodes, links.limit(0), "a", "b").collect()
    assert all(r.id == r.community_id for r in alone) and len(alone) == 26
