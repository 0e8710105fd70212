"""Graph jobs against plain versions of them, on small made-up graphs."""

from collections import defaultdict, deque

import numpy as np
import pytest

from linkscope.operators.graph import distance_from_seeds, exchange_cores, harmonic_centrality, pagerank

EDGES = "source_domain string, target_domain string"


def _random_edges(seed, nodes=60, edges=700):
    """A random graph with a hub, repeated edges, a chain and a clique of five."""
    rng = np.random.default_rng(seed)
    found = [tuple(f"n{i}" for i in pair) for pair in rng.integers(0, nodes, (edges, 2)) if pair[0] != pair[1]]
    found += [(a, b) for i in range(40) for a, b in (("hub", f"n{i}"), (f"n{i}", "hub"))]
    found += [(f"c{i + d}", f"c{i + 1 - d}") for i in range(9) for d in (0, 1)]
    found += [(f"k{i}", f"k{j}") for i in range(5) for j in range(5) if i != j]
    return found + found[:50]


@pytest.mark.parametrize("seed", [1, 2])
def test_exchange_cores_equal_peeling(spark, seed):
    edges = _random_edges(seed)
    near = defaultdict(set)
    for a, b in edges:
        if (b, a) in edges:
            near[a].add(b)
    want, left, k = {}, {a: set(bs) for a, bs in near.items()}, 0
    while left:
        thin = [a for a, bs in left.items() if len(bs) <= k]
        if not thin:
            k += 1
        for a in thin:
            want[a] = (len(near[a]), k)
            for b in left.pop(a):
                if b in left:
                    left[b].discard(a)
    got = exchange_cores(spark.createDataFrame(edges, EDGES)).collect()
    assert {r.domain: (r.partners, r.core) for r in got} == want
    assert want["k0"] == (4, 4) and want["c3"] == (2, 1)


def test_distances_equal_a_plain_search(spark):
    edges = _random_edges(3, edges=90) + [("far", "away")]
    seeds = ["n1", "n2", "c0", "nowhere"]
    nodes = {n for e in edges for n in e}
    want = {n: (None, None) for n in nodes}
    queue = deque(sorted((s, 0, s) for s in seeds if s in nodes))
    while queue:
        node, distance, seed = queue.popleft()
        if want[node][0] is None or (distance, seed) < want[node]:
            want[node] = (distance, seed)
            queue += [(b, distance + 1, seed) for a, b in edges if a == node]
    got = distance_from_seeds(spark.createDataFrame(edges, EDGES), spark.createDataFrame([(s,) for s in seeds], "domain string")).collect()
    assert len(got) == len(nodes)
    assert {r.domain: (r.distance, r.seed) for r in got} == want
    assert want["away"] == (None, None)


def _exact_centrality(edges):
    into = defaultdict(set)
    for a, b in edges:
        into[b].add(a)
    for node in {n for e in edges for n in e}:
        seen, ring, total, step = {node}, {node}, 0.0, 0
        while ring:
            step += 1
            ring = set().union(*(into[n] for n in ring)) - seen
            seen |= ring
            total += len(ring) / step
        yield node, total


def test_centrality_is_near_the_exact_one(spark):
    """Over a few thousand domains with hubs, chains and unreached ones."""
    rng = np.random.default_rng(8)
    targets = (rng.pareto(1.2, 9000) * 20).astype(int) % 3000
    edges = [(f"d{a}", f"d{b}") for a, b in zip(rng.integers(0, 3000, 9000), targets) if a != b] + [(f"c{i}", f"c{i + 1}") for i in range(8)]
    got = dict(harmonic_centrality(spark.createDataFrame(edges, EDGES)).collect())
    want = dict(_exact_centrality(edges))
    assert got.keys() == want.keys()
    assert all((got[d] == 0) == (want[d] == 0) for d in want)
    errors = sorted(abs(got[d] / want[d] - 1) for d in want if want[d])
    assert errors[-1] < 0.2 and errors[int(0.95 * len(errors))] < 0.05


def test_no_edges(spark):
    none = spark.createDataFrame([], EDGES)
    assert exchange_cores(none).collect() == distance_from_seeds(none, spark.createDataFrame([("a",)], "domain string")).collect() == harmonic_centrality(none).collect() == []


def _dense_pagerank(edges, d=0.85, tol=1e-14):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[idx[u], idx[v]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10000):
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        nz = out > 0
        contrib = (r[nz] / out[nz]) @ w[nz]
        new = (1 - d) / n + d * (contrib + dangling / n)
        if np.abs(new - r).sum() < tol:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


def test_pagerank_matches_dense(spark):
    # Made-up domain graph with a dangling node, a cycle and parallel weights.
    edges = [("a.com", "b.com", 3), ("b.com", "c.com", 1), ("c.com", "a.com", 2),
             ("a.com", "c.com", 1), ("d.com", "a.com", 5), ("c.com", "e.com", 1)]
    df = spark.createDataFrame(edges, "source_domain string, target_domain string, links bigint")
    got = dict(pagerank(df, block=5).collect())
    want = _dense_pagerank(edges)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-10
    assert abs(sum(got.values()) - 1) < 1e-12
    assert all(v > 0 for v in got.values())


def test_pagerank_on_crawl(spark, sf0001):
    from linkscope.plans import graph

    edges = graph.domain_link_edges(spark, sf0001)
    triples = [(r.source_domain, r.target_domain, r.links) for r in edges.collect()]
    assert all(u != v for u, v, _ in triples)
    got = dict(graph.domain_pagerank(spark, sf0001).collect())
    want = _dense_pagerank(triples)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
