"""Groups of domains that reach one another, against plain searches on made-up graphs."""

import numpy as np
import pytest

from linkscope.operators.regions import link_regions, mutual_groups

EDGES = "source_domain string, target_domain string"


def _reach(edges):
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
        after.setdefault(b, set())
    found = {}
    for node in after:
        seen, ring = {node}, {node}
        while ring:
            ring = set().union(*(after[n] for n in ring)) - seen
            seen |= ring
        found[node] = seen
    return found


def _plain_regions(edges):
    reach = _reach(edges)
    groups = {a: sorted(b for b in reach[a] if a in reach[b]) for a in reach}
    core = min(groups.values(), key=lambda g: (-len(g), g[0]))[0]
    def region(a):
        return "core" if groups[a][0] == core else "in" if core in reach[a] else "out" if a in reach[core] else "other"
    return {(a, groups[a][0], len(groups[a]), region(a)) for a in reach}


@pytest.mark.parametrize("seed", [1, 2])
def test_regions_equal_a_plain_search(spark, seed):
    """With sparse random links, a long chain, two rings, a self-link and repeats."""
    rng = np.random.default_rng(seed)
    edges = [(f"n{a}", f"n{b}") for a, b in rng.integers(0, 80, (100, 2))]
    edges += [(f"c{i:02}", f"c{i + 1:02}") for i in range(12)] + [("n1", "c00"), ("alone", "alone")]
    edges += [(f"r{i}", f"r{(i + 1) % 7}") for i in range(7)] + [(f"s{i}", f"s{(i + 1) % 7}") for i in range(7)] + [("r0", "s3")]
    edges += edges[:20]
    got = link_regions(spark.createDataFrame(edges, EDGES)).collect()
    assert len(got) == len({r.domain for r in got})
    assert {tuple(r) for r in got} == _plain_regions(edges)


def test_turned_links_swap_in_and_out(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("a", "e")]
    turned = [(b, a) for a, b in edges]
    regions = [{r.domain: r.region for r in link_regions(spark.createDataFrame(e, EDGES)).collect()} for e in (edges, turned)]
    assert regions[0] == {"a": "in", "b": "core", "c": "core", "d": "out", "e": "other"}
    assert regions[1] == regions[0] | {"a": "out", "d": "in"}


def test_no_links(spark):
    none = spark.createDataFrame([], EDGES)
    assert mutual_groups(none).collect() == link_regions(none).collect() == []
