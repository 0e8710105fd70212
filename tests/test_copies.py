"""Copied link lists against all pairs of made-up lists."""

from itertools import combinations

import numpy as np

from linkscope.operators.copies import copied_lists

LISTED = "source_url string, domain string"


def _frame(spark, lists):
    return spark.createDataFrame([(p, d) for p, ds in lists.items() for d in ds], LISTED)


def test_groups_hold_nearly_all_matches_and_nothing_else(spark):
    """Families of edited copies of 5 to 60 domains, one of them large, among unrelated lists."""
    rng = np.random.default_rng(6)
    lists = {}
    for family in range(60):
        size = int(rng.integers(5, 60))
        whole = [f"d{i}" for i in rng.choice(3000, size, replace=False)]
        for copy in range(150 if family == 0 else int(rng.integers(1, 6))):
            dropped = set(rng.choice(size, int(rng.integers(0, size // 5 + 1)), replace=False))
            lists[f"http://f{family}/{copy}"] = {d for i, d in enumerate(whole) if i not in dropped}
    lists = {p: ds for p, ds in lists.items()} | {"http://few/a": {"x", "y"}, "http://few/b": {"x", "y"}}
    got = {r.source_url: r for r in copied_lists(_frame(spark, lists)).collect()}
    counted = {p: ds for p, ds in lists.items() if len(ds) >= 5}
    matches = [(a, b) for a, b in combinations(counted, 2) if len(counted[a] & counted[b]) * 5 >= len(counted[a] | counted[b]) * 4]
    together = [a in got and b in got and got[a].copy_group == got[b].copy_group for a, b in matches]
    assert sum(together) >= 0.99 * len(matches) > 1000
    exact = {p: {p} for p in counted}
    for a, b in matches:
        if exact[a] is not exact[b]:
            exact[a] |= exact[b]
            for p in exact[b]:
                exact[p] = exact[a]
    members = {}
    for url, row in got.items():
        members.setdefault(row.copy_group, set()).add(url)
        assert row.domains == len(lists[url])
    for group, urls in members.items():
        assert group == min(urls) and urls <= exact[group] and all(got[u].pages == len(urls) > 1 for u in urls)


def test_exactly_the_threshold_and_repeated_rows(spark):
    lists = {"a": "12345", "b": "1234", "c": "123459", "d": "12345", "e": "vwxyz"}
    rows = _frame(spark, lists)
    got = {r.source_url: (r.copy_group, r.pages) for r in copied_lists(rows.union(rows), min_domains=4).collect()}
    assert got == {p: ("a", 4) for p in "abcd"}
    assert copied_lists(rows.limit(0)).collect() == []
