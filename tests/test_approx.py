"""Approximate host counts stay within the stated error; heavy anchors are complete."""

from pyspark.sql import functions as F

from linkscope.plans import crawl


def test_host_estimates_within_error(spark, sf001):
    est = crawl.approx_anchor_host_counts(spark, sf001)
    exact = crawl.anchor_host_counts(spark, sf001)
    joined = exact.join(est, "anchor", "full").collect()
    assert all(r.hosts_est is not None and r["count"] is not None for r in joined)
    close = [abs(r.hosts_est - r["count"]) <= 0.05 * r["count"] + 1 for r in joined]
    assert sum(close) >= 0.95 * len(joined)
    assert all(abs(r.hosts_est - r["count"]) <= 0.2 * r["count"] + 2 for r in joined)


def test_heavy_anchors(spark, sf001):
    counts = crawl.anchor_counts(spark, sf001)
    n = counts.agg(F.sum("count")).first()[0]
    got = dict(crawl.approx_heavy_anchors(spark, sf001).collect())
    exact = dict(counts.collect())
    assert {a for a, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[a] >= (0.001 - 0.0001) * n and abs(got[a] - exact[a]) <= 0.0001 * n for a in got)
