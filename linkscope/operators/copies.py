"""Resource pages that copy each other's lists of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.operators.regions import lowest_label
from linkscope.session import checkpoint_root


def _least_hash(seed: int) -> Column:
    return F.array_min(F.transform("domains", lambda domain: F.xxhash64(domain, F.lit(seed))))


def _likely_pairs(lists: DataFrame, bands: int, rows: int, leads: int) -> DataFrame:
    """Pairs of lists that share a band of their MinHash signatures.

    In each bucket every list is paired with ``leads`` lists drawn at random, not
    with all others, so a bucket of any size gives a fixed number of pairs a list.
    """
    keys = F.array(*(F.xxhash64(F.lit(b), *(F.col("least")[b * rows + r] for r in range(rows))) for b in range(bands)))
    signed = lists.select("page", F.array(*map(_least_hash, range(bands * rows))).alias("least"))
    buckets = signed.select("page", F.explode(keys).alias("bucket")).checkpoint()
    drawn = F.array(*(F.min(F.struct(F.xxhash64("page", "bucket", F.lit(i)), F.col("page")))["page"] for i in range(leads)))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.array_distinct(drawn).alias("leads")).where("n > 1")
    pairs = buckets.join(shared, "bucket").select("page", F.explode("leads").alias("lead")).where("page != lead")
    return pairs.select(F.least("page", "lead").alias("a"), F.greatest("page", "lead").alias("b")).distinct()


def copied_lists(listed: DataFrame, threshold: float = 0.8, min_domains: int = 5, bands: int = 16, rows: int = 3, leads: int = 4) -> DataFrame:
    """Groups of pages that list nearly the same domains.

    ``listed`` has source_url and domain; pages with fewer than ``min_domains``
    domains are left out. Two pages match when the domains that both list are at least
    ``threshold`` of those that either lists. Matches are looked for by MinHash and
    each is verified on the whole lists, so a group never holds a page that only
    seems alike. Pages with equal lists are compared as one. Returns source_url,
    copy_group (the group's first URL in byte order), pages (the group's size) and
    domains for every page that is grouped with another.
    """
    checkpoint_root(listed.sparkSession)
    pages = listed.where("domain is not null").groupBy("source_url").agg(F.sort_array(F.collect_set("domain")).alias("domains"))
    pages = pages.where(F.size("domains") >= min_domains).checkpoint()
    lists = pages.groupBy("domains").agg(F.min("source_url").alias("page")).checkpoint()
    pairs = _likely_pairs(lists, bands, rows, leads)
    for side in "ab":
        pairs = pairs.join(lists.select(F.col("page").alias(side), F.col("domains").alias(f"{side}_domains")), side)
    both = F.size(F.array_intersect("a_domains", "b_domains"))
    matches = pairs.where(both / (F.size("a_domains") + F.size("b_domains") - both) >= threshold)
    edges = matches.select(F.inline(F.array(*(F.struct(F.col(s).alias("src"), F.col(d).alias("dst")) for s, d in ("ab", "ba"))))).checkpoint()
    groups = lowest_label(edges, lists.select(F.col("page").alias("node"), F.col("page").alias("label")))
    grouped = pages.join(lists, "domains").join(groups, F.col("page") == F.col("node")).select("source_url", F.col("label").alias("copy_group"), F.size("domains").cast("long").alias("domains")).checkpoint()
    sizes = grouped.groupBy("copy_group").agg(F.count(F.lit(1)).alias("pages")).where("pages > 1")
    return grouped.join(sizes, "copy_group").select("source_url", "copy_group", "pages", "domains")
