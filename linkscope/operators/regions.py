"""Groups within a graph of links: domains that reach one another, and what lies around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.graph import distance_from_seeds
from linkscope.session import checkpoint_root


def lowest_label(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The lowest label among those of a node and of all nodes that lead to it.

    ``edges`` has src and dst, ``labels`` node and label. Only labels that fell in
    the last step are sent on. With every edge in both directions the result names
    the connected groups.
    """
    checkpoint_root(edges.sparkSession)
    found = labels.select("node", "label", F.lit(True).alias("fell")).checkpoint()
    while not found.where("fell").isEmpty():
        sent = edges.join(found.where("fell").select(F.col("node").alias("src"), "label"), "src")
        offers = sent.groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        lower = F.coalesce(F.col("offer") < F.col("label"), F.lit(False))
        found = found.join(offers, "node", "left").select(
            "node", F.when(lower, F.col("offer")).otherwise(F.col("label")).alias("label"), lower.alias("fell")).checkpoint()
    return found.select("node", "label")


def _mutual_roots(edges: DataFrame) -> DataFrame | None:
    """(domain, root) for the domains on a cycle; those that reach one another share a root.

    Each round puts the domains in a random order and marks each with the first one
    that reaches it, its root. Domains that reach one another have the same root, so
    links between different roots can go, and whatever leads back to its root forms
    a group with it. The order is drawn anew for each round: that halves long chains,
    where a fixed one could take off a single domain at a time.
    """
    groups, draw = None, 0
    while True:
        # A link lies on a cycle only if others lead to its start and on from its end.
        left = edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        left = left.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst").checkpoint()
        if left.isEmpty():
            return groups
        draw += 1
        nodes = left.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        order = F.struct(F.xxhash64("node", F.lit(draw)).alias("draw"), F.col("node").alias("root"))
        roots = lowest_label(left, nodes.select("node", order.alias("label"))).select("node", F.col("label.root").alias("root"))
        starts, ends = (roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("src", "dst"))
        inside = left.join(starts, "src").join(ends, "dst").where("src_root = dst_root").select("src", "dst").checkpoint()
        back = distance_from_seeds(inside, roots.where("node = root").select(F.col("node").alias("domain")), src="dst", dst="src")
        found = back.where("seed is not null").select("domain", F.col("seed").alias("root")).checkpoint()
        groups = found if groups is None else groups.union(found)
        edges = inside
        for end in ("src", "dst"):
            edges = edges.join(found.select(F.col("domain").alias(end)), end, "left_anti")
        edges = edges.select("src", "dst").checkpoint()


def mutual_groups(edges: DataFrame, src: str = "source_domain", dst: str = "target_domain") -> DataFrame:
    """Groups of domains that all reach one another over links, in the links' direction.

    Returns domain, link_group (the group's first domain in byte order) and size for
    every domain; one that shares no cycle with others is a group of its own.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct().checkpoint()
    roots = edges.select(F.explode(F.array("src", "dst")).alias("domain")).distinct()
    found = _mutual_roots(edges.where("src != dst"))
    roots = roots.withColumn("root", F.col("domain")) if found is None else roots.join(found, "domain", "left").select("domain", F.coalesce("root", "domain").alias("root"))
    roots = roots.checkpoint()
    groups = roots.groupBy("root").agg(F.min("domain").alias("link_group"), F.count(F.lit(1)).alias("size"))
    return roots.join(groups, "root").select("domain", "link_group", "size")


def link_regions(edges: DataFrame, src: str = "source_domain", dst: str = "target_domain") -> DataFrame:
    """Where each domain lies around the core, the largest group of :func:`mutual_groups`.

    ``region`` is core, in (it reaches the core), out (the core reaches it) or other.
    Of groups of one size the first by name is the core.
    """
    groups = mutual_groups(edges, src, dst).checkpoint()
    largest = groups.orderBy(F.desc("size"), "link_group").limit(1).select("link_group")
    core = groups.join(largest, "link_group", "left_semi").select("domain").checkpoint()
    after, before = (distance_from_seeds(edges, core, *ends).select("domain", F.col("distance").alias(name))
                     for name, ends in (("after", (src, dst)), ("before", (dst, src))))
    region = (F.when(F.col("after") == 0, "core").when(F.col("after").isNotNull(), "out")
              .when(F.col("before").isNotNull(), "in").otherwise("other"))
    return groups.join(after, "domain").join(before, "domain").select("domain", "link_group", "size", region.alias("region"))
