"""Domain-level link graph: PageRank, link exchanges and distances over it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.operators.links import external_link_array
from linkscope.session import checkpoint_root


def domain_link_edges(annotated: DataFrame) -> DataFrame:
    """External hyperlinks per (source_domain, target_domain): ``links`` and distinct ``pages``.

    The first aggregation collapses links to one row per (pair, record) with
    map-side partial counts, so a hot source domain never reaches the shuffle
    as raw links; the second counts records per pair.
    """
    per_record = (
        annotated.select("record_id", "source_domain", F.explode(external_link_array()).alias("l"))
        .select("record_id", "source_domain", F.col("l")["target_domain"].alias("target_domain"))
        .groupBy("source_domain", "target_domain", "record_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    return per_record.groupBy("source_domain", "target_domain").agg(
        F.sum("links").alias("links"), F.count(F.lit(1)).alias("pages")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    block: int = 10,
    src: str = "source_domain",
    dst: str = "target_domain",
    weight: str = "links",
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    Iterates ``x = (1-d)/N + d·Pᵀx`` where P holds each node's out-weights
    normalised to 1 and nodes without out-edges simply leak their mass. The
    fixed point of the full update (which returns the leaked mass evenly) is
    that ``x`` divided by its sum, so no global scalar is needed inside an
    iteration and ``block`` iterations run as one Spark job. After each block
    the ranks are checkpointed to the shared checkpoint folder (cutting the
    lineage and surviving executor loss). A step shrinks the ranks' change by
    ``damping``, which gives the number of steps after which it is below ``tol``
    of their total, whatever the graph.

    Returns ``domain, rank`` with positive ranks summing to 1.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")).checkpoint()
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (
        e.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    nodes = (
        e.select(F.col("src").alias("node"))
        .unionByName(e.select(F.col("dst").alias("node")))
        .distinct()
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "domain string, rank double")
    base = (1.0 - damping) / n
    zero = nodes.select("node", F.lit(0.0).alias("c"))

    def step(x: DataFrame) -> DataFrame:
        contrib = (
            norm.join(x, norm["src"] == x["node"])
            .select(F.col("dst").alias("node"), (F.col("p") * F.col("x")).alias("c"))
        )
        summed = zero.unionByName(contrib).groupBy("node").agg(F.sum("c").alias("c"))
        return summed.select("node", (F.lit(base) + F.lit(damping) * F.col("c")).alias("x"))

    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    # The first change is at most 2 in sum, and the total never below 1 - damping.
    steps = max(1, math.ceil(math.log(tol * (1 - damping) / 2) / math.log(damping)))
    for done in range(1, steps + 1):
        x = step(x)
        if done % block == 0 or done == steps:
            x = x.checkpoint()
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("domain"), (F.col("x") / F.lit(total)).alias("rank"))


def exchange_cores(edges: DataFrame, src: str = "source_domain", dst: str = "target_domain") -> DataFrame:
    """How deep each domain sits among domains that link to each other.

    Two domains are partners when each links to the other. ``core`` is the largest
    k for which a set of domains with this one in it gives every member k partners
    within the set. It starts as the number of partners; each step lowers it to the
    largest h for which h partners have h or more, until nothing changes. A step
    counts a domain's partners by their values, so those of a hub are never
    gathered in one row. Returns domain, partners and core for domains with partners.
    """
    checkpoint_root(edges.sparkSession)
    ends = [F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")]
    linked = edges.where(F.col(src) != F.col(dst)).select(src, dst).distinct().select(*ends)
    mutual = linked.groupBy("a", "b").agg(F.count(F.lit(1)).alias("ways")).where("ways = 2")
    pairs = mutual.select(F.inline(F.array(F.struct(F.col("a").alias("domain"), F.col("b").alias("partner")),
                                           F.struct(F.col("b").alias("domain"), F.col("a").alias("partner"))))).checkpoint()
    partners = pairs.groupBy("domain").agg(F.count(F.lit(1)).alias("partners")).checkpoint()
    cores = partners.select("domain", F.col("partners").alias("core"))
    total = None
    # Values only ever fall, so an unchanged sum means that none has changed.
    while total != (total := cores.agg(F.sum("core")).first()[0]):
        of_partners = pairs.join(cores.withColumnRenamed("domain", "partner"), "partner")
        histogram = of_partners.groupBy("domain", "core").agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("domain").orderBy(F.desc("core")))
        cores = histogram.withColumn("at_least", at_least).groupBy("domain").agg(F.max(F.least("core", "at_least")).alias("core")).checkpoint()
    return partners.join(cores, "domain").select("domain", "partners", "core")


def distance_from_seeds(edges: DataFrame, seeds: DataFrame, src: str = "source_domain", dst: str = "target_domain") -> DataFrame:
    """The fewest links from any seed to each domain, and the nearest seed.

    ``seeds`` has a column ``domain``. Each step follows the edges of only those
    domains that the step before reached first. Of seeds at one distance the first
    in byte order counts. Returns domain, distance and seed for every domain of
    the graph, the latter two null where no seed leads.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("domain")).distinct().checkpoint()
    frontier = nodes.join(seeds.select("domain").distinct(), "domain", "left_semi").select("domain", F.lit(0).alias("distance"), F.col("domain").alias("seed")).checkpoint()
    reached = frontier
    while not frontier.isEmpty():
        step = frontier.join(edges, frontier["domain"] == edges["src"]).groupBy("dst").agg(F.first("distance").alias("distance"), F.min("seed").alias("seed"))
        step = step.select(F.col("dst").alias("domain"), (F.col("distance") + 1).alias("distance"), "seed")
        frontier = step.join(reached, "domain", "left_anti").checkpoint()
        reached = reached.union(frontier)
    return nodes.join(reached, "domain", "left")


def harmonic_centrality(edges: DataFrame, src: str = "source_domain", dst: str = "target_domain", precision: int = 13) -> DataFrame:
    """How many other domains reach each domain over links, each counted as one over its distance.

    A domain's sketch holds all domains that reach it in so many steps. Each step
    merges the sketches of those that link to it, and what the estimated count
    gains is divided by the step. So a row has a fixed size, whatever its number
    of domains. An estimate's standard error is about 1.04 / 2**(precision / 2), 1.1 %
    by default. Returns domain and centrality, 0 where no other domain links.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where(F.col(src) != F.col(dst)).select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("domain")).distinct()
    reached = nodes.groupBy("domain").agg(F.hll_sketch_agg("domain", precision).alias("sketch")).select(
        "domain", "sketch", F.lit(1).cast("long").alias("n"), F.lit(0.0).alias("centrality"), F.lit(True).alias("grown")).checkpoint()
    step = 0
    while not reached.where("grown").isEmpty():
        step += 1
        # Only sketches that grew in the last step can add to others.
        moved = edges.join(reached.where("grown").select(F.col("domain").alias("src"), "sketch"), "src")
        arrived = moved.groupBy("dst").agg(F.hll_union_agg("sketch").alias("new"))
        both = reached.join(arrived, reached["domain"] == arrived["dst"], "left")
        both = both.withColumn("merged", F.when(F.col("new").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "new")))
        both = both.withColumn("now", F.greatest("n", F.hll_sketch_estimate("merged")))
        reached = both.select("domain", F.col("merged").alias("sketch"), F.col("now").alias("n"),
                              (F.col("centrality") + (F.col("now") - F.col("n")) / step).alias("centrality"), (F.col("now") > F.col("n")).alias("grown")).checkpoint()
    return reached.select("domain", "centrality")
