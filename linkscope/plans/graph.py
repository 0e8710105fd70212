"""Domain graph jobs over the crawl's external links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.urls import domain_from_key, domain_key, url_parts
from linkscope.operators import graph as G
from linkscope.operators import related as R
from linkscope.operators import regions
from linkscope.operators.stages import fence
from linkscope.plans import stored
from linkscope.plans.context import Crawl
from linkscope.session import new_output_dir


def domain_link_edges(spark: SparkSession, base: str) -> DataFrame:
    """External hyperlink counts and distinct linking pages per source and target domain."""
    return G.domain_link_edges(Crawl(spark, base).annotated)


def domain_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of registrable domains over the weighted domain link graph (d = 0.85)."""
    edges = G.domain_link_edges(Crawl(spark, base).annotated)
    return G.pagerank(edges, damping=0.85, tol=1e-12)


def link_exchange_cores(spark: SparkSession, base: str) -> DataFrame:
    """How deep each domain sits in the network of domains that link to each other."""
    return G.exchange_cores(G.domain_link_edges(Crawl(spark, base).annotated))


def distance_from_seeds(spark: SparkSession, base: str, seeds: DataFrame | None = None) -> DataFrame:
    """Links from the nearest of ``seeds`` (column ``domain``) to each domain.

    By default the seeds are the sites of the stored resource-page lists.
    """
    crawl = Crawl(spark, base)
    if seeds is None:
        host, _, _ = url_parts("source_url")
        hosts = stored.read_urls(spark, base).select(host.alias("host")).where("host is not null").distinct()
        keys = fence(hosts.select(domain_key("host").alias("key")))
        seeds = keys.select(domain_from_key(F.col("key"), crawl.suffixes).alias("domain"))
    return G.distance_from_seeds(G.domain_link_edges(crawl.annotated), seeds)


def domain_harmonic_centrality(spark: SparkSession, base: str) -> DataFrame:
    """How many other domains reach each domain over links, and how directly, estimated."""
    return G.harmonic_centrality(G.domain_link_edges(Crawl(spark, base).annotated))


def link_graph_regions(spark: SparkSession, base: str) -> DataFrame:
    """Which domains all reach one another, and which lie before or behind the largest such group."""
    return regions.link_regions(G.domain_link_edges(Crawl(spark, base).annotated))


def _listed_domains(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The domains on each resource page, stored since several steps read them."""
    out = new_output_dir(spark, name)
    R.listed_domains(Crawl(spark, base).rich_pages).write.parquet(out)
    return spark.read.parquet(out)


def related_domains(spark: SparkSession, base: str) -> DataFrame:
    """The ten domains most often listed with each domain on the same resource pages."""
    return R.related_domains(_listed_domains(spark, base, "related_domains"))


def link_prospects(spark: SparkSession, base: str) -> DataFrame:
    """Twenty resource pages that list sites related to each domain, but not the domain."""
    listed = _listed_domains(spark, base, "link_prospects")
    return R.link_prospects(listed, R.related_domains(listed))
