"""Crawl jobs over WAT records: record checks, links, anchors and resource pages.

Every function takes ``(spark, base)``, where ``base`` is a folder holding the
input tables as Parquet (``wat_records``, ``domain_suffixes``), and returns a
DataFrame. Most plans are lazy; those that write a table run at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.anchors import normalize_anchor
from linkscope.functions.urls import domain_key, domain_from_key, url_parts
from linkscope.operators import anchors as A
from linkscope.operators import links as L
from linkscope.operators import history, search
from linkscope.operators import records as R
from linkscope.operators.stages import fence
from linkscope.plans.context import Crawl
from linkscope.plans.extract import quarantine, read_quarantine
from linkscope.session import new_output_dir


# Record level -------------------------------------------------------------------


def metadata_records(spark: SparkSession, base: str) -> DataFrame:
    """WAT records whose outer WARC type is exactly ``metadata``."""
    recs = Crawl(spark, base).records
    return R.metadata_records(recs).select("record_id", "segment_id", "content_length", "payload")


def parse_wat(spark: SparkSession, base: str) -> DataFrame:
    """Readable metadata records as ``record_id, segment_id, warc_type, source_url, links``."""
    return R.parse_wat(Crawl(spark, base).records)


def wat_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Metadata records that cannot be read, each with its first reject reason."""
    crawl = Crawl(spark, base)
    out = new_output_dir(spark, "wat_rejects")
    quarantine(crawl, out)
    return read_quarantine(spark, out)


def crawl_table(spark: SparkSession, base: str) -> DataFrame:
    """The page table that anchor and link jobs share: every readable record,
    parsed once and written by segment. Unreadable ones go to a quarantine table."""
    crawl = Crawl(spark, base)
    out = new_output_dir(spark, "crawl_table")
    crawl.keep_pages(f"{out}/pages")
    quarantine(crawl, f"{out}/rejects")
    return crawl.classified.select(*R.PARSED_COLUMNS)


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records per segment and reason, against the segment's metadata records.

    Both sides are aggregated before the join, so the join sees one row per
    segment and reason on the left and one per segment on the right.
    """
    crawl = Crawl(spark, base)
    per_reason = (
        R.wat_rejects(crawl.records)
        .groupBy("segment_id", "reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )
    per_segment = (
        R.metadata_records(crawl.records)
        .groupBy("segment_id")
        .agg(F.count(F.lit(1)).alias("metadata"))
    )
    return per_reason.join(per_segment, "segment_id").select(
        "segment_id",
        "reason",
        "rejects",
        "metadata",
        (F.col("rejects") / F.col("metadata")).cast("double").alias("share"),
    )


def response_pages(spark: SparkSession, base: str) -> DataFrame:
    """HTTP-response records with a usable source URL, with host, path_query and domain."""
    return Crawl(spark, base).pages.select(
        "record_id", "segment_id", "source_url", "host", "path_query", "source_domain", "links"
    )


def resource_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Response pages whose path or query mentions ``resources`` or ``links``."""
    return R.resource_candidates(Crawl(spark, base).pages).select(
        "record_id", "segment_id", "source_url"
    )


# URL, domain and anchor functions over every value in the crawl ----------------------


def _parsed_urls(crawl: Crawl) -> DataFrame:
    parsed = R.parse_wat(crawl.records)
    sources = parsed.select(F.col("source_url").alias("url"))
    targets = parsed.select(F.explode("links").alias("l")).select(F.col("l")["url"].alias("url"))
    return sources.unionByName(targets).filter(F.col("url").isNotNull()).distinct()


def url_parts_table(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct page and link URL with its host, path_query and validity."""
    urls = _parsed_urls(Crawl(spark, base))
    host, path_query, is_valid = url_parts("url")
    return urls.select("url", host.alias("host"), path_query.alias("path_query"), is_valid.alias("is_valid"))


def paid_level_domains(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct host found in the crawl's URLs with its registrable domain."""
    crawl = Crawl(spark, base)
    host, _, _ = url_parts("url")
    hosts = _parsed_urls(crawl).select(host.alias("host")).filter(F.col("host").isNotNull()).distinct()
    keyed = fence(hosts.select("host", domain_key("host").alias("_k")))
    return keyed.select("host", domain_from_key(F.col("_k"), crawl.suffixes).alias("domain"))


def normalize_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct link text in the crawl with its normalised anchor."""
    parsed = R.parse_wat(Crawl(spark, base).records)
    texts = (
        parsed.select(F.explode("links").alias("l"))
        .select(F.col("l")["text"].alias("text"))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", normalize_anchor("text").alias("anchor"))


# Link level -------------------------------------------------------------------------


def page_links(spark: SparkSession, base: str) -> DataFrame:
    """One row per link of each response page, with its 0-based position."""
    return L.page_links(Crawl(spark, base).annotated)


def hyperlinks(spark: SparkSession, base: str) -> DataFrame:
    """Anchor-element links (path ``A@/href`` with a url)."""
    return L.hyperlinks(Crawl(spark, base).annotated)


def absolute_links(spark: SparkSession, base: str) -> DataFrame:
    """Hyperlinks to absolute http(s) URLs with a host."""
    return L.absolute_links(Crawl(spark, base).annotated)


def external_links(spark: SparkSession, base: str) -> DataFrame:
    """Absolute hyperlinks whose registrable domain differs from the page's (text may be null)."""
    return L.external_links(Crawl(spark, base).annotated)


def link_rich_pages(spark: SparkSession, base: str) -> DataFrame:
    """Resource-candidate page records with at least five external hyperlinks."""
    return Crawl(spark, base).link_rich.select("segment_id", "source_url")


def distinct_urls(spark: SparkSession, base: str) -> DataFrame:
    """Distinct byte-identical URLs of link-rich pages over all segments."""
    return L.distinct_urls(Crawl(spark, base).link_rich)


def resource_pages_by_domain(spark: SparkSession, base: str) -> DataFrame:
    """Link-rich resource pages and distinct URLs per source domain."""
    rich = Crawl(spark, base).link_rich
    per_url = rich.groupBy("source_domain", "source_url").agg(F.count(F.lit(1)).alias("pages"))
    return per_url.groupBy("source_domain").agg(
        F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("urls")
    )


# Anchors ----------------------------------------------------------------------------


def anchor_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each normalised anchor text is used on links to other domains."""
    return A.anchor_counts(Crawl(spark, base).anchors)


def host_anchor_counts(spark: SparkSession, base: str) -> DataFrame:
    """External-link anchor counts per source host (case-sensitive host)."""
    return A.host_anchor_counts(Crawl(spark, base).anchors)


def apply_threshold(spark: SparkSession, base: str) -> DataFrame:
    """External anchors used more than five times in total."""
    return A.apply_threshold(A.anchor_counts(Crawl(spark, base).anchors), 5)


def host_presence(spark: SparkSession, base: str) -> DataFrame:
    """One ``(anchor, 1)`` row per distinct source host and anchor."""
    return A.host_presence(A.host_anchor_counts(Crawl(spark, base).anchors))


def anchor_host_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct source hosts using each external anchor."""
    return A.anchor_host_counts(A.host_anchor_counts(Crawl(spark, base).anchors))


def target_domain_anchor_counts(spark: SparkSession, base: str) -> DataFrame:
    """Anchor texts other sites use for each target domain, with links and distinct hosts."""
    return A.target_anchor_counts(Crawl(spark, base).anchors)


def anchor_counts_by_target_host(spark: SparkSession, base: str) -> DataFrame:
    """Anchor texts other sites use for each target host, with links and distinct hosts."""
    return A.target_anchor_counts(Crawl(spark, base).anchors, "target_host")


def site_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Each site's ten most characteristic words, from the links of others to it."""
    out = new_output_dir(spark, "site_keywords")
    A.target_word_hosts(Crawl(spark, base).anchors).write.parquet(out)
    return A.characteristic_words(spark.read.parquet(out))


def anchor_search(spark: SparkSession, base: str, phrases: DataFrame | None = None) -> DataFrame:
    """The ten best target domains for each phrase, by what others call them.

    ``phrases`` has a column phrase; by default these are the hundred most used anchors.
    """
    out = new_output_dir(spark, "anchor_search")
    crawl = Crawl(spark, base)
    search.anchor_index(crawl.anchors).write.parquet(out)
    if phrases is None:
        phrases = A.top_anchors(A.anchor_counts(crawl.anchors), 100).select(F.col("anchor").alias("phrase"))
    return search.search_index(spark.read.parquet(out), phrases)


def backlink_history(spark: SparkSession, base: str) -> DataFrame:
    """When each external link was first and last seen on its page, and when it was gone."""
    out = new_output_dir(spark, "backlink_history")
    history.page_captures(Crawl(spark, base).annotated).write.parquet(out)
    return history.backlink_history(spark.read.parquet(out))


def top_external_anchors(spark: SparkSession, base: str) -> DataFrame:
    """The hundred most used external anchors, ranked."""
    return A.top_anchors(A.anchor_counts(Crawl(spark, base).anchors), 100)


def approx_anchor_host_counts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct source hosts per external anchor (HyperLogLog++)."""
    return A.approx_anchor_host_counts(Crawl(spark, base).anchors)


def approx_heavy_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Anchors carrying at least a thousandth of all qualifying links."""
    out = new_output_dir(spark, "approx_heavy_anchors")
    A.anchor_counts(Crawl(spark, base).anchors).write.parquet(out)
    return A.heavy_anchors(spark.read.parquet(out), 0.001)
