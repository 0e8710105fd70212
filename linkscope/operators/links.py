"""Link-level operators over the ``links`` array of response pages.

Each page's links are annotated in place with higher-order array functions:
the candidate test, the single URL regex pass and the domain lookup run once
per link, and the hyperlink / absolute / external predicates are plain
struct-field tests. The same annotated array feeds the exploded link tables
and the per-record counts of resource pages, so both use one definition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.functions.urls import domain_from_key, domain_key, split_host, split_url

PAGE_COLUMNS = ["record_id", "segment_id", "source_url", "host"]
LINK_COLUMNS = ["position", "path", "url", "text"]


def is_hyperlink(link: Column) -> Column:
    """Anchor-element link: path exactly ``A@/href`` and a url present."""
    return (link["path"] == F.lit("A@/href")) & link["url"].isNotNull()


def has_http_prefix(url: Column) -> Column:
    """The url starts with the four lower-case characters ``http`` at position one."""
    return url.startswith("http")


def annotate_links(
    links: Column, suffixes: Mapping[int, Iterable[str]]
) -> Column:
    """Annotate each link with ``position``, ``target_host`` and ``target_domain``.

    ``target_host`` is set only for hyperlinks whose url has the ``http`` prefix
    and parses as an absolute http(s) URL with a host; ``target_domain`` is its
    registrable domain. Other links keep null annotations.
    """
    step1 = F.transform(
        links,
        lambda link, i: F.struct(
            i.alias("position"),
            link["path"].alias("path"),
            link["url"].alias("url"),
            link["text"].alias("text"),
            F.when(
                is_hyperlink(link) & has_http_prefix(link["url"]), split_url(link["url"])
            ).alias("split"),
        ),
    )
    step2 = F.transform(
        step1,
        lambda x: F.struct(
            x["position"].alias("position"),
            x["path"].alias("path"),
            x["url"].alias("url"),
            x["text"].alias("text"),
            split_host(x["split"]).alias("target_host"),
        ),
    )
    step3 = F.transform(
        step2,
        lambda x: F.struct(
            x["position"].alias("position"),
            x["path"].alias("path"),
            x["url"].alias("url"),
            x["text"].alias("text"),
            x["target_host"].alias("target_host"),
            domain_key(x["target_host"]).alias("dkey"),
        ),
    )
    return F.transform(
        step3,
        lambda x: F.struct(
            x["position"].alias("position"),
            x["path"].alias("path"),
            x["url"].alias("url"),
            x["text"].alias("text"),
            x["target_host"].alias("target_host"),
            domain_from_key(x["dkey"], suffixes).alias("target_domain"),
        ),
    )


def is_absolute(link: Column) -> Column:
    return link["target_host"].isNotNull()


def is_external(link: Column, source_domain: Column) -> Column:
    """Absolute hyperlink whose registrable domain differs from the page's."""
    return is_absolute(link) & (link["target_domain"] != source_domain)


def with_annotated_links(pages: DataFrame, suffixes: Mapping[int, Iterable[str]]) -> DataFrame:
    """Replace ``links`` by the annotated array (see :func:`annotate_links`)."""
    cols = [c for c in pages.columns if c != "links"]
    return pages.select(*cols, annotate_links(F.col("links"), suffixes).alias("links"))


def page_links(annotated: DataFrame) -> DataFrame:
    """One row per element of each page's links array, repeats kept."""
    return annotated.select(*PAGE_COLUMNS, F.explode("links").alias("l")).select(
        *PAGE_COLUMNS, *[F.col("l")[c].alias(c) for c in LINK_COLUMNS]
    )


def hyperlinks(annotated: DataFrame) -> DataFrame:
    """Anchor-element links (path ``A@/href`` with a url); text may be null."""
    arr = F.filter("links", is_hyperlink)
    return annotated.select(*PAGE_COLUMNS, F.explode(arr).alias("l")).select(
        *PAGE_COLUMNS, *[F.col("l")[c].alias(c) for c in LINK_COLUMNS]
    )


def absolute_links(annotated: DataFrame) -> DataFrame:
    """Hyperlinks whose target is an absolute http(s) URL with a host."""
    arr = F.filter("links", is_absolute)
    return annotated.select(*PAGE_COLUMNS, F.explode(arr).alias("l")).select(
        *PAGE_COLUMNS,
        *[F.col("l")[c].alias(c) for c in LINK_COLUMNS],
        F.col("l")["target_host"].alias("target_host"),
    )


def external_link_array(require_text: bool = False) -> Column:
    """Filter expression over an annotated ``links`` column keeping external links."""
    src = F.col("source_domain")
    if require_text:
        return F.filter("links", lambda x: is_external(x, src) & x["text"].isNotNull())
    return F.filter("links", lambda x: is_external(x, src))


def external_links(annotated: DataFrame, require_text: bool = False) -> DataFrame:
    """Absolute hyperlinks to another registrable domain, one row per link."""
    base = ["record_id", "segment_id", "source_url", "host", "source_domain"]
    return annotated.select(*base, F.explode(external_link_array(require_text)).alias("l")).select(
        "record_id",
        "segment_id",
        "source_url",
        "host",
        F.col("l")["position"].alias("position"),
        F.col("l")["url"].alias("url"),
        F.col("l")["text"].alias("text"),
        F.col("l")["target_host"].alias("target_host"),
        "source_domain",
        F.col("l")["target_domain"].alias("target_domain"),
    )


def with_external_links(candidates: DataFrame, min_links: int = 5) -> DataFrame:
    """Candidate page records carrying at least ``min_links`` external hyperlinks.

    Counted per record from the record's own array, so there is no shuffle;
    repeated links each count and two captures of one URL are judged apart.
    """
    n = F.size(external_link_array(require_text=False))
    return candidates.filter(F.coalesce(n, F.lit(0)) >= F.lit(min_links))


def link_rich_pages(candidates: DataFrame, min_links: int = 5) -> DataFrame:
    """These records without their links."""
    return with_external_links(candidates, min_links).select("record_id", "segment_id", "source_url", "source_domain")


def distinct_urls(urls: DataFrame, col: str = "source_url") -> DataFrame:
    """Distinct byte-identical URLs; no canonicalisation."""
    return urls.select(col).distinct()
