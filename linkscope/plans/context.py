"""Shared inputs of the crawl jobs, built lazily from a tables folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators import anchors, links, records
from linkscope.sinks.deliveries import deliver, read_delivered
from linkscope.sources import tables


class Crawl:
    """The stages of the crawl plan over one set of WAT records.

    ``records`` defaults to the stored ``wat_records`` table in ``base``; pass
    a scan of WAT files (:func:`linkscope.sources.wat.read_wat`) to run on
    archives instead. Every property is a lazy DataFrame, so a job only plans
    the stages it uses. Resource pages are those whose URL has one of
    ``keywords`` and that carry at least ``min_links`` external links.
    """

    keywords: Sequence[str] = ("resources", "links")
    min_links: int = 5

    def __init__(self, spark: SparkSession, base: str, records_df: DataFrame | None = None):
        self.spark = spark
        self.base = base
        self._records = records_df

    @cached_property
    def suffixes(self) -> dict[int, list[str]]:
        return tables.domain_suffixes(self.spark, self.base)

    @cached_property
    def records(self) -> DataFrame:
        if self._records is not None:
            return self._records
        return tables.wat_records(self.spark, self.base)

    @cached_property
    def classified(self) -> DataFrame:
        return records.classify_records(self.records)

    def keep_pages(self, path: str) -> None:
        """Parse the records once into a page table, ``<path>/table=pages``, which every
        property used after this call reads instead of the payloads.

        Unreadable records go to ``<path>/table=rejects`` in the same pass. Both have a
        folder for each segment. A call replaces those of its own segments, so
        segments can be added at any time, and reads the whole table.
        """
        classified = self.classified
        table = F.when(F.col("reason").isNull(), "pages").otherwise("rejects")
        deliver(classified.withColumn("table", table), path, self.segments, tables="table")
        self.use_pages(path)

    def use_pages(self, path: str) -> None:
        """Read the page table that :meth:`keep_pages` wrote to ``path``, and no record."""
        classified = self.classified
        self.classified = read_delivered(self.spark, path, classified.schema, table="table=pages")
        self.rejects = read_delivered(self.spark, path, records.rejected(classified).schema, table="table=rejects")

    @cached_property
    def segments(self) -> list[str]:
        """Every segment that the records come from, also one without a readable record."""
        return [r[0] for r in self.records.select("segment_id").distinct().collect()]

    @cached_property
    def rejects(self) -> DataFrame:
        """The unreadable records, each with its reason."""
        return records.rejected(self.classified)

    @cached_property
    def pages(self) -> DataFrame:
        return records.response_pages(self.classified, self.suffixes)

    @cached_property
    def annotated(self) -> DataFrame:
        return links.with_annotated_links(self.pages, self.suffixes)

    @cached_property
    def anchors(self) -> DataFrame:
        return anchors.external_anchors(self.annotated)

    @cached_property
    def rich_pages(self) -> DataFrame:
        """Resource pages with their annotated links."""
        candidates = links.with_annotated_links(
            records.resource_candidates(self.pages, self.keywords), self.suffixes
        )
        return links.with_external_links(candidates, self.min_links)

    @cached_property
    def link_rich(self) -> DataFrame:
        return self.rich_pages.select("record_id", "segment_id", "source_url", "source_domain")
