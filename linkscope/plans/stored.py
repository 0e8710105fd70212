"""Jobs over stored per-segment outputs (count lines, URL lists) and release totals.

Stored outputs are read as tables of lines ``(file_name, line_no, line)``:
``count_lines`` and ``url_lines`` in ``base``. Release jobs combine them with
new segments extracted from ``wat_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators import anchors as A
from linkscope.plans.context import Crawl
from linkscope.session import new_output_dir
from linkscope.sinks.text import read_count_files, write_counts, write_lines
from linkscope.sources import counts as C
from linkscope.sources.tables import read_table

NUM_FILES = 10


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "count_lines")


def read_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid lines of visible stored count files as host, anchor and count."""
    return C.read_counts(_lines(spark, base))


def count_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Malformed stored count lines, hidden partial files included, written to a quarantine table."""
    out = new_output_dir(spark, "count_line_rejects")
    C.count_line_rejects(_lines(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def merge_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored per-segment anchor counts summed across segments (64-bit)."""
    return A.merge_counts(C.read_counts(_lines(spark, base), kind="plain"), ("anchor",))


def anchor_changes(spark: SparkSession, base: str) -> DataFrame:
    """External anchors of the crawl in ``wat_records`` against the older one in the stored counts."""
    out = new_output_dir(spark, "anchor_changes")
    A.paired_counts(merge_counts(spark, base), A.anchor_counts(Crawl(spark, base).anchors)).write.parquet(out)
    return A.anchor_changes(spark.read.parquet(out))


def merge_host_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored per-segment host-anchor counts summed across segments."""
    return A.merge_counts(C.read_counts(_lines(spark, base), kind="host"), ("host", "anchor"))


def aggregate_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Release totals of stored anchor counts above 5, written as 10 key-sorted files.

    A malformed visible line fails the job (naming its file) and nothing is
    committed, since dropping a line would silently shorten totals.
    """
    out = new_output_dir(spark, "aggregate_anchors")
    stored = C.read_counts(_lines(spark, base), kind="plain", strict=True)
    totals = A.apply_threshold(A.merge_counts(stored, ("anchor",)), 5)
    write_counts(totals, out, NUM_FILES)
    return read_count_files(spark, out, host_file=False)


def aggregate_host_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct hosts per anchor from stored host-anchor files, above 5, as 10 sorted files.

    Stored counts are ignored: each (host, anchor) pair counts once, which is
    the host pass followed by the summing pass with threshold 5.
    """
    out = new_output_dir(spark, "aggregate_host_anchors")
    stored = C.read_counts(_lines(spark, base), kind="host", strict=True)
    totals = A.apply_threshold(A.anchor_host_counts(stored), 5)
    write_counts(totals, out, NUM_FILES)
    return read_count_files(spark, out, host_file=False)


def read_urls(spark: SparkSession, base: str) -> DataFrame:
    """Stored URL lists, one URL per line, with the segment of each file."""
    return C.read_urls(read_table(spark, base, "url_lines"))


def aggregate_urls(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stored link-rich page URLs, written uncompressed as 10 sorted files."""
    out = new_output_dir(spark, "aggregate_urls")
    urls = C.read_urls(read_table(spark, base, "url_lines")).select("source_url").distinct()
    write_lines(urls, out, F.col("source_url"), ["source_url"], NUM_FILES)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("source_url"))


def _new_segment_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.anchor_counts(Crawl(spark, base).anchors, by_segment=True)


def union_segments(spark: SparkSession, base: str) -> DataFrame:
    """New per-segment anchor counts and stored plain counts as one table, duplicates kept."""
    new = _new_segment_counts(spark, base).select(
        "segment_id", "anchor", "count", F.lit("new").alias("origin")
    )
    stored = C.read_counts(_lines(spark, base), kind="plain").select(
        "segment_id", "anchor", "count", F.lit("stored").alias("origin")
    )
    return new.unionByName(stored)


def segment_releases(listings: DataFrame) -> DataFrame:
    """Distinct ``(segment_id, release)`` pairs named by archive path listings."""
    pattern = r"\Acrawl-data/([^/]+)/segments/([^/]+)/"
    return (
        listings.select(
            F.regexp_extract("value", pattern, 2).alias("segment_id"),
            F.regexp_extract("value", pattern, 1).alias("release"),
        )
        .filter(F.col("segment_id") != "")
        .distinct()
    )


def anchor_counts_by_release(spark: SparkSession, base: str) -> DataFrame:
    """External anchor totals per crawl release over new and stored per-segment counts.

    Rows are first summed per (segment, anchor); the segment→release map has
    one row per segment and release, which Spark broadcasts if
    it is small, and the sums of a hot segment are a row per anchor by then.
    """
    union = union_segments(spark, base)
    per_segment = union.groupBy("segment_id", "anchor").agg(F.sum("count").alias("count"))
    releases = segment_releases(read_table(spark, base, "path_listings"))
    joined = per_segment.join(releases, "segment_id", "left")
    return joined.groupBy("release", "anchor").agg(F.sum("count").alias("count"))


def release_anchor_counts(spark: SparkSession, base: str) -> DataFrame:
    """Anchor release totals above 5 over new segments and stored counts, as sorted text.

    Stored lines that cannot be parsed are written to a quarantine table and
    left out instead of failing the job.
    """
    out = new_output_dir(spark, "release_anchor_counts")
    lines = _lines(spark, base)
    C.count_line_rejects(lines).filter(~F.col("hidden")).write.parquet(f"{out}/rejects")
    new = _new_segment_counts(spark, base).select("anchor", "count")
    stored = C.read_counts(lines, kind="plain").select("anchor", "count")
    totals = A.apply_threshold(A.merge_counts(new.unionByName(stored), ("anchor",)), 5)
    write_counts(totals, f"{out}/counts")
    return read_count_files(spark, f"{out}/counts", host_file=False)


def release_anchor_host_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct source hosts per anchor over new segments and stored host files, above 5."""
    out = new_output_dir(spark, "release_anchor_host_counts")
    lines = _lines(spark, base)
    C.count_line_rejects(lines).filter(~F.col("hidden")).write.parquet(f"{out}/rejects")
    new = A.host_anchor_counts(Crawl(spark, base).anchors).select("host", "anchor")
    stored = C.read_counts(lines, kind="host").select("host", "anchor")
    totals = A.apply_threshold(A.anchor_host_counts(new.unionByName(stored)), 5)
    write_counts(totals, f"{out}/counts")
    return read_count_files(spark, f"{out}/counts", host_file=False)


def release_resource_urls(spark: SparkSession, base: str) -> DataFrame:
    """Distinct link-rich page URLs over new segments and stored URL lists."""
    out = new_output_dir(spark, "release_resource_urls")
    new = Crawl(spark, base).link_rich.select("source_url")
    stored = C.read_urls(read_table(spark, base, "url_lines")).select("source_url")
    urls = new.unionByName(stored).distinct()
    write_lines(urls, out, F.col("source_url"), ["source_url"])
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("source_url"))
