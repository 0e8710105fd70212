"""Per-segment extraction jobs: anchor counts and resource-page URL lists.

All segments go through one plan; results are written with one folder per
segment so segments can be produced separately, replaced when they are
delivered again, and merged later, and unreadable records go to a quarantine table instead of
failing the job. Returned DataFrames read the written folders back, segment
ids as text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators import anchors as A
from linkscope.plans.context import Crawl
from linkscope.session import new_output_dir
from linkscope.sinks.deliveries import deliver, delivery_log, read_delivered
from linkscope.sinks.text import breaks_line, count_line, read_by_segment, write_by_segment

QUARANTINE_SCHEMA = "record_id string, segment_id string, file_name string, record_offset long, reason string"


def segment_anchor_counts(
    crawl: Crawl, track_hosts: bool = False, threshold: int | None = None
) -> DataFrame:
    """Per-segment anchor counts (or host-anchor counts), threshold on final segment totals."""
    counts = (
        A.host_anchor_counts(crawl.anchors, by_segment=True)
        if track_hosts
        else A.anchor_counts(crawl.anchors, by_segment=True)
    )
    return A.apply_threshold(counts, threshold)


def quarantine(crawl: Crawl, path: str, *in_lines: str) -> None:
    """Write the unreadable records to a Parquet quarantine table, by segment;
    a segment extracted again replaces its earlier rows.

    ``in_lines`` names the page columns (``host``, ``source_url``) that text outputs
    hold. Pages with a value that would break its line are added with the reason
    ``line_break``, since those outputs leave them out.
    """
    rejects = crawl.rejects
    if in_lines:
        broken = crawl.classified.filter(F.col("reason").isNull() & reduce(or_, map(breaks_line, in_lines)))
        rejects = rejects.unionByName(broken.withColumn("reason", F.lit("line_break")).select(rejects.columns))
    deliver(rejects, path, crawl.segments)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The unreadable records of each segment's latest extraction, with their reasons."""
    return read_delivered(spark, path, QUARANTINE_SCHEMA)


def parse_segment_counts(lines: DataFrame, track_hosts: bool) -> DataFrame:
    """Split ``[host TAB] anchor TAB count`` lines read back from segment folders."""
    value = F.col("value")
    count = F.substring_index(value, "\t", -1).cast("bigint")
    if track_hosts:
        return lines.select(
            "segment_id",
            F.substring_index(value, "\t", 1).alias("host"),
            F.regexp_extract(value, r"(?s)\A[^\t]*\t(.*)\t", 1).alias("anchor"),
            count.alias("count"),
        )
    return lines.select(
        "segment_id", F.regexp_extract(value, r"(?s)\A(.*)\t", 1).alias("anchor"), count.alias("count")
    )


def extract_anchor_segments(
    crawl: Crawl,
    output: str,
    track_hosts: bool = False,
    threshold: int | None = None,
    rejects: str | None = None,
) -> None:
    """Write per-segment ``[host TAB] anchor TAB count`` text folders under ``output``.

    With ``rejects``, unreadable records are written there. Call
    :meth:`Crawl.keep_pages` first, so that both parse each payload once.
    """
    counts = segment_anchor_counts(crawl, track_hosts, threshold)
    if track_hosts:
        counts = counts.filter(~breaks_line("host"))
    write_by_segment(counts, output, count_line(counts.drop("segment_id")), segments=crawl.segments)
    if rejects:
        quarantine(crawl, rejects, *["host"] * track_hosts)


def extract_resource_segments(crawl: Crawl, output: str, rejects: str | None = None) -> None:
    """Write per-segment gzip-compressed lists of link-rich page URLs under ``output``."""
    pages = crawl.link_rich.filter(~breaks_line("source_url"))
    write_by_segment(pages, output, F.col("source_url"), "gzip", crawl.segments)
    if rejects:
        quarantine(crawl, rejects, "source_url")


#: What :func:`extract_delivery` writes, each into a folder of this name.
OUTPUTS = ("anchors", "hosts", "links", "pages", "rejects")


def extract_delivery(crawl: Crawl, output: str) -> None:
    """Extract all outputs of newly delivered segments in one go, from one parse.

    A segment that was delivered before is replaced whole, in each output, also
    where it has no rows any more; other segments stay as they are.
    """
    crawl.keep_pages(f"{output}/pages")
    mine = F.col("segment_id").isin(crawl.segments)
    crawl.classified, crawl.rejects = crawl.classified.filter(mine), crawl.rejects.filter(mine)
    extract_anchor_segments(crawl, f"{output}/anchors")
    extract_anchor_segments(crawl, f"{output}/hosts", track_hosts=True)
    extract_resource_segments(crawl, f"{output}/links")
    quarantine(crawl, f"{output}/rejects", "host", "source_url")


def delivered_rows(spark: SparkSession, output: str) -> DataFrame:
    """How many rows each output now holds of each segment ever delivered, zeros included.

    Pages that only text outputs leave out do not count as rejects.
    """
    ids = "segment_id string"
    stored = {
        "pages": read_delivered(spark, f"{output}/pages", ids, table="table=pages"),
        "rejects": read_quarantine(spark, f"{output}/rejects").filter("reason != 'line_break'"),
        **{name: read_by_segment(spark, f"{output}/{name}") for name in ("anchors", "hosts", "links")},
    }
    rows = reduce(DataFrame.unionByName, (df.select("segment_id", F.lit(name).alias("output")) for name, df in stored.items()))
    counts = rows.groupBy("segment_id", "output").agg(F.count(F.lit(1)).alias("output_rows"))
    outputs = F.explode(F.array(*map(F.lit, OUTPUTS))).alias("output")
    every = delivery_log(spark, f"{output}/pages").select("segment_id").distinct().select("segment_id", outputs)
    return every.join(counts, ["segment_id", "output"], "left").fillna(0, ["output_rows"])


def _anchors_job(spark: SparkSession, base: str, name: str, track_hosts: bool, threshold: int | None) -> DataFrame:
    out = new_output_dir(spark, name)
    crawl = Crawl(spark, base)
    crawl.keep_pages(f"{out}/pages")
    extract_anchor_segments(crawl, f"{out}/counts", track_hosts, threshold, rejects=f"{out}/rejects")
    return parse_segment_counts(read_by_segment(spark, f"{out}/counts"), track_hosts)


def extract_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Per segment, counts of normalised anchor texts on links to other domains."""
    return _anchors_job(spark, base, "extract_anchors", False, None)


def extract_anchors_above_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Per segment, anchors used more than five times in that segment."""
    return _anchors_job(spark, base, "extract_anchors_above_threshold", False, 5)


def extract_host_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Per segment, external-link anchor counts per source host."""
    return _anchors_job(spark, base, "extract_host_anchors", True, None)


def extract_resource_pages(spark: SparkSession, base: str) -> DataFrame:
    """Per segment, captures of links/resources pages with at least five external links."""
    out = new_output_dir(spark, "extract_resource_pages")
    crawl = Crawl(spark, base)
    crawl.keep_pages(f"{out}/pages")
    extract_resource_segments(crawl, f"{out}/urls", rejects=f"{out}/rejects")
    return read_by_segment(spark, f"{out}/urls").select(
        "segment_id", F.col("value").alias("source_url")
    )
