"""Output jobs: sorted shards, count and URL text files, per-segment folders.

Each job writes into a fresh folder (an existing folder is an error) and
returns what it wrote, read back from the files, so the result doubles as a
round-trip check. Pages whose host or URL a line of text cannot carry go to the
quarantine table beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators import anchors as A
from linkscope.operators import links as L
from linkscope.plans.context import Crawl
from linkscope.plans.extract import quarantine
from linkscope.session import checkpoint_root, new_output_dir
from linkscope.sinks.deliveries import deliver, read_delivered
from linkscope.sinks.text import (
    breaks_line,
    count_line,
    read_by_segment,
    read_count_files,
    sorted_shards as shard_rows,
    write_by_segment as write_segment_folders,
    write_counts as write_count_lines,
    write_lines,
)


def sorted_shards(spark: SparkSession, base: str, num_files: int = 10) -> DataFrame:
    """Anchor totals hash-split into ``num_files`` key-sorted text files.

    The shard assignment and positions are checkpointed once (to the shared
    checkpoint folder), then written from the checkpoint, so the files and the
    returned rows come from the same partitions.
    """
    checkpoint_root(spark)
    out = new_output_dir(spark, "sorted_shards")
    shards = shard_rows(A.anchor_counts(Crawl(spark, base).anchors), ["anchor"], num_files).checkpoint()
    shards.select(count_line(shards.select("anchor", "count")).alias("value")).write.option(
        "lineSep", "\n"
    ).text(out)
    return shards.select(F.col("shard").cast("int"), "position", "anchor", "count")


def write_counts(spark: SparkSession, base: str) -> DataFrame:
    """Anchor and host-anchor totals written as tab-separated lines, read back with their kind.

    The anchor totals are summed from the host-anchor lines, so the crawl is read once.
    """
    out = new_output_dir(spark, "write_counts")
    crawl = Crawl(spark, base)
    crawl.keep_pages(f"{out}/pages")
    quarantine(crawl, f"{out}/rejects", "host")
    write_count_lines(A.host_anchor_counts(crawl.anchors).filter(~breaks_line("host")), f"{out}/host")
    by_host = read_count_files(spark, f"{out}/host", host_file=True)
    write_count_lines(A.merge_counts(by_host, ("anchor",)), f"{out}/plain")
    reader = spark.read.option("lineSep", "\n")
    plain = reader.text(f"{out}/plain").select(F.lit("plain").alias("kind"), F.col("value").alias("line"))
    host = reader.text(f"{out}/host").select(F.lit("host").alias("kind"), F.col("value").alias("line"))
    return plain.unionByName(host)


def write_urls(spark: SparkSession, base: str) -> DataFrame:
    """Per-segment gzip URL lists and one plain merged list of distinct URLs, read back."""
    out = new_output_dir(spark, "write_urls")
    crawl = Crawl(spark, base)
    crawl.keep_pages(f"{out}/pages")
    quarantine(crawl, f"{out}/rejects", "source_url")
    rich = crawl.link_rich.filter(~breaks_line("source_url"))
    write_segment_folders(rich, f"{out}/segments", F.col("source_url"), compression="gzip")
    write_lines(L.distinct_urls(rich), f"{out}/merged", F.col("source_url"), ["source_url"], num_files=1)
    per_segment = read_by_segment(spark, f"{out}/segments").select(
        "segment_id", F.col("value").alias("line")
    )
    merged = spark.read.option("lineSep", "\n").text(f"{out}/merged").select(
        F.lit(None).cast("string").alias("segment_id"), F.col("value").alias("line")
    )
    return per_segment.unionByName(merged)


def write_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Per-segment anchor counts written one folder per segment and read back, ids as text."""
    out = new_output_dir(spark, "write_by_segment")
    counts = A.anchor_counts(Crawl(spark, base).anchors, by_segment=True)
    deliver(counts.hint("rebalance", "segment_id"), out)
    return read_delivered(spark, out, counts.schema).select("segment_id", "anchor", "count")
