"""The end-to-end jobs over files: WAT archives in, text outputs out.

These are what a crawl run calls directly, with paths or globs Spark can open
(object stores, HDFS, local folders):

- :func:`extract_anchors_from_wat` — per-segment anchor (or host-anchor) counts;
- :func:`extract_resource_pages_from_wat` — per-segment gzip URL lists;
- :func:`extract_manifest` — both of these for every segment of a manifest, resumable;
- :func:`aggregate_anchor_files` — merge stored count files into release totals;
- :func:`aggregate_url_files` — merge stored URL lists into one distinct list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators import anchors as A
from linkscope.plans.context import Crawl
from linkscope.plans.extract import extract_anchor_segments, extract_resource_segments
from linkscope.plans.incremental import Extraction
from linkscope.session import new_output_dir
from linkscope.sinks.text import read_count_files, write_counts, write_lines
from linkscope.sources import counts as C
from linkscope.sources.tables import load_suffixes
from linkscope.sources.wat import archive_segments, read_wat


def _scan(spark: SparkSession, wat_paths: str | list[str], suffixes: DataFrame) -> Crawl:
    """A crawl over archives, each record parsed once."""
    crawl = Crawl(spark, "", read_wat(spark, wat_paths))
    crawl.suffixes = load_suffixes(suffixes)
    crawl.segments = archive_segments(spark, wat_paths)
    crawl.keep_pages(new_output_dir(spark, "pages"))
    return crawl


def extract_anchors_from_wat(
    spark: SparkSession,
    wat_paths: str | list[str],
    suffixes: DataFrame,
    output: str,
    track_hosts: bool = False,
    threshold: int | None = None,
    rejects: str | None = None,
) -> None:
    """Scan WAT files of any number of segments and write per-segment counts under ``output``.

    What an earlier call wrote for these segments is replaced, there and in ``rejects``.
    """
    extract_anchor_segments(_scan(spark, wat_paths, suffixes), output, track_hosts, threshold, rejects)


def extract_resource_pages_from_wat(
    spark: SparkSession,
    wat_paths: str | list[str],
    suffixes: DataFrame,
    output: str,
    rejects: str | None = None,
    keywords: Sequence[str] = Crawl.keywords,
    min_links: int = Crawl.min_links,
) -> None:
    """Scan WAT files and write per-segment gzip lists of link-rich page URLs: pages whose
    path or query has one of ``keywords`` and that hold ``min_links`` external links or more.

    What an earlier call wrote for these segments is replaced, there and in ``rejects``.
    """
    crawl = _scan(spark, wat_paths, suffixes)
    crawl.keywords, crawl.min_links = keywords, min_links
    extract_resource_segments(crawl, output, rejects)


def extract_manifest(
    spark: SparkSession,
    tables: str,
    segments: DataFrame,
    output: str,
    keywords: Sequence[str] = Crawl.keywords,
    min_links: int = Crawl.min_links,
) -> DataFrame:
    """Extract host anchors and resource pages from all archives of a manifest.

    ``segments`` has ``segment_id`` and ``wat_glob``; ``tables`` holds the suffix
    table. Outputs and ledgers stay in ``output``, where a later call goes on with
    the segments not yet attempted. Each archive is parsed once for both modes.
    Returns what became of each segment and mode.
    """
    parsed: dict[str, str | None] = {}
    runs = [
        Extraction(spark, tables, None, f"{output}/{mode}", mode, keywords=keywords, min_links=min_links,
                   pages=f"{output}/pages", parsed=parsed)
        for mode in ("anchor", "link")
    ]
    for run in runs:
        run.run(segments)
    return runs[0].report().unionByName(runs[1].report())


def aggregate_anchor_files(
    spark: SparkSession,
    paths: str | list[str],
    output: str,
    track_hosts: bool = False,
    threshold: int | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Merge stored count files into totals, keep those above ``threshold``, write sorted files.

    With ``track_hosts`` the inputs are host-anchor files and the total is the
    number of distinct hosts per anchor. Hidden (partial) files are skipped; a
    malformed visible line fails the job. Returns the totals written.
    """
    lines = C.read_lines(spark, paths)
    if track_hosts:
        totals = A.anchor_host_counts(C.read_counts(lines, kind="host", strict=True, one_kind=True))
    else:
        totals = A.merge_counts(C.read_counts(lines, kind="plain", strict=True, one_kind=True), ("anchor",))
    totals = A.apply_threshold(totals, threshold)
    write_counts(totals, output, num_files)
    return read_count_files(spark, output, host_file=False)


def aggregate_url_files(
    spark: SparkSession, paths: str | list[str], output: str, num_files: int | None = None
) -> DataFrame:
    """Merge stored URL lists (plain or gzip) into one distinct list, written uncompressed."""
    urls = C.read_urls(C.read_lines(spark, paths)).select("source_url").distinct()
    write_lines(urls, output, F.col("source_url"), ["source_url"], num_files)
    return spark.read.option("lineSep", "\n").text(output).select(F.col("value").alias("source_url"))
