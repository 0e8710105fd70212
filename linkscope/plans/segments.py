"""Manifest, ledger and incremental-extraction jobs.

Inputs in ``base``: ``path_listings``, ``manifest_lines``, ``segment_ledger``
and, for extraction, ``wat_records`` and ``domain_suffixes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators import ledger as LG
from linkscope.plans.incremental import LEDGER_SCHEMA, Extraction
from linkscope.session import new_output_dir, path_exists
from linkscope.sinks.text import write_lines
from linkscope.sources import segments as S
from linkscope.sources.tables import read_table, table_path, wat_records

# Bucket prefix of the archive the path listings refer to.
ARCHIVE_PREFIX = "s3://xc-archive-7f3a/"


def segment_manifest(spark: SparkSession, base: str, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """De-duplicated segment URIs from all releases' path listings, written sorted one per line."""
    out = new_output_dir(spark, "segment_manifest")
    manifest = S.segment_manifest(read_table(spark, base, "path_listings"), prefix)
    write_lines(manifest, out, F.col("segment_uri"), ["segment_uri"], num_files=1)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("segment_uri"))


def resolve_segments(spark: SparkSession, base: str) -> DataFrame:
    """Segment URI, id and WAT file pattern for each distinct manifest line."""
    return S.resolve_segments(read_table(spark, base, "manifest_lines"))


def _pending(spark: SparkSession, base: str, mode: str, retry_failed: bool) -> DataFrame:
    segments = S.resolve_segments(read_table(spark, base, "manifest_lines"))
    ledger = read_table(spark, base, "segment_ledger")
    pending = LG.pending_segments(segments.select("segment_id", "segment_uri"), ledger, mode, retry_failed)
    # One URI per id: a manifest may list an id under two spellings.
    return pending.groupBy("segment_id").agg(F.min("segment_uri").alias("segment_uri"))


def pending_segments(spark: SparkSession, base: str) -> DataFrame:
    """Manifest segments not yet attempted in anchor mode; failed ones stay set aside."""
    return _pending(spark, base, "anchor", False)


def pending_segments_retry(spark: SparkSession, base: str) -> DataFrame:
    """Anchor-mode segments without a successful attempt (failed ones count as pending)."""
    return _pending(spark, base, "anchor", True)


def pending_link_segments(spark: SparkSession, base: str) -> DataFrame:
    """Manifest segments not yet attempted in link mode."""
    return _pending(spark, base, "link", False)


def ledger_status(spark: SparkSession, base: str) -> DataFrame:
    """Current status, attempts and last attempt time per segment and mode."""
    return LG.ledger_status(read_table(spark, base, "segment_ledger"))


def ledger_compaction(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The ledger folded into one current row per segment and mode.

    Name a lasting ``output`` folder to have later calls fold only what was added since.
    """
    return LG.fold_ledger(spark, table_path(base, "segment_ledger"), output or new_output_dir(spark, "ledger"))


def segment_progress(spark: SparkSession, base: str) -> DataFrame:
    """How many manifest segments are done, failed or pending in each mode."""
    segments = S.resolve_segments(read_table(spark, base, "manifest_lines"))
    return LG.segment_progress(segments, read_table(spark, base, "segment_ledger"))


def _extraction(spark: SparkSession, base: str, mode: str, output: str | None = None) -> Extraction:
    return Extraction(
        spark=spark,
        base=base,
        records=wat_records(spark, base),
        output=output or new_output_dir(spark, f"incremental_{mode}"),
        mode=mode,
        history=read_table(spark, base, "segment_ledger"),
    )


def _manifest(spark: SparkSession, base: str) -> DataFrame:
    return S.resolve_segments(read_table(spark, base, "manifest_lines"))


def incremental_anchor_extraction(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Host-tracking anchor extraction of manifest segments not yet attempted; ledger rows appended.

    Name a lasting ``output`` folder to have later calls go on from this one.
    """
    return _extraction(spark, base, "anchor", output).run(_manifest(spark, base))


def incremental_link_extraction(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Resource-page extraction of segments not yet attempted in link mode; ledger rows appended.

    Name a lasting ``output`` folder, one for each mode, to have later calls go on from this one.
    """
    return _extraction(spark, base, "link", output).run(_manifest(spark, base))


def stop_and_resume_extraction(spark: SparkSession, base: str, stop_after: int = 1) -> DataFrame:
    """Anchor extraction stopped between segments after ``stop_after`` of them, then resumed.

    Returns the ledger rows appended by both runs together, which equal those
    of one uninterrupted run.
    """
    first = _extraction(spark, base, "anchor")
    first.batch_size = 1
    first.should_stop = lambda done: len(done) >= stop_after
    first.run(_manifest(spark, base))
    second = _extraction(spark, base, "anchor", output=first.output)
    second.batch_size = 1
    second.run(_manifest(spark, base))
    if not path_exists(spark, first.ledger_path):
        return spark.createDataFrame([], "segment_id string, mode string, status string")
    return (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(first.ledger_path)
        .select("segment_id", "mode", "status")
    )
