"""Text sinks: count lines, URL lists and per-segment folders.

Outputs are plain UTF-8 lines ended by LF, with no header, quoting or
escaping, so an empty anchor is written as nothing before its tab and quotes
or backslashes are written raw (the CSV writer would escape both).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.sinks.deliveries import deliver, read_delivered
from linkscope.sources.counts import read_counts


def count_line(counts: DataFrame) -> Column:
    """``[host TAB] anchor TAB count`` for a counts DataFrame (host when it has one)."""
    parts = [F.col("anchor"), F.lit("\t"), F.col("count").cast("string")]
    if "host" in counts.columns:
        parts = [F.col("host"), F.lit("\t"), *parts]
    return F.concat(*parts)


def sorted_shards(df: DataFrame, keys: list[str], num_files: int = 1) -> DataFrame:
    """Hash-split rows into ``num_files`` partitions, each sorted by ``keys``.

    Adds ``shard`` (the partition, 0 to num_files-1) and ``position`` (0, 1, 2…
    within the shard in key order; strings compare by unsigned UTF-8 bytes).
    The order is global only when ``num_files`` is 1. An explicit partition
    count is kept as is by adaptive execution, so shard numbers are stable.
    """
    split = df.repartition(num_files, *keys).sortWithinPartitions(*keys)
    shard = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(shard.cast("bigint"), 33)
    return split.select(shard.alias("shard"), position.alias("position"), *df.columns)


def write_lines(
    df: DataFrame,
    path: str,
    line: Column,
    sort_keys: list[str],
    num_files: int | None = None,
    compression: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write one text line per row into key-sorted files.

    With ``num_files``, rows are split among so many files by a hash of the
    keys; without it, by key ranges into as many files as the data needs.
    An existing folder is an error unless another ``mode`` is given.
    """
    out = df.repartition(num_files, *sort_keys) if num_files else df.repartitionByRange(*sort_keys)
    writer = out.sortWithinPartitions(*sort_keys).select(line.alias("value")).write.mode(mode).option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_counts(counts: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write counts as ``[host TAB] anchor TAB count`` lines, sorted by key."""
    keys = ["host", "anchor"] if "host" in counts.columns else ["anchor"]
    write_lines(counts, path, count_line(counts), keys, num_files)


def read_count_files(spark: SparkSession, path: str, host_file: bool) -> DataFrame:
    """Read count files written by :func:`write_counts` back into rows."""
    lines = spark.read.option("lineSep", "\n").text(path)
    folder = "anchors-hosts/x/" if host_file else "anchors/x/"
    framed = lines.select(F.lit(folder + "part").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    cols = ["host", "anchor", "count"] if host_file else ["anchor", "count"]
    return read_counts(framed, strict=True).select(*cols)


#: Characters that would end a value's place in a line of text, which has no escape for them.
LINE_BREAKERS = {"host": "[\t\n]", "source_url": "\n"}


def breaks_line(column: str) -> Column:
    """Whether a ``host`` or ``source_url`` cannot be read back from a line of text."""
    return F.coalesce(F.col(column).rlike(LINE_BREAKERS[column]), F.lit(False))


def write_by_segment(
    df: DataFrame,
    path: str,
    line: Column,
    compression: str | None = None,
    segments: Iterable[str] = (),
) -> None:
    """Write text lines with a folder for each segment (see :mod:`linkscope.sinks.deliveries`).

    The segments of ``df``, and those named in ``segments``, lose what an earlier
    call wrote for them; others keep it. Rows are first rebalanced by
    segment: small segments get one file, large ones several of a good size.
    """
    lines = df.select(line.alias("value"), "segment_id").hint("rebalance", "segment_id")
    deliver(lines, path, segments, "text", lineSep="\n", **({"compression": compression} if compression else {}))


def read_by_segment(spark: SparkSession, path: str) -> DataFrame:
    """Read such lines back as ``(value, segment_id)``; ids keep their trailing zeros."""
    return read_delivered(spark, path, "value string, segment_id string", "text", lineSep="\n")
