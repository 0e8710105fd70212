"""Stored per-segment outputs: anchor-count lines and URL lists.

Count lines are ``anchor TAB count`` (files under ``anchors/``) or
``host TAB anchor TAB count`` (files under ``anchors-hosts/``). The count
follows the last tab; a host ends at the first tab; the anchor is whatever lies
between and may be empty or hold tabs. Files with a path component starting
with ``_`` or ``.`` are partial output of killed task attempts and are skipped
by readers.

Functions here take a *lines* DataFrame ``(file_name, line)`` — what
:func:`read_lines` returns for real files — so the same parsing serves files
and tables of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A path component that starts with '_' or '.'.
HIDDEN_COMPONENT = r"(\A|/)[_.]"
# Optional minus sign followed by decimal digits.
COUNT_TEXT = r"\A-?[0-9]+\z"
# Folder that holds host-anchor files, and the segment folder below it.
HOST_DIR = r"(\A|/)anchors-hosts/"
SEGMENT_OF_COUNTS = r"(?:\A|/)anchors(?:-hosts)?/([^/]+)"
SEGMENT_OF_URLS = r"(?:\A|/)links/([^/]+)"


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files (plain or compressed) into ``(file_name, line_no, line)``.

    Lines are split at LF only, so U+2028 or a lone CR inside an anchor stays
    text. ``line_no`` is not computed for files (null): positions are only
    meaningful in stored line tables.
    """
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def is_hidden(path: Column) -> Column:
    return path.rlike(HIDDEN_COMPONENT)


def is_host_file(path: Column) -> Column:
    return path.rlike(HOST_DIR)


def _count_parts(lines: DataFrame, host_file: Column) -> DataFrame:
    line = F.col("line")
    tabs = F.length(line) - F.length(F.replace(line, F.lit("\t"), F.lit("")))
    count_text = F.substring_index(line, "\t", -1)
    before_last = F.regexp_extract(line, r"(?s)\A(.*)\t", 1)
    count = F.when(count_text.rlike(COUNT_TEXT), count_text.try_cast("bigint"))
    reason = (
        F.when(tabs == 0, F.lit("no_tab"))
        .when(host_file & (tabs == 1), F.lit("no_host"))
        .when(count.isNull(), F.lit("bad_count"))
    )
    host = F.when(host_file, F.substring_index(line, "\t", 1))
    # Host files: the anchor lies between the first and the last tab.
    anchor = F.when(
        host_file, F.regexp_extract(line, r"(?s)\A[^\t]*\t(.*)\t", 1)
    ).otherwise(before_last)
    return lines.select(
        "*",
        F.regexp_extract(F.col("file_name"), SEGMENT_OF_COUNTS, 1).alias("segment_id"),
        host.alias("host"),
        anchor.alias("anchor"),
        count.alias("count"),
        reason.alias("reason"),
        is_hidden(F.col("file_name")).alias("hidden"),
    )


def count_line_rejects(lines: DataFrame) -> DataFrame:
    """Every malformed count line, hidden files included, with its reason.

    Reasons: ``no_tab``; ``no_host`` (a host-file line with exactly one tab);
    ``bad_count`` (the text after the last tab is not an optional ``-`` and
    decimal digits within 64-bit range).
    """
    return (
        _count_parts(lines, is_host_file(F.col("file_name")))
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason", "hidden")
    )


def read_counts(
    lines: DataFrame, kind: str | None = None, strict: bool = False, one_kind: bool = False
) -> DataFrame:
    """Parse visible count lines into ``file_name, line_no, segment_id, host, anchor, count``.

    ``kind`` selects ``"plain"`` (anchors/) or ``"host"`` (anchors-hosts/) files,
    or both when None. Malformed lines are dropped (see
    :func:`count_line_rejects`) unless ``strict``, in which case the first one
    met fails the job with an error naming its file, so totals are never
    silently short. With ``one_kind`` every line is of ``kind``, wherever its
    file lies, and no file is hidden: Spark has left out hidden ones already.
    """
    host_file = F.lit(kind == "host") if one_kind else is_host_file(F.col("file_name"))
    parts = _count_parts(lines, host_file)
    if not one_kind:
        parts = parts.filter(~F.col("hidden"))
        if kind:
            parts = parts.filter(host_file if kind == "host" else ~host_file)
    if strict:
        # In a filter, since Spark would leave out a failing column nobody reads.
        message = F.concat(F.lit("malformed count line ("), F.col("reason"), F.lit(") in "), F.col("file_name"))
        parts = parts.filter(F.when(F.col("reason").isNull(), True).otherwise(F.raise_error(message).cast("boolean")))
    else:
        parts = parts.filter(F.col("reason").isNull())
    return parts.select(
        "file_name", "line_no", "segment_id", "host", "anchor", "count"
    )


def read_urls(lines: DataFrame) -> DataFrame:
    """Stored URL lists: the whole line is the URL, unchanged; repeats kept."""
    return lines.select(
        F.regexp_extract(F.col("file_name"), SEGMENT_OF_URLS, 1).alias("segment_id"),
        F.col("line").alias("source_url"),
    )
