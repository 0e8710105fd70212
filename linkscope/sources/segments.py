"""Segment manifests: from archive path listings to the segments to scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Greedy: the text after the first 'segments/' up to the last '/'.
SEGMENT_ID = r"segments/(.+)/"


def segment_manifest(listings: DataFrame, prefix: str, col: str = "value") -> DataFrame:
    """De-duplicated segment URIs from archive path listings of any number of releases.

    Each listed path is cut before its first ``warc`` (case-sensitive; a path
    without it stays whole) and prefixed with the bucket URI. Sorting for
    output is left to the writer (:func:`linkscope.sinks.text.write_lines`).
    """
    cut = F.substring_index(F.col(col), "warc", 1)
    return listings.select(F.concat(F.lit(prefix), cut).alias("segment_uri")).distinct()


def resolve_segments(manifest: DataFrame, col: str = "segment_uri") -> DataFrame:
    """Segment id and WAT file pattern for each distinct manifest URI.

    A missing trailing ``/`` is added; ids stay text, trailing zeros intact.
    """
    uri = F.col(col)
    with_slash = F.when(uri.endswith("/"), uri).otherwise(F.concat(uri, F.lit("/")))
    uris = manifest.select(with_slash.alias("segment_uri")).distinct()
    return uris.select(
        "segment_uri",
        F.regexp_extract(F.col("segment_uri"), SEGMENT_ID, 1).alias("segment_id"),
        F.concat(F.col("segment_uri"), F.lit("wat/*.wat.gz")).alias("wat_glob"),
    )
