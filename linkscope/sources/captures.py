"""An index of archived records, and single records fetched through it.

An archive is a row of gzip members, one for each record, so a record can be
unzipped alone once its place in the file is known. One task reads an archive
from start to end, a member at a time, whatever the archive's size. Workers open
archives with Arrow's file systems, which know local and mounted folders, HDFS, S3
and Google Cloud Storage by their paths; pass ``filesystem`` for any other store.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators.records import check_records
from linkscope.sources.wat import parse_frames, path_below

#: Bytes of an archive read, and unzipped, at once.
READ_BYTES = 1 << 20
UNZIP_BYTES = 1 << 14
#: Records are handed on as soon as they have so many bytes together.
BATCH_BYTES = 8 << 20

_INDEX_SCHEMA = "file_name string, record_offset long, record_length long, record_id string, target_uri string, warc_date timestamp, reason string, buckets int, bucket int"
INDEX_COLUMNS = ["file_name", "record_offset", "record_length", "record_id", "target_uri", "warc_date", "reason"]


def open_archive(path: str, filesystem: FileSystem | None = None) -> pa.NativeFile:
    """``path`` opened for reading at any place."""
    if filesystem is None:
        scheme, rest = re.fullmatch(r"(?:([\w+.-]+):)?(/.*)", path, re.S).groups()
        if scheme in (None, "file"):
            filesystem, path = LocalFileSystem(), "/" + rest.lstrip("/")
        else:
            filesystem, path = FileSystem.from_uri(f"{re.sub('^s3[an]$', 's3', scheme)}:{quote(rest, safe='/:@')}")
    return filesystem.open_input_file(path)


def gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes | None]]:
    """Offset, length and content of each gzip member. From where an archive is
    damaged or cut short, its rest is one range without content."""
    start = at = 0
    member, content = zlib.decompressobj(31), []
    while data := archive.read(READ_BYTES):
        for piece in (data[i:i + UNZIP_BYTES] for i in range(0, len(data), UNZIP_BYTES)):
            while piece:
                try:
                    content.append(member.decompress(piece))
                except zlib.error:
                    yield start, archive.size() - start, None
                    return
                at += len(piece) - len(member.unused_data)
                piece = member.unused_data
                if member.eof:
                    yield start, at - start, b"".join(content)
                    start, member, content = at, zlib.decompressobj(31), []
    if at > start:
        yield start, at - start, None


def scan_captures(spark: SparkSession, paths: str | list[str], root: str | None = None, filesystem: FileSystem | None = None) -> DataFrame:
    """One row for each record of the archives that ``paths`` names: where its bytes
    are, its headers, and why it can't be read, if so.

    Columns: ``file_name`` (below ``root``, else the full path), ``record_offset``,
    ``record_length``, ``record_id``, ``target_uri``, ``warc_date``, ``reason``. The reasons
    are those of :func:`linkscope.operators.records.wat_rejects`, and ``gzip`` for the
    part of an archive that can't be unzipped, which is a row without headers.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(path: str, rows: list[tuple[int, int, bytes | None]]) -> pa.RecordBatch:
            offsets, lengths, frames = zip(*rows)
            return pa.record_batch(
                [pa.array([path] * len(rows)), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()), pa.array(frames, pa.binary())],
                ["_path", "record_offset", "record_length", "_frame"])

        for path in (path for b in batches for path in b.column(0).to_pylist()):
            rows, size = [], 0
            with open_archive(path, filesystem) as archive:
                for row in gzip_members(archive):
                    rows.append(row)
                    size += len(row[2] or b"")
                    if size >= BATCH_BYTES:
                        yield batch(path, rows)
                        rows, size = [], 0
            if rows:
                yield batch(path, rows)

    # Only the files' paths are read here; Spark deals them out by their sizes.
    files = spark.read.format("binaryFile").load(paths).select("path")
    members = files.mapInArrow(scan, "_path string, record_offset long, record_length long, _frame binary")
    # What can't be unzipped has a frame with an empty header.
    frame = F.coalesce(F.col("_frame").cast("string"), F.lit("\r\n\r\n"))
    frames = members.select(
        path_below(F.col("_path"), root).alias("file_name"), "record_offset", "record_length", F.col("_frame").isNull().alias("_damaged"), "_path", frame.alias("_frame"))
    records = parse_frames(frames).withColumn("warc_date", F.col("warc_date").try_cast("timestamp"))
    checked = check_records(records, [*INDEX_COLUMNS[:-1], "record_type", "_damaged"])
    reason = F.when(F.col("_damaged"), "gzip").when(F.col("record_type") == "metadata", F.col("reason"))
    return checked.select(*INDEX_COLUMNS[:3], F.nullif("record_id", F.lit("")).alias("record_id"), "target_uri", "warc_date", reason.alias("reason"))


def _bucket(url: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(url), F.lit(buckets)).cast("int")


def write_capture_index(captures: DataFrame, path: str, buckets: int = 256) -> None:
    """Write the rows of :func:`scan_captures` as a table in ``buckets`` folders by URL,
    so that a look-up opens one of them. Records without a URL are spread by their places."""
    key = F.coalesce("target_uri", F.concat_ws(" ", "file_name", "record_offset"))
    placed = captures.withColumns({"buckets": F.lit(buckets), "bucket": _bucket(key, buckets)})
    placed.repartition("bucket").sortWithinPartitions("bucket", "target_uri", "warc_date").write.partitionBy("buckets", "bucket").parquet(path)


def read_capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path).select(*INDEX_COLUMNS)


def captures_of(spark: SparkSession, path: str, url: str) -> DataFrame:
    """The index rows of all captures of ``url``."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(path)
    buckets = index.select("buckets").first()
    here = _bucket(F.lit(url), buckets[0]) if buckets else F.lit(None)
    return index.where((F.col("bucket") == here) & (F.col("target_uri") == url)).select(*INDEX_COLUMNS)


def fetch_records(captures: DataFrame, root: str | None = None, filesystem: FileSystem | None = None) -> DataFrame:
    """The records that index rows name, as ``file_name, record_offset, record`` (the
    unzipped bytes, headers included; null where they can't be unzipped).

    Only the records' own bytes are read. ``root`` is the folder that file names are below.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records(rows: list[dict]) -> Iterator[bytes | None]:
            name, archive = None, None
            for row in rows:
                if row["file_name"] != name:
                    if archive:
                        archive.close()
                    name = row["file_name"]
                    archive = open_archive(f"{root.rstrip('/')}/{name}" if root else name, filesystem)
                try:
                    yield zlib.decompress(archive.read_at(row["record_length"], row["record_offset"]), 31)
                except zlib.error:
                    yield None
            if archive:
                archive.close()

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.record_batch([part.column(0), part.column(1), pa.array(records(part.to_pylist()), pa.binary())], ["file_name", "record_offset", "record"])

    wanted = captures.select("file_name", "record_offset", "record_length").sortWithinPartitions("file_name", "record_offset")
    return wanted.mapInArrow(fetch, "file_name string, record_offset long, record binary")
