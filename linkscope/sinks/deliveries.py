"""Outputs with a folder for each crawl segment, replaced whole when a segment comes again.

Each write is a delivery, with files of its own under
``<path>/delivery=<id>/segment_id=<id>``. When these are complete, one row for each
segment that it brought is added to the log ``<path>/_log``, all in a single file;
only then do readers see the delivery, and no longer the segment's earlier one.
So a delivery cut short leaves nothing behind that counts, a segment that now has no
rows has none, and no file is ever changed or removed. One delivery at a time may be
written to a path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkscope.session import path_exists

LOG_SCHEMA = "segment_id string, delivery string"


def next_id(last: str | None) -> str:
    """An id that sorts after ``last`` and that no interrupted write has used."""
    return f"{int(last.split('-')[0]) + 1 if last else 1:09d}-{uuid.uuid4().hex[:8]}"


def delivery_log(spark: SparkSession, path: str) -> DataFrame:
    """Every delivery written to ``path``, with the segments that it brought."""
    log = f"{path}/_log"
    return spark.read.schema(LOG_SCHEMA).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], LOG_SCHEMA)


def current_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The latest delivery of each segment."""
    return delivery_log(spark, path).groupBy("segment_id").agg(F.max("delivery").alias("delivery"))


def deliver(
    df: DataFrame,
    path: str,
    segments: Iterable[str] = (),
    format: str = "parquet",
    tables: str | None = None,
    before_entry: Callable[[str, list[str]], None] | None = None,
    **options: str,
) -> None:
    """Write ``df`` as the new content of its own segments and of ``segments``.

    Name in ``segments`` all that were delivered, so that those without rows in
    this output lose their earlier ones. With ``tables``, a column of ``df``, rows
    go to one table for each of its values, ``<path>/<tables>=<value>``, and all of
    them change at once. ``before_entry`` is called with the delivery's id and its
    segments when the files are complete but the log does not name them yet; what it
    writes under that id counts from the same moment.
    """
    spark = df.sparkSession
    last = delivery_log(spark, path).agg(F.max("delivery")).first()[0]
    delivery = next_id(last)
    folders = [*filter(None, [tables]), "delivery", "segment_id"]
    df.withColumn("delivery", F.lit(delivery)).write.mode("append").options(**options).partitionBy(*folders).format(format).save(path)
    written = spark.read.schema(f"{', '.join(f'{f} string' for f in folders)}").format("parquet" if format == "parquet" else "text").load(path)
    with_rows = {r[0] for r in written.where(F.col("delivery") == delivery).select("segment_id").distinct().collect()}
    brought = sorted(with_rows | set(segments))
    if before_entry and brought:
        before_entry(delivery, brought)
    if brought:
        spark.createDataFrame([(s, delivery) for s in brought], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_log")


def read_delivered(spark: SparkSession, path: str, schema: StructType | str, format: str = "parquet", table: str | None = None, **options: str) -> DataFrame:
    """The current rows of every segment, with the columns of ``schema``; segment ids are text.

    ``table`` (``<column>=<value>``) picks one of several tables written together.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    root = f"{path}/{table}" if table else path
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    stored = StructType([f for f in schema if f.name != "segment_id"]).add("delivery", "string").add("segment_id", "string")
    rows = spark.read.schema(stored).options(basePath=root, **options).format(format).load(root)
    return rows.join(current_deliveries(spark, path), ["segment_id", "delivery"], "left_semi").select(schema.names)
