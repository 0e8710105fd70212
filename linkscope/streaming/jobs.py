"""Structured Streaming jobs: running anchor totals, resource pages and URL dedup.

Sources are file streams (new Parquet files of WAT records or URL lines
arriving in a folder). Progress lives in a checkpoint folder, so a restart
neither loses nor repeats an arrival. No watermark is set: late captures
count fully, as the totals are over all time, not event-time windows.

Running totals use Spark's streaming aggregation (state store) in update
mode. Each micro-batch's updated totals are written to ``<sink>/batch_id=N``
with overwrite, so a replayed batch rewrites the same folder (exactly once);
the current totals are the latest value per key across batch folders. Keys are
kept in RocksDB, on disk, since all ever seen stay in the state. Records that
cannot be read go to a quarantine table by a stream of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkscope.operators import anchors as A
from linkscope.operators import bursts
from linkscope.operators import records as R
from linkscope.plans.context import Crawl
from linkscope.session import new_output_dir, path_exists
from linkscope.sources.tables import read_table, stream_source


def file_stream(
    spark: SparkSession, source: str, schema, max_files: int | None = None, glob: str | None = None
) -> DataFrame:
    """Stream Parquet files arriving in folder ``source`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _upsert_batches(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def _keep_state_on_disk(spark: SparkSession) -> None:
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def start_running_counts(
    counts: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a streaming aggregation whose updated totals land in ``sink`` per batch."""
    _keep_state_on_disk(counts.sparkSession)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batches(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Latest total per key across the batch folders of ``sink``."""
    schema_cols = ", ".join(f"{k} string" for k in keys)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], f"{schema_cols}, count bigint")
    log = spark.read.option("basePath", sink).parquet(sink)
    return log.groupBy(*keys).agg(F.max_by("count", "batch_id").alias("count"))


def running_anchor_counts(
    spark: SparkSession,
    base: str,
    source: str,
    output: str,
    track_hosts: bool = False,
    max_files: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Start the running external-anchor (or host-anchor) totals over a WAT record stream."""
    schema = read_table(spark, base, "wat_records").schema
    stream = file_stream(spark, source, schema, max_files, glob)
    anchors = Crawl(spark, base, stream).anchors
    counts = A.host_anchor_counts(anchors) if track_hosts else A.anchor_counts(anchors)
    return start_running_counts(counts, f"{output}/totals", f"{output}/checkpoint")


def quarantine_rejects(
    spark: SparkSession,
    base: str,
    source: str,
    output: str,
    max_files: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Append the unreadable records of a WAT record stream to ``<output>/rejects``,
    each once, with the reason. Its progress is its own, apart from the totals'."""
    schema = read_table(spark, base, "wat_records").schema
    rejects = R.wat_rejects(file_stream(spark, source, schema, max_files, glob))
    return (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{output}/rejects-checkpoint")
        .option("path", f"{output}/rejects")
        .trigger(availableNow=True)
        .start()
    )


def _run_anchor_totals(spark: SparkSession, base: str, track_hosts: bool) -> DataFrame:
    out = new_output_dir(spark, "streaming_host_anchor_counts" if track_hosts else "streaming_anchor_counts")
    source, glob = stream_source(spark, base, "wat_records")
    rejects = quarantine_rejects(spark, base, source, out, glob=glob)
    running_anchor_counts(spark, base, source, out, track_hosts, glob=glob).awaitTermination()
    rejects.awaitTermination()
    keys = ["host", "anchor"] if track_hosts else ["anchor"]
    return current_totals(spark, f"{out}/totals", keys)


def streaming_anchor_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running external-anchor totals over WAT records read as a stream."""
    return _run_anchor_totals(spark, base, track_hosts=False)


def streaming_host_anchor_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running per-host external-anchor counts over WAT records read as a stream."""
    return _run_anchor_totals(spark, base, track_hosts=True)


def running_daily_counts(
    spark: SparkSession, base: str, source: str, output: str, max_files: int | None = None, glob: str | None = None
) -> StreamingQuery:
    """Start the running counts of external anchors for each day of capture."""
    schema = read_table(spark, base, "wat_records").schema
    annotated = Crawl(spark, base, file_stream(spark, source, schema, max_files, glob)).annotated
    return start_running_counts(bursts.daily_anchor_counts(annotated), f"{output}/totals", f"{output}/checkpoint")


def streaming_anchor_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Anchors whose share of a day's external links jumps, over WAT records read as a stream.

    Daily counts are kept for good, so a late record counts on its own day and can
    add, change or withdraw a burst.
    """
    out = new_output_dir(spark, "anchor_bursts")
    source, glob = stream_source(spark, base, "wat_records")
    rejects = quarantine_rejects(spark, base, source, out, glob=glob)
    running_daily_counts(spark, base, source, out, glob=glob).awaitTermination()
    rejects.awaitTermination()
    return bursts.anchor_bursts(current_totals(spark, f"{out}/totals", ["day", "anchor"]))


def append_resource_pages(
    spark: SparkSession,
    base: str,
    source: str,
    output: str,
    max_files: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Append link-rich resource page captures to a Parquet table as records arrive.

    Stateless: each record is judged from its own payload, so rows are final
    once written; the file sink's commit log keeps restarts from adding a row
    twice.
    """
    schema = read_table(spark, base, "wat_records").schema
    stream = file_stream(spark, source, schema, max_files, glob)
    pages = Crawl(spark, base, stream).link_rich.select("segment_id", "source_url")
    return (
        pages.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{output}/checkpoint")
        .option("path", f"{output}/pages")
        .trigger(availableNow=True)
        .start()
    )


def streaming_resource_pages(spark: SparkSession, base: str) -> DataFrame:
    """Link-rich resource page captures appended from a WAT record stream."""
    out = new_output_dir(spark, "streaming_resource_pages")
    source, glob = stream_source(spark, base, "wat_records")
    append_resource_pages(spark, base, source, out, glob=glob).awaitTermination()
    return spark.read.parquet(f"{out}/pages")


def dedup_urls(
    spark: SparkSession,
    base: str,
    source: str,
    output: str,
    max_files: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Keep a distinct list of URL lines current as stored URL-list lines arrive.

    ``dropDuplicates`` keeps every URL seen in the state store, so a URL that
    arrives again in any later batch adds no row; the file sink appends each
    new URL once.
    """
    schema = read_table(spark, base, "url_lines").schema
    _keep_state_on_disk(spark)
    urls = file_stream(spark, source, schema, max_files, glob).select(F.col("line").alias("source_url")).dropDuplicates(["source_url"])
    return (
        urls.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{output}/checkpoint")
        .option("path", f"{output}/urls")
        .trigger(availableNow=True)
        .start()
    )


def streaming_url_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct URLs kept current over URL-list lines read as a stream."""
    out = new_output_dir(spark, "streaming_url_dedup")
    source, glob = stream_source(spark, base, "url_lines")
    dedup_urls(spark, base, source, out, glob=glob).awaitTermination()
    return spark.read.parquet(f"{out}/urls")
