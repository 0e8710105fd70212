"""The append-only extraction ledger: what has been attempted, per segment and mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.session import path_exists
from linkscope.sinks.deliveries import next_id

MODES = ("anchor", "link")


def pending_segments(
    segments: DataFrame, ledger: DataFrame, mode: str = "anchor", retry_failed: bool = False
) -> DataFrame:
    """Manifest segments not yet attempted in ``mode``.

    ``segments`` has ``segment_id`` (and usually ``segment_uri``); ids match the
    ledger as exact text. Without ``retry_failed`` any ledger row of the mode
    covers a segment, so failed ones stay set aside; with it only a ``done``
    row does.
    """
    attempts = ledger.filter(F.col("mode") == F.lit(mode))
    if retry_failed:
        attempts = attempts.filter(F.col("status") == F.lit("done"))
    covered = attempts.select("segment_id").distinct()
    return segments.join(covered, "segment_id", "left_anti")


def ledger_status(ledger: DataFrame) -> DataFrame:
    """Current state per (segment_id, mode): done if any attempt succeeded, else failed."""
    return ledger.groupBy("segment_id", "mode").agg(
        F.when(F.max((F.col("status") == F.lit("done")).cast("int")) == 1, F.lit("done"))
        .otherwise(F.lit("failed"))
        .alias("status"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def segment_progress(segment_ids: DataFrame, ledger: DataFrame, modes=MODES) -> DataFrame:
    """Segments done, failed or pending per mode, over the manifest's distinct segments."""
    per_mode = segment_ids.select("segment_id").distinct().select(
        "segment_id", F.explode(F.array(*[F.lit(m) for m in modes])).alias("mode")
    )
    status = ledger.groupBy("segment_id", "mode").agg(
        F.max((F.col("status") == F.lit("done")).cast("int")).alias("any_done"),
        F.max((F.col("status") == F.lit("failed")).cast("int")).alias("any_failed"),
    )
    state = (
        F.when(F.col("any_done") == 1, F.lit("done"))
        .when(F.col("any_failed") == 1, F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    return (
        per_mode.join(status, ["segment_id", "mode"], "left")
        .select("mode", state.alias("state"))
        .groupBy("mode", "state")
        .agg(F.count(F.lit(1)).alias("segments"))
    )


COMPACT_SCHEMA = "segment_id string, mode string, status string, recorded_at timestamp, host_name string, attempts long"


def compact(attempts: DataFrame) -> DataFrame:
    """One row per segment and mode, from ledger rows or from rows already compacted.

    ``status`` is ``done`` if any attempt succeeded. The time and host are those of
    the latest attempt with that status, of several the first host in byte order.
    """
    best = F.min(F.struct((F.col("status") != "done").alias("failed"), -F.unix_micros("recorded_at"), "host_name", "recorded_at")).alias("best")
    rows = attempts.groupBy("segment_id", "mode").agg(best, F.sum("attempts").alias("attempts"))
    status = F.when(F.col("best.failed"), "failed").otherwise("done")
    return rows.select("segment_id", "mode", status.alias("status"), "best.recorded_at", "best.host_name", "attempts")


def compacted_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`fold_ledger` keeps at ``path``."""
    last = _folded(spark, path).agg(F.max("version")).first()[0]
    return spark.read.schema(COMPACT_SCHEMA).parquet(f"{path}/version={last}") if last else spark.createDataFrame([], COMPACT_SCHEMA)


def _folded(spark: SparkSession, path: str) -> DataFrame:
    """The ledger files that each version of the table took in."""
    log, schema = f"{path}/_log", "file string, version string"
    return spark.read.schema(schema).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], schema)


def fold_ledger(spark: SparkSession, ledger: str, path: str) -> DataFrame:
    """Fold the ledger files not yet taken in into the compacted table at ``path``.

    The ledger at ``ledger`` is Parquet to which only files are added. A run reads
    the new ones and the table, writes the table anew, and then enters the files
    in a log; readers see the new table from that entry on. So no file counts
    twice, also after a crash, and a run without new files writes nothing.
    """
    folded = _folded(spark, path).collect()
    new = sorted(set(spark.read.parquet(ledger).inputFiles()) - {r.file for r in folded})
    if new:
        version = next_id(max((r.version for r in folded), default=None))
        rows = spark.read.parquet(*new).withColumn("attempts", F.lit(1).cast("long"))
        columns = compacted_ledger(spark, path).columns
        compact(compacted_ledger(spark, path).union(rows.select(columns))).write.parquet(f"{path}/version={version}")
        spark.createDataFrame([(f, version) for f in new], "file string, version string").coalesce(1).write.mode("append").parquet(f"{path}/_log")
    return compacted_ledger(spark, path)
