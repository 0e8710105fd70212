"""Release totals kept current as segments are delivered, without merging all of them again."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.sinks.deliveries import deliver, delivery_log, read_delivered

COUNTS_SCHEMA = "segment_id string, anchor string, count long"
TOTALS_SCHEMA = "anchor string, count long, segments long"


def release_totals(spark: SparkSession, path: str) -> DataFrame:
    """The current totals: anchor, count over all segments, and segments that have it."""
    last = delivery_log(spark, f"{path}/counts").agg(F.max("delivery")).first()[0]
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals/version={last}") if last else spark.createDataFrame([], TOTALS_SCHEMA)


def deliver_counts(counts: DataFrame, path: str, segments: Iterable[str] = ()) -> None:
    """Bring anchor counts of some segments into the totals stored at ``path``.

    ``counts`` has segment_id, anchor and count; rows that repeat a key add up. A
    segment that was delivered before is replaced whole: its earlier counts, kept
    by segment, are taken out of the totals and the new ones added. Name in
    ``segments`` those that may have no counts any more. No other segment is read.
    The new totals and the segments' counts become valid together, by one log
    entry, so a delivery cut short changes nothing and may be brought again.
    """
    spark = counts.sparkSession
    folder = f"{path}/counts"

    def update_totals(delivery: str, brought: list[str]) -> None:
        mine = F.col("segment_id").isin(brought)
        old = read_delivered(spark, folder, COUNTS_SCHEMA).where(mine)
        new = spark.read.schema(f"{COUNTS_SCHEMA}, delivery string").parquet(folder).where(mine & (F.col("delivery") == delivery))
        parts = [
            release_totals(spark, path),
            old.select("anchor", (-F.col("count")).alias("count"), F.lit(-1).cast("long").alias("segments")),
            new.select("anchor", "count", F.lit(1).cast("long").alias("segments")),
        ]
        merged = parts[0].union(parts[1]).union(parts[2]).groupBy("anchor").agg(F.sum("count").alias("count"), F.sum("segments").alias("segments"))
        merged.where("segments > 0").write.parquet(f"{path}/totals/version={delivery}")

    per_segment = counts.groupBy("segment_id", "anchor").agg(F.sum("count").alias("count"))
    deliver(per_segment, folder, segments, before_entry=update_totals)
