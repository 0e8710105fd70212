"""Written tables and files: shards, the page table, and how many files there are."""

import os

from pyspark.sql import functions as F

from linkscope.plans.context import Crawl
from linkscope.plans.extract import segment_anchor_counts
from linkscope.sinks.text import read_by_segment, sorted_shards, write_by_segment, write_counts


def _files(folder):
    """Data files; folders such as ``_log`` are hidden."""
    return [f for at, _, names in os.walk(folder) for f in names if f.startswith("part-") and not os.path.basename(at).startswith("_")]


def test_one_shard_is_in_byte_order(spark):
    # "Z" comes before "a", and the empty anchor first; "é" and "😀" have bytes above ASCII.
    counts = spark.createDataFrame([("b", 1), ("😀", 2), ("", 3), ("é", 4), ("a b", 5), ("Z", 6)], "anchor string, count long").repartition(3)
    got = [tuple(r) for r in sorted_shards(counts, ["anchor"], 1).collect()]
    assert got == [(0, 0, "", 3), (0, 1, "Z", 6), (0, 2, "a b", 5), (0, 3, "b", 1), (0, 4, "é", 4), (0, 5, "😀", 2)]


def test_each_anchor_is_in_one_sorted_shard(spark):
    counts = spark.range(500).select(F.concat(F.lit("k"), "id").alias("anchor"), F.col("id").alias("count"))
    shards = {}
    for r in sorted_shards(counts, ["anchor"], 10).collect():
        shards.setdefault(r["shard"], []).append((r["position"], r["anchor"]))
    assert set(shards) == set(range(10))
    for rows in shards.values():
        assert [p for p, _ in rows] == list(range(len(rows)))
        assert [a for _, a in rows] == sorted(a for _, a in rows)
    assert sorted(a for rows in shards.values() for _, a in rows) == sorted(f"k{i}" for i in range(500))


def test_small_segments_get_one_file_and_others_survive(spark, scratch):
    rows = spark.range(0, 6400, 1, 64).select(F.concat(F.lit("s"), F.col("id") % 2).alias("segment_id"), F.col("id").cast("string").alias("line"))
    write_by_segment(rows, scratch, F.col("line"))
    assert len(_files(scratch)) == 2
    write_by_segment(spark.createDataFrame([("s1", "new")], "segment_id string, line string"), scratch, F.col("line"))
    left = {r.segment_id: r.n for r in read_by_segment(spark, scratch).groupBy("segment_id").agg(F.count("*").alias("n")).collect()}
    assert left == {"s0": 3200, "s1": 1}


def test_count_files_follow_data_size(spark, scratch):
    counts = spark.range(20000).select(F.concat(F.lit("anchor "), "id").alias("anchor"), F.col("id").alias("count"))
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "16k")
    try:
        write_counts(counts, f"{scratch}/large")
        write_counts(counts.limit(10), f"{scratch}/small")
    finally:
        spark.conf.unset(smallest)
    assert len(_files(f"{scratch}/large")) > 1 == len(_files(f"{scratch}/small"))


def test_page_table_gives_the_same_counts_and_can_be_rewritten(spark, sf0001, scratch):
    plain, kept = Crawl(spark, sf0001), Crawl(spark, sf0001)
    Crawl(spark, sf0001).keep_pages(scratch)
    kept.keep_pages(scratch)
    want = sorted(map(tuple, segment_anchor_counts(plain, track_hosts=True).collect()))
    assert sorted(map(tuple, segment_anchor_counts(kept, track_hosts=True).collect())) == want
    assert (kept.classified.count(), kept.rejects.count()) == tuple(plain.classified.filter(c).count() for c in ("reason is null", "reason is not null"))
    assert sorted(map(tuple, kept.link_rich.collect())) == sorted(map(tuple, plain.link_rich.collect()))
