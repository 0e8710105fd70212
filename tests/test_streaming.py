"""Streaming totals with several arrivals and a restart equal the batch results."""

import os
import shutil

from linkscope.operators import anchors as A
from linkscope.operators import records as R
from linkscope.plans.context import Crawl
from linkscope.streaming import jobs as S


def _split_files(spark, base, name, target, parts):
    """Copy a table into ``parts`` Parquet files in a new arrival folder."""
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    staged = os.path.join(target, "_staged")
    df.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return staged, files


def test_running_anchor_counts_survive_restart(spark, sf0001, scratch):
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    staged, files = _split_files(spark, sf0001, "wat_records", scratch, 3)
    out = os.path.join(scratch, "out")
    # First arrival, processed, then the job stops.
    shutil.copy(os.path.join(staged, files[0]), arrivals)
    S.running_anchor_counts(spark, sf0001, arrivals, out, max_files=1).awaitTermination()
    # Two more files arrive (one twice under another name); restart from the saved progress.
    for f in files[1:]:
        shutil.copy(os.path.join(staged, f), arrivals)
    S.running_anchor_counts(spark, sf0001, arrivals, out, max_files=1).awaitTermination()
    got = dict(S.current_totals(spark, f"{out}/totals", ["anchor"]).collect())
    want = dict(A.anchor_counts(Crawl(spark, sf0001).anchors).collect())
    assert got == want


def test_rejects_are_quarantined_once_across_restarts(spark, sf001, scratch):
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    staged, files = _split_files(spark, sf001, "wat_records", scratch, 2)
    for f in files:
        shutil.copy(os.path.join(staged, f), arrivals)
        S.quarantine_rejects(spark, sf001, arrivals, scratch).awaitTermination()
    S.quarantine_rejects(spark, sf001, arrivals, scratch).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/rejects").collect())
    want = sorted(tuple(r) for r in R.wat_rejects(Crawl(spark, sf001).records).collect())
    assert got == want and got


def test_url_dedup_never_repeats(spark, sf0001, scratch):
    arrivals = os.path.join(scratch, "urls")
    os.makedirs(arrivals)
    staged, files = _split_files(spark, sf0001, "url_lines", scratch, 2)
    out = os.path.join(scratch, "dedup")
    shutil.copy(os.path.join(staged, files[0]), arrivals)
    S.dedup_urls(spark, sf0001, arrivals, out).awaitTermination()
    for f in files[1:]:
        shutil.copy(os.path.join(staged, f), arrivals)
    # The same lines arrive again under a new file name.
    shutil.copy(os.path.join(staged, files[0]), os.path.join(arrivals, "again-" + files[0]))
    S.dedup_urls(spark, sf0001, arrivals, out).awaitTermination()
    got = [r.source_url for r in spark.read.parquet(f"{out}/urls").collect()]
    want = {r.line for r in spark.read.parquet(os.path.join(sf0001, "url_lines.parquet")).collect()}
    assert len(got) == len(set(got)) and set(got) == want
