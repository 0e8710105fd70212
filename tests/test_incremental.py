"""Resumable extraction: rerun is a no-op, a stop resumes, failures are recorded."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linkscope.operators import ledger as LG
from linkscope.plans.extract import read_quarantine
from linkscope.plans.incremental import Extraction
from linkscope.sinks.text import read_by_segment
from linkscope.sources import segments as S
from linkscope.sources.tables import read_table, wat_records
from tests.helpers import RECORD_SCHEMA, record, wat_payload


def _setup(spark, base, scratch, mode="anchor"):
    return Extraction(spark=spark, base=base, records=wat_records(spark, base), output=scratch,
                      mode=mode, history=None, batch_size=1)


def _manifest(spark, base):
    return S.resolve_segments(read_table(spark, base, "manifest_lines"))


def test_rerun_appends_nothing(spark, sf0001, scratch):
    run = _setup(spark, sf0001, scratch)
    first = {(r.segment_id, r.status) for r in run.run(_manifest(spark, sf0001)).collect()}
    ids = {r.segment_id for r in _manifest(spark, sf0001).collect()}
    present = {r.segment_id for r in read_table(spark, sf0001, "wat_records").select("segment_id").distinct().collect()}
    assert first == {(s, "done" if s in present else "failed") for s in ids}
    assert _setup(spark, sf0001, scratch).run(_manifest(spark, sf0001)).count() == 0
    data = read_by_segment(spark, f"{scratch}/data")
    assert {r.segment_id for r in data.select("segment_id").distinct().collect()} <= present


def test_stop_then_resume_equals_one_run(spark, sf0001, scratch):
    run = _setup(spark, sf0001, scratch)
    run.should_stop = lambda done: len(done) >= 1
    part = run.run(_manifest(spark, sf0001)).collect()
    assert len(part) == 1
    rest = _setup(spark, sf0001, scratch).run(_manifest(spark, sf0001)).collect()
    both = [r.segment_id for r in part + rest]
    assert len(both) == len(set(both))
    ids = {r.segment_id for r in _manifest(spark, sf0001).collect()}
    assert set(both) == ids


def test_stop_file_is_honoured(spark, sf0001, scratch):
    run = _setup(spark, sf0001, scratch)
    run.stop_file = os.path.join(scratch, "STOP")
    open(run.stop_file, "w").close()
    assert run.run(_manifest(spark, sf0001)).count() == 0


SUFFIXES = [("co.uk", 2)]


def _small_crawl(spark, folder):
    """A made-up crawl: a page with one external link, and one unreadable record."""
    link = {"path": "A@/href", "url": "http://b.org/", "text": "Read  More"}
    good = record("r1", "7.10", wat_payload("response", "http://a.com/", [link]))
    spark.createDataFrame(SUFFIXES, "suffix string, labels int").write.parquet(f"{folder}/domain_suffixes.parquet")
    return spark.createDataFrame([good, record("r2", "7.10", "{", offset=9)], RECORD_SCHEMA)


def test_redoing_a_segment_doubles_nothing(spark, scratch):
    run = Extraction(spark=spark, base=scratch, records=_small_crawl(spark, scratch), output=f"{scratch}/out")
    for _ in range(2):
        run._extract(["7.10"])
    assert [tuple(r) for r in read_by_segment(spark, f"{scratch}/out/data").collect()] == [("a.com\tread more\t1", "7.10")]
    assert [r.record_id for r in read_quarantine(spark, f"{scratch}/out/rejects").collect()] == ["r2"]


def test_each_failure_keeps_its_error(spark, scratch):
    records = _small_crawl(spark, scratch)
    broken = records.limit(1).withColumns({"segment_id": F.lit("8.0"), "payload": F.raise_error(F.lit("bad disk")).cast("string")})
    run = Extraction(spark=spark, base=scratch, records=records.union(broken), output=f"{scratch}/out")
    segments = spark.createDataFrame([("7.10",), ("8.0",), ("9.0",)], "segment_id string")
    assert {tuple(r)[::2] for r in run.run(segments).collect()} == {("7.10", "done"), ("8.0", "failed"), ("9.0", "failed")}
    errors = {r.segment_id: r.error for r in spark.read.parquet(run.ledger_path).collect()}
    assert errors["7.10"] is None and "bad disk" in errors["8.0"] and errors["9.0"] == "no WAT records"


def test_missing_shared_table_fails_the_run(spark, scratch):
    records = _small_crawl(spark, scratch)
    run = Extraction(spark=spark, base=f"{scratch}/nowhere", records=records, output=f"{scratch}/out")
    with pytest.raises(AnalysisException):
        run.run(spark.createDataFrame([("7.10",)], "segment_id string"))
    assert run.ledger().count() == 0


def test_pending_respects_exact_ids(spark):
    segments = spark.createDataFrame([("1.20", "u1"), ("1.2", "u2"), ("3.0", "u3")], "segment_id string, segment_uri string")
    ledger = spark.createDataFrame(
        [("1.2", "anchor", "done"), ("3.0", "anchor", "failed"), ("3.0", "link", "done")],
        "segment_id string, mode string, status string",
    )
    assert {r.segment_id for r in LG.pending_segments(segments, ledger).collect()} == {"1.20"}
    assert {r.segment_id for r in LG.pending_segments(segments, ledger, retry_failed=True).collect()} == {"1.20", "3.0"}
    assert {r.segment_id for r in LG.pending_segments(segments, ledger, mode="link").collect()} == {"1.20", "1.2"}
