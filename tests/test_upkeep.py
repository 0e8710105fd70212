"""Stored totals and the compacted ledger stay right however their input is split."""

import datetime
import itertools

import pytest

from linkscope.operators import ledger as LG
from linkscope.plans import upkeep

COUNTS = "segment_id string, anchor string, count long"


def _totals(spark, path):
    return {r.anchor: (r["count"], r.segments) for r in upkeep.release_totals(spark, path).collect()}


def test_redelivered_counts_replace_the_earlier_ones(spark, scratch, monkeypatch):
    def bring(rows, segments=()):
        upkeep.deliver_counts(spark.createDataFrame(rows, COUNTS), scratch, segments)

    assert _totals(spark, scratch) == {}
    bring([("1", "a", 5), ("1", "a", 1), ("1", "", 2)])
    bring([("2", "a", 3), ("3", "b", 4)])
    assert _totals(spark, scratch) == {"a": (9, 2), "": (2, 1), "b": (4, 1)}
    for _ in range(2):
        bring([("1", "c", 2**40)])
        assert _totals(spark, scratch) == {"a": (3, 1), "c": (2**40, 1), "b": (4, 1)}

    # Cut off after the totals are written but before the log names them, then brought again.
    create = spark.createDataFrame
    with monkeypatch.context() as cut:
        counts = create([("2", "a", 7)], COUNTS)
        cut.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("cut off")))
        with pytest.raises(RuntimeError, match="cut off"):
            upkeep.deliver_counts(counts, scratch)
    assert _totals(spark, scratch)["a"] == (3, 1)
    bring([("2", "a", 7)])
    assert _totals(spark, scratch)["a"] == (7, 1)
    bring([], ["3"])
    assert "b" not in _totals(spark, scratch)


def test_any_split_of_the_ledger_gives_one_table(spark, scratch):
    def at(minute):
        return datetime.datetime(2031, 7, 8, 0, minute)

    rows = [("1.20", "anchor", "failed", at(5), "w1"), ("1.20", "anchor", "done", at(2), "w2"), ("1.20", "anchor", "done", at(2), "w1"),
            ("1.20", "link", "failed", at(1), "w3"), ("1.20", "link", "failed", at(4), "w2"), ("2.0", "anchor", "failed", at(3), "w9")]
    want = {("1.20", "anchor", "done", at(2), "w1", 3), ("1.20", "link", "failed", at(4), "w2", 2), ("2.0", "anchor", "failed", at(3), "w9", 1)}
    schema = "segment_id string, mode string, status string, recorded_at timestamp, host_name string"
    for n, parts in enumerate([[rows], [rows[3:], rows[:3]], [[r] for r in reversed(rows)]]):
        ledger, table = f"{scratch}/ledger{n}", f"{scratch}/table{n}"
        for part in parts:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(ledger)
            LG.fold_ledger(spark, ledger, table)
        before = LG._folded(spark, table).count()
        assert {tuple(r) for r in LG.fold_ledger(spark, ledger, table).collect()} == want
        assert LG._folded(spark, table).count() == before
    segments = spark.createDataFrame([("1.20",), ("2.0",), ("3.0",)], "segment_id string")
    raw = spark.createDataFrame(rows, schema)
    for mode, retry in itertools.product(LG.MODES, (False, True)):
        found = [{r[0] for r in LG.pending_segments(segments, source, mode, retry).collect()} for source in (raw, LG.compacted_ledger(spark, f"{scratch}/table2"))]
        assert found[0] == found[1]
