"""Inputs that stored crawls may hold, with results worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from linkscope.functions.urls import registrable_domain
from linkscope.operators import anchors
from linkscope.operators.graph import pagerank
from linkscope.operators.records import parse_wat, wat_rejects
from linkscope.plans.archive import aggregate_anchor_files
from linkscope.sources.counts import read_counts

# Made-up payloads: each is a header object, with something odd in or behind it.
HEADER = '{"Envelope": {"WARC-Header-Metadata": {"WARC-Type": "response", "WARC-Target-URI": %s}, "x": 1%s}}'


def _records(spark, payloads):
    rows = [(str(i), "7.10", "f", 0, "metadata", len(p.encode()), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "record_id string, segment_id string, file_name string, record_offset long, record_type string, content_length long, payload string")


def test_odd_json(spark):
    good = HEADER % ('"http://a.test/"', "")
    records = _records(spark, [good, HEADER % ('"http://a.test/"', ', "x": 2'), good + " xyz", good + good, good + "," + good, HEADER % ("17", ""), HEADER % ('"ftp:x"', ""), json.dumps([1])])
    assert {r.record_id for r in parse_wat(records).collect()} == {"0", "1", "5"}
    assert {r.record_id: r.reason for r in wat_rejects(records).collect()} == {"2": "json", "3": "json", "4": "json", "6": "source_url", "7": "json"}


def test_hosts_equal_to_suffixes(spark):
    suffixes = {2: ["co.uk"], 3: ["a.b.c"], 4: ["p.q.r.s"]}
    want = {"co.uk": "co.uk", "x.co.uk": "x.co.uk", "a.b.c": "a.b.c", "y.x.a.b.c": "x.a.b.c", "p.q.r.s": "p.q.r.s", "z.p.q.r.s": "z.p.q.r.s", "q.r.s": "r.s"}
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    assert dict(hosts.select("host", registrable_domain(F.col("host"), suffixes)).collect()) == want


@pytest.mark.parametrize("line", ["bad\t5", "no tab"])
def test_malformed_host_line_fails_the_merge(spark, line):
    lines = spark.createDataFrame([("anchors-hosts/7.10/part-r-00000", 0, line)], "file_name string, line_no long, line string")
    with pytest.raises(Exception, match="malformed count line.*part-r-00000"):
        anchors.anchor_host_counts(read_counts(lines, kind="host", strict=True)).collect()


def test_host_files_merge_from_any_folder(spark, scratch):
    spark.createDataFrame([("h1\tred shoes\t3",), ("h2\tred shoes\t1",), ("h1\tblue\t9",)], "value string").write.text(f"{scratch}/_old/out/segment_id=7.10")
    totals = aggregate_anchor_files(spark, f"{scratch}/_old/out", f"{scratch}/totals", track_hosts=True)
    assert {(r.anchor, r["count"] if "count" in r.asDict() else r[1]) for r in totals.collect()} == {("red shoes", 2), ("blue", 1)}


def test_pagerank_reaches_a_slow_tolerance(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("c", "a", 1)], "source_domain string, target_domain string, links long")
    loose = dict(pagerank(edges, damping=0.5, tol=1e-9).collect())
    # x_c = 1/6; x_a = 1/6 + (x_b + x_c)/2; x_b = 1/6 + x_a/2; the total is 1.
    assert loose["c"] == pytest.approx(1 / 6) and loose["a"] == pytest.approx(4 / 9) and loose["b"] == pytest.approx(7 / 18)
