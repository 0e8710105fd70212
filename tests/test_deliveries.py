"""Segments delivered again replace their earlier delivery, in every output."""

import pytest

from linkscope.plans.context import Crawl
from linkscope.plans.extract import extract_anchor_segments, extract_resource_segments, parse_segment_counts, read_quarantine
from linkscope.sinks.deliveries import deliver, read_delivered
from linkscope.sinks.text import read_by_segment
from tests.helpers import RECORD_SCHEMA, record, wat_payload

SCHEMA = "segment_id string, v string"


def test_a_delivery_replaces_its_segments_whole(spark, scratch):
    def rows():
        return sorted(map(tuple, read_delivered(spark, scratch, SCHEMA).collect()))

    assert rows() == []
    deliver(spark.createDataFrame([("1.20", "a"), ("1.20", "b"), ("2.0", "c")], SCHEMA), scratch)
    assert rows() == [("1.20", "a"), ("1.20", "b"), ("2.0", "c")]
    deliver(spark.createDataFrame([("2.0", "d")], SCHEMA), scratch, ["1.20"])
    assert rows() == [("2.0", "d")]
    deliver(spark.createDataFrame([], SCHEMA), scratch, ["2.0"])
    assert rows() == []


def test_a_delivery_cut_short_leaves_nothing(spark, scratch):
    deliver(spark.createDataFrame([("1", "a")], SCHEMA), scratch)
    broken = spark.createDataFrame([("1", "b"), ("2", "c")], SCHEMA).selectExpr("segment_id", "if(v = 'c', raise_error('cut'), v) v")
    with pytest.raises(Exception, match="cut"):
        deliver(broken, scratch)
    assert [tuple(r) for r in read_delivered(spark, scratch, SCHEMA).collect()] == [("1", "a")]


LINKS = [{"path": "A@/href", "url": f"http://t{i}.org/", "text": "Go"} for i in range(5)]


def _extract(spark, folder, rows):
    crawl = Crawl(spark, "", spark.createDataFrame(rows, RECORD_SCHEMA))
    crawl.suffixes = {2: ["co.uk"]}
    crawl.keep_pages(f"{folder}/pages")
    mine = "segment_id in ({})".format(", ".join(f"'{s}'" for s in crawl.segments))
    crawl.classified, crawl.rejects = crawl.classified.where(mine), crawl.rejects.where(mine)
    extract_anchor_segments(crawl, f"{folder}/hosts", track_hosts=True, rejects=f"{folder}/rejects")
    extract_resource_segments(crawl, f"{folder}/links", f"{folder}/link-rejects")


def _stored(spark, folder):
    return {
        "hosts": sorted(tuple(r) for r in parse_segment_counts(read_by_segment(spark, f"{folder}/hosts"), True).collect()),
        "links": sorted((r.segment_id, r.value) for r in read_by_segment(spark, f"{folder}/links").collect()),
        "rejects": sorted((r.segment_id, r.record_id, r.reason) for r in read_quarantine(spark, f"{folder}/rejects").collect()),
        "pages": sorted(tuple(r) for r in read_delivered(spark, f"{folder}/pages", "segment_id string, record_id string", table="table=pages").collect()),
    }


def test_a_segment_without_links_or_rejects_loses_its_earlier_ones(spark, scratch):
    """Also where hosts and URLs hold what a line of text cannot carry. All records are made up."""
    def page(i, segment, url, links=LINKS):
        return record(i, segment, wat_payload("response", url, links))

    first = [page("r1", "1.0", "http://a.com/links"), record("r2", "1.0", "{"), page("r3", "2.0", "http://b.com/links"),
             page("r4", "2.0", "http://b\tc.com/links"), page("r5", "2.0", "http://b.com/links?\nx")]
    _extract(spark, scratch, first)
    assert _stored(spark, scratch) == {
        "hosts": [("1.0", "a.com", "go", 5), ("2.0", "b.com", "go", 10)],
        "links": [("1.0", "http://a.com/links"), ("2.0", "http://b\tc.com/links"), ("2.0", "http://b.com/links")],
        "rejects": [("1.0", "r2", "json"), ("2.0", "r4", "line_break")],
        "pages": [("1.0", "r1"), ("2.0", "r3"), ("2.0", "r4"), ("2.0", "r5")],
    }
    assert [(r.record_id, r.reason) for r in read_quarantine(spark, f"{scratch}/link-rejects").collect() if r.reason == "line_break"] == [("r5", "line_break")]
    for _ in range(2):  # bringing it again changes nothing
        _extract(spark, scratch, [page("r6", "1.0", "http://a.com/links", [])])
        again = _stored(spark, scratch)
        assert (again["hosts"], again["rejects"]) == ([("2.0", "b.com", "go", 10)], [("2.0", "r4", "line_break")])
        assert [p for p in again["pages"] if p[0] == "1.0"] == [("1.0", "r6")]
        assert {s for s, _ in again["links"]} == {"2.0"}
