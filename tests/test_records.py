"""The crawl plan on hand-made WAT records with worked-out results."""

import json

import pytest

from linkscope.operators import anchors as A
from linkscope.operators import links as L
from linkscope.operators import records as R
from linkscope.functions import suffixes_by_labels
from tests.helpers import RECORD_SCHEMA, record, wat_payload

SUFFIXES = suffixes_by_labels([("co.uk", 2)])
SEG_A, SEG_B = "1484560279176.20", "1484560280801.0"


def _links(*specs):
    out = []
    for repeat, path, url, text in specs:
        link = {}
        if path is not None:
            link["path"] = path
        if url is not None:
            link["url"] = url
        if text is not None:
            link["text"] = text
        out.extend([link] * repeat)
    return out


@pytest.fixture(scope="module")
def golden(spark):
    # Made-up crawl records for the test: each one exercises one rule.
    skip = [(5, "A@/href", "http://beta.org/", "skip")]
    specs = [
        ("r1", SEG_A, "warcinfo", "response", "http://www.alpha.com/links", skip),
        ("r2", SEG_A, "metadata", "request", "http://www.alpha.com/links", skip),
        ("r3", SEG_A, "metadata", "response", None, [(1, "A@/href", "http://beta.org/", "skip")]),
        ("r4", SEG_A, "metadata", "response", " ", [(1, "A@/href", "http://beta.org/", "skip")]),
        ("r5", SEG_A, "metadata", "response", "http://www.alpha.com/links/WARC/1.0", None),
        ("r6", SEG_A, "metadata", "Response", "http://www.alpha.com/post", [
            (1, "A@/href", "http://beta.org/1", "\t Click\n HERE "),
            (1, "A@/href", "https://beta.org/2", "click here"),
            (1, "A@/href", "http://CDN.ALPHA.com/", "skip"),
            (1, "IMG@/src", "http://beta.org/i.png", "skip"),
            (1, "A@/href", "/about", "skip"),
            (1, "A@/href", "HTTP://beta.org/", "skip"),
            (1, "A@/href", "httpx://beta.org/", "skip"),
            (1, "A@/href", "http://beta.org:xx/", "skip"),
            (1, "A@/href", "http://beta.org/3", None),
            (1, "A@/href", "http://a_b.org/x y", "Café URL"),
            (1, "A@/href", "http://beta.org/4", "  "),
        ]),
        ("r7", SEG_A, "metadata", "response", "http://blog.alpha.com/Resources/", [(5, "A@/href", "http://beta.org/", None)]),
        ("r8", SEG_A, "metadata", "response", "http://gamma.co.uk/links", [
            (4, "A@/href", "http://delta.co.uk/", "Click here"),
            (1, "A@/href", "http://www.gamma.co.uk/", "skip"),
        ]),
        ("r9", SEG_B, "metadata", "response", "http://www.alpha.com/p?tab=links", [(5, "A@/href", "http://beta.org/", "click here")]),
        ("r10", SEG_B, "metadata", "response", "http://links.net/p#links", [(5, "A@/href", "http://beta.org/", "Say \"hi\"")]),
        ("r11", SEG_B, "metadata", "response", "http://blog.alpha.com/Resources/", [(5, "A@/href", "http://beta.org/", None)]),
    ]
    rows = []
    for i, (rid, seg, rtype, wtype, target, links) in enumerate(specs):
        payload = wat_payload(wtype, target, None if links is None else _links(*links))
        rows.append(record(rid, seg, payload, record_type=rtype, offset=i))
    # Unreadable records: wrong length, truncated JSON, no envelope header, bad source URL,
    # a bare number inside Links.
    good = wat_payload("response", "http://x.com/", _links((1, "A@/href", "http://y.com/", "bad")))
    rows.append(record("bad1", SEG_A, good, content_length=3, offset=20))
    rows.append(record("bad2", SEG_A, good[:40], offset=21))
    rows.append(record("bad3", SEG_A, json.dumps({"Envelope": {"Format": "WARC"}}), offset=22))
    rows.append(record("bad4", SEG_A, wat_payload("response", "ftp://x.com/", []), offset=23))
    rows.append(record("bad5", SEG_B, wat_payload("response", "http://x.com/", [1, {"url": "http://y.com/"}]), offset=24))
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    classified = R.classify_records(df)
    pages = R.response_pages(classified, SUFFIXES)
    annotated = L.with_annotated_links(pages, SUFFIXES)
    return df, classified, pages, annotated


def test_rejects_and_reasons(golden):
    df, *_ = golden
    got = {r.record_id: r.reason for r in R.wat_rejects(df).collect()}
    assert got == {"bad1": "length", "bad2": "json", "bad3": "envelope", "bad4": "source_url", "bad5": "links"}
    parsed = R.parse_wat(df)
    assert parsed.count() + len(got) == R.metadata_records(df).count()


def test_anchor_counts_and_hosts(golden):
    *_, annotated = golden
    anchors = A.external_anchors(annotated)
    counts = dict(A.anchor_counts(anchors).collect())
    assert counts == {"click here": 11, 'say "hi"': 5, "café url": 1, "": 1}
    per_host = {(r.host, r.anchor): r["count"] for r in A.host_anchor_counts(anchors).collect()}
    assert per_host[("www.alpha.com", "click here")] == 7
    assert per_host[("gamma.co.uk", "click here")] == 4
    hosts = dict(A.anchor_host_counts(A.host_anchor_counts(anchors)).collect())
    assert hosts == {"click here": 2, 'say "hi"': 1, "café url": 1, "": 1}
    kept = dict(A.apply_threshold(A.anchor_counts(anchors), 5).collect())
    assert kept == {"click here": 11}


def test_link_rich_pages(golden):
    _, _, pages, _ = golden
    candidates = L.with_annotated_links(R.resource_candidates(pages), SUFFIXES)
    rich = sorted(r.source_url for r in L.link_rich_pages(candidates).collect())
    assert rich == ["http://blog.alpha.com/Resources/", "http://blog.alpha.com/Resources/",
                    "http://www.alpha.com/p?tab=links"]
    assert L.distinct_urls(L.link_rich_pages(candidates)).count() == 2


def test_two_captures_each_below_minimum(spark):
    # Made-up captures: one URL twice, three external links each.
    links = _links((3, "A@/href", "http://other.org/", "t"))
    rows = [record(f"c{i}", SEG_A, wat_payload("response", "http://a.com/links", links), offset=i) for i in range(2)]
    pages = R.response_pages(R.classify_records(spark.createDataFrame(rows, RECORD_SCHEMA)), SUFFIXES)
    candidates = L.with_annotated_links(R.resource_candidates(pages), SUFFIXES)
    assert L.link_rich_pages(candidates).count() == 0


def test_link_positions_and_filters(golden):
    *_, annotated = golden
    post = [r for r in L.page_links(annotated).collect() if r.record_id == "r6"]
    assert [r.position for r in post] == list(range(11))
    hyper = {r.position for r in L.hyperlinks(annotated).collect() if r.record_id == "r6"}
    assert 3 not in hyper and len(hyper) == 10
    absolute = {r.position for r in L.absolute_links(annotated).collect() if r.record_id == "r6"}
    assert absolute == {0, 1, 2, 8, 9, 10}
    external = {r.position for r in L.external_links(annotated).collect() if r.record_id == "r6"}
    assert external == {0, 1, 8, 9, 10}
