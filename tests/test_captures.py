"""The capture index over archives made up for the test."""

import gzip
import os

from linkscope.sources import captures as C
from tests.helpers import wat_payload

URL = "http://a.com/links"


def _record(kind, target, payload, number, declared=None):
    body = payload.encode()
    uri = "" if target is None else f"WARC-Target-URI: {target}\r\n"
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\n{uri}WARC-Date: 2031-07-08T01:02:03.00000{number}Z\r\nWARC-Record-ID: <urn:{number}>\r\nContent-Length: {declared or len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _archives(root):
    """Two archives; the second ends within a record."""
    good = wat_payload("response", URL, [{"path": "A@/href", "url": "http://b.org/", "text": "déjà vu 🦊" * 5000}])
    records = [
        _record("warcinfo", None, "{}", 0), _record("metadata", URL, good, 1), _record("metadata", URL, good, 1),
        _record("metadata", "http://a.com/x y", '{"cut', 2), _record("metadata", URL, good, 3, declared=5), _record("metadata", None, "[]", 4),
    ]
    folder = os.path.join(root, "crawl-data/R/segments/1.20/wat")
    os.makedirs(folder)
    members = [gzip.compress(r) for r in records]
    for name, content in (("a b%20.wat.gz", b"".join(members)), ("cut.wat.gz", b"".join(members[:2])[:-9])):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    with open(os.path.join(folder, "empty.wat.gz"), "wb"):
        pass
    return folder, records


def test_index_names_the_bytes_of_every_record(spark, scratch):
    folder, records = _archives(scratch)
    C.write_capture_index(C.scan_captures(spark, folder, scratch), f"{scratch}/index", buckets=3)
    rows = sorted(C.read_capture_index(spark, f"{scratch}/index").collect())
    whole, cut = ([r for r in rows if r.file_name.endswith(end)] for end in ("/a b%20.wat.gz", "/cut.wat.gz"))
    assert len(whole) + len(cut) == len(rows)
    for part in (whole, cut):
        with open(os.path.join(scratch, part[0].file_name), "rb") as f:
            content = f.read()
        at = 0
        for r, record in zip(part, records):
            assert r.record_offset == at
            at += r.record_length
            if r.reason != "gzip":
                assert gzip.decompress(content[r.record_offset:at]) == record
        assert at == len(content)
    assert [r.reason for r in whole] == [None, None, None, "json", "length", "json"]
    assert [r.target_uri for r in whole] == [None, URL, URL, "http://a.com/x y", URL, None]
    assert [r.record_id for r in whole] == [f"<urn:{i}>" for i in (0, 1, 1, 2, 3, 4)]
    assert [r.warc_date.microsecond for r in whole] == [0, 1, 1, 2, 3, 4]
    assert [(r.reason, r.record_id, r.target_uri, r.warc_date) for r in cut] == [(None, "<urn:0>", None, whole[0].warc_date), ("gzip", None, None, None)]


def test_records_are_fetched_through_the_index(spark, scratch):
    folder, records = _archives(scratch)
    C.write_capture_index(C.scan_captures(spark, f"file:{folder}", scratch), f"{scratch}/index")
    found = C.captures_of(spark, f"{scratch}/index", URL)
    assert sorted(r.record for r in C.fetch_records(found, scratch).collect()) == sorted([records[1], records[2], records[4]])
    assert C.captures_of(spark, f"{scratch}/index", "http://a.com/").count() == 0
    rejected = C.read_capture_index(spark, f"{scratch}/index").where("reason is not null")
    # Nothing but these records is left to read in the archive.
    name = rejected.where("reason = 'length'").first()
    with open(os.path.join(scratch, name.file_name), "r+b") as f:
        f.write(b"\0" * name.record_offset)
    got = C.fetch_records(rejected.where("reason in ('length', 'gzip')"), scratch).collect()
    assert {r.record for r in got} == {records[4], None}
