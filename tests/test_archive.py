"""The file-based jobs: WAT archives and stored text outputs on disk."""

import gzip
import os

from pyspark.sql import functions as F

from linkscope.plans import archive
from linkscope.plans.context import Crawl
from linkscope.plans.extract import read_quarantine
from linkscope.sinks.text import read_by_segment
from tests.helpers import wat_payload

SEG = "1943100018372.20"


def _frame(record_type, target, payload, record_id, declared=None):
    body = payload.encode("utf-8")
    head = [f"WARC/1.0", f"WARC-Type: {record_type}"]
    if target is not None:
        head.append(f"WARC-Target-URI: {target}")
    head += [f"WARC-Record-ID: {record_id}", f"Content-Length: {len(body) if declared is None else declared}"]
    return ("".join(h + "\r\n" for h in head) + "\r\n").encode() + body + b"\r\n\r\n"


def _write_wat(root):
    # Made-up capture records for the test, one gzip member each.
    links = [{"path": "A@/href", "url": "http://other.org/x", "text": " Read  More "}] * 3 + [
        {"path": "A@/href", "url": "http://www.a.com/in", "text": "internal"}]
    folder = os.path.join(root, "crawl-data", "R", "segments", SEG, "wat")
    os.makedirs(folder)
    frames = [
        _frame("warcinfo", None, '{"software":"x"}', "<urn:1>"),
        _frame("metadata", "http://www.a.com/links", wat_payload("response", "http://www.a.com/links", links), "<urn:2>"),
        _frame("metadata", "http://www.a.com/WARC/1.0", wat_payload("response", "http://www.a.com/WARC/1.0", links), "<urn:3>", declared=7),
        _frame("metadata", "http://b.com/", wat_payload("response", "http://b.com/", links), "<urn:4>"),
    ]
    with open(os.path.join(folder, "f.warc.wat.gz"), "wb") as fh:
        for f in frames:
            fh.write(gzip.compress(f))
    return os.path.join(root, "crawl-data/*/segments/*/wat/*.wat.gz")


def test_extract_anchors_from_wat(spark, scratch):
    pattern = _write_wat(scratch)
    suffixes = spark.createDataFrame([("co.uk", 2)], "suffix string, labels int")
    out = os.path.join(scratch, "out")
    archive.extract_anchors_from_wat(spark, pattern, suffixes, out, track_hosts=True, rejects=out + "-rejects")
    lines = sorted(r.value for r in read_by_segment(spark, out).collect())
    assert lines == ["b.com\tinternal\t1", "b.com\tread more\t3", "www.a.com\tread more\t3"]
    rejects = read_quarantine(spark, out + "-rejects").collect()
    assert [r.reason for r in rejects] == ["length"]


def test_aggregate_anchor_files_skips_partial_files(spark, scratch):
    def put(path, text):
        full = os.path.join(scratch, "in", path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as fh:
            fh.write(text)

    put("anchors/1.20/part-r-00000", "a\t4\nb\t1\n\t2\n")
    put("anchors/2.0/part-r-00000", "a\t3\n\t5\n")
    put("anchors/2.0/_temporary/0/part-r-00000", "a\t100\ncut")
    out = os.path.join(scratch, "out")
    totals = archive.aggregate_anchor_files(spark, os.path.join(scratch, "in", "anchors", "*"), out, threshold=5)
    assert dict(totals.collect()) == {"a": 7, "": 7}
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["\t7", "a\t7"]


def test_aggregate_url_files_reads_gzip_and_plain(spark, scratch):
    folder = os.path.join(scratch, "links", "1.20")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "part-m-00000.gz"), "wt", encoding="utf-8") as fh:
        fh.write("http://a.com/Links\nhttp://a.com/links\nhttp://a.com/links\n")
    with open(os.path.join(folder, "part-m-00001"), "w", encoding="utf-8") as fh:
        fh.write("http://a.com/links#x\n")
    urls = archive.aggregate_url_files(spark, os.path.join(scratch, "links", "*"), os.path.join(scratch, "out"))
    assert sorted(r.source_url for r in urls.collect()) == ["http://a.com/Links", "http://a.com/links", "http://a.com/links#x"]


def test_manifest_run_parses_archives_once(spark, scratch, monkeypatch):
    """Also beside one that is cut short, whose segment alone is left out."""
    _write_wat(scratch)
    segments = os.path.join(scratch, "crawl-data/R/segments")
    ids = [SEG, "5.0", "6.0", "7.0", "8.0"]
    with open(f"{segments}/{SEG}/wat/f.warc.wat.gz", "rb") as whole:
        content = whole.read()
    for segment in ids[1:]:
        os.makedirs(f"{segments}/{segment}/wat")
        with open(f"{segments}/{segment}/wat/f.warc.wat.gz", "wb") as copy:
            copy.write(content[:-10] if segment == "6.0" else content)
    spark.createDataFrame([("co.uk", 2)], "suffix string, labels int").write.parquet(f"{scratch}/domain_suffixes.parquet")
    manifest = spark.createDataFrame([(s, f"{segments}/{s}/wat/*.wat.gz") for s in ids], "segment_id string, wat_glob string")
    parsed, keep_pages = [], Crawl.keep_pages
    monkeypatch.setattr(Crawl, "keep_pages", lambda crawl, path: parsed.append(sorted(crawl.segments)) or keep_pages(crawl, path))
    rows = archive.extract_manifest(spark, scratch, manifest, f"{scratch}/out", ["links"], 3).collect()
    assert {tuple(r) for r in rows} == {
        (s, mode, *(("failed", "unreadable", 0) if s == "6.0" else ("done", None, n))) for s in ids for mode, n in (("anchor", 3), ("link", 1))}
    assert parsed == [sorted(ids), sorted(set(ids) - {"6.0"})]


def test_manifest_run_continues_past_bad_segments(spark, scratch):
    _write_wat(scratch)
    segments = os.path.join(scratch, "crawl-data/R/segments")
    # A second segment whose only archive is a copy cut short.
    os.makedirs(f"{segments}/8.0/wat")
    with open(f"{segments}/{SEG}/wat/f.warc.wat.gz", "rb") as whole, open(f"{segments}/8.0/wat/f.warc.wat.gz", "wb") as cut:
        cut.write(whole.read()[:-10])
    spark.createDataFrame([("co.uk", 2)], "suffix string, labels int").write.parquet(f"{scratch}/domain_suffixes.parquet")
    manifest = spark.createDataFrame([(s, f"{segments}/{s}/wat/*.wat.gz") for s in (SEG, "8.0", "9.0")], "segment_id string, wat_glob string")

    def run():
        return sorted(map(tuple, archive.extract_manifest(spark, scratch, manifest, f"{scratch}/out", ["links"], 3).collect()))

    first = run()
    assert first == [
        (SEG, "anchor", "done", None, 3), (SEG, "link", "done", None, 1),
        ("8.0", "anchor", "failed", "unreadable", 0), ("8.0", "link", "failed", "unreadable", 0),
        ("9.0", "anchor", "failed", "no_files", 0), ("9.0", "link", "failed", "no_files", 0),
    ]
    ledgers = [sorted(os.listdir(f"{scratch}/out/{mode}/ledger")) for mode in ("anchor", "link")]
    assert run() == first
    assert [sorted(os.listdir(f"{scratch}/out/{mode}/ledger")) for mode in ("anchor", "link")] == ledgers
