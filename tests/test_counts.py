"""Stored count lines: parsing, rejects, strict failure and 64-bit merging."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from linkscope.operators import anchors as A
from linkscope.sinks.text import read_count_files, write_counts
from linkscope.sources import counts as C

SCHEMA = "file_name string, line_no bigint, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_parse_plain_and_host_lines(spark):
    lines = _lines(spark, [
        ("anchors-hosts/1.20/part-r-00000", 0, "firejune.com\ttweetbot for ios\t3"),
        ("anchors/1.20/part-r-00000", 0, "\t2"),
        ("anchors-hosts/1.20/part-r-00000", 1, "h.com\t\t1"),
        ("anchors/1.20/part-r-00000", 1, "a\tb\t7"),
        ("anchors-hosts/1.20/part-r-00000", 2, "h.com\ta\tb\t4"),
        ("anchors/1.20/part-r-00000", 2, "x y\t-5"),
    ])
    got = {(r.host, r.anchor, r["count"], r.segment_id) for r in C.read_counts(lines).collect()}
    assert got == {
        ("firejune.com", "tweetbot for ios", 3, "1.20"), (None, "", 2, "1.20"),
        ("h.com", "", 1, "1.20"), (None, "a\tb", 7, "1.20"), ("h.com", "a\tb", 4, "1.20"),
        (None, "x y", -5, "1.20"),
    }


def test_rejects_and_hidden_files(spark):
    lines = _lines(spark, [
        ("anchors/1/part-r-00000", 0, "notab"),
        ("anchors/1/part-r-00000", 1, "a\tx"),
        ("anchors/1/part-r-00000", 2, "a\t"),
        ("anchors/1/part-r-00000", 3, "a\t99999999999999999999"),
        ("anchors-hosts/1/part-r-00000", 0, "h\t5"),
        ("anchors/1/_temporary/0/part-r-00000", 0, "cut\t1"),
        ("anchors/1/_temporary/0/part-r-00000", 1, "cut"),
        ("anchors/1/.hidden/part-r-00000", 0, "ok\t1"),
    ])
    got = sorted((r.line, r.reason, r.hidden) for r in C.count_line_rejects(lines).collect())
    assert got == sorted([
        ("notab", "no_tab", False), ("a\tx", "bad_count", False), ("a\t", "bad_count", False),
        ("a\t99999999999999999999", "bad_count", False), ("h\t5", "no_host", False),
        ("cut", "no_tab", True),
    ])
    assert C.read_counts(lines).count() == 0


def test_strict_read_fails_naming_the_file(spark):
    lines = _lines(spark, [("anchors/1/part-r-00007", 0, "ok\t1"), ("anchors/1/part-r-00007", 1, "broken")])
    with pytest.raises((Py4JJavaError, PySparkException), match="part-r-00007"):
        C.read_counts(lines, strict=True).collect()


def test_merge_is_64_bit_and_split_invariant(spark):
    lines = _lines(spark, [
        ("anchors/1/part-r-00000", 0, "read more\t2000000000"),
        ("anchors/2/part-r-00000", 0, "read more\t2000000000"),
        ("anchors/1/part-r-00000", 1, "x\t3"),
        ("anchors/2/part-r-00000", 1, "x\t3"),
    ])
    rows = C.read_counts(lines)
    total = dict(A.merge_counts(rows).collect())
    assert total == {"read more": 4_000_000_000, "x": 6}
    parts = [A.merge_counts(rows.filter(rows.segment_id == s)) for s in ("1", "2")]
    remerged = dict(A.merge_counts(parts[0].unionByName(parts[1])).collect())
    assert remerged == total
    assert dict(A.apply_threshold(A.merge_counts(rows), 5).collect()) == total


def test_count_files_round_trip(spark, scratch):
    # Made-up anchors with quotes, backslashes, an empty anchor and U+2028.
    counts = spark.createDataFrame(
        [("", 3), ('say "hi"', 2), ("back\\slash", 1), ("line\u2028sep", 4)], "anchor string, count bigint"
    )
    write_counts(counts, f"{scratch}/plain", num_files=2)
    back = read_count_files(spark, f"{scratch}/plain", host_file=False)
    assert sorted(back.collect()) == sorted(counts.collect())
    raw = sorted(r.value for r in spark.read.text(f"{scratch}/plain").collect())
    assert "\t3" in raw and 'say "hi"\t2' in raw
    with pytest.raises(Exception):
        write_counts(counts, f"{scratch}/plain")
