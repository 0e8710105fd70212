"""URL splitting, registrable domains and anchor normalisation on hand-made values."""

from pyspark.sql import functions as F

from linkscope.functions import normalize_anchor, registrable_domain, suffixes_by_labels, url_parts

SUFFIXES = suffixes_by_labels([("co.uk", 2), ("com.au", 2), ("github.io", 2)])


def _parts(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    host, pq, valid = url_parts("u")
    return {r.u: (r.host, r.pq, r.valid) for r in df.select("u", host.alias("host"), pq.alias("pq"), valid.alias("valid")).collect()}


def test_url_parts_valid_forms(spark):
    got = _parts(spark, [
        "http://A.Com:80/P?q=1#f", "http://u:p@a.com/", "http://a.com?x=links",
        "http://[::1]:8/", "http://bücher.de/", "http://a.com/%zz", " https://a.com/x ",
        "http://a.com", "http://a.com/a b|c",
    ])
    assert got["http://A.Com:80/P?q=1#f"] == ("A.Com", "/P?q=1", True)
    assert got["http://u:p@a.com/"] == ("a.com", "/", True)
    assert got["http://a.com?x=links"] == ("a.com", "?x=links", True)
    assert got["http://[::1]:8/"] == ("[::1]", "/", True)
    assert got["http://bücher.de/"][2] and got["http://a.com/%zz"][2]
    assert got[" https://a.com/x "] == ("a.com", "/x", True)
    assert got["http://a.com"] == ("a.com", "", True)
    assert got["http://a.com/a b|c"] == ("a.com", "/a b|c", True)


def test_url_parts_invalid_forms(spark):
    bad = ["http://a.com:xx/", "httpdocs/a.html", "http:///x", "dns:a.com", "ftp://a.com/",
           "httpx://a.com/", "//a.com/x", "", "mailto:x@y.z"]
    got = _parts(spark, bad)
    for u in bad:
        assert got[u] == (None, None, False), u
    assert _parts(spark, [None])[None] == (None, None, None)


def test_registrable_domain(spark):
    hosts = ["WWW.A.com", "x.y.co.uk", "blog.a.co.uk", "10.0.0.1", "localhost", "co.uk",
             "a.com.", "[2001:db8::1]", "CDN.Site.COM.AU", "me.github.io", "a.b.c.d.e"]
    df = spark.createDataFrame([(h,) for h in hosts], "h string")
    got = dict(df.select("h", registrable_domain("h", SUFFIXES).alias("d")).collect())
    assert got == {
        "WWW.A.com": "a.com", "x.y.co.uk": "y.co.uk", "blog.a.co.uk": "a.co.uk",
        "10.0.0.1": "10.0.0.1", "localhost": "localhost", "co.uk": "co.uk", "a.com.": "a.com",
        "[2001:db8::1]": "[2001:db8::1]", "CDN.Site.COM.AU": "site.com.au",
        "me.github.io": "me.github.io", "a.b.c.d.e": "d.e",
    }


def test_normalize_anchor(spark):
    texts = ["a\u000bb", "\u0001a\u0001b\u0001", "a b", "\t Click\n HERE ", "  ", "ΟΔΟΣ",
             "İ", "Say \"hi\"", "a b", "x  \r\n y"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", normalize_anchor("t").alias("a")).collect())
    assert got["a\u000bb"] == "a b"
    assert got["\u0001a\u0001b\u0001"] == "a\u0001b"
    assert got["a b"] == "a b"
    assert got["\t Click\n HERE "] == "click here"
    assert got["  "] == ""
    assert got["ΟΔΟΣ"] == "οδος"
    assert got["İ"] == "i̇"
    assert got["Say \"hi\""] == "say \"hi\""
    assert got["a b"] == "a b"
    assert got["x  \r\n y"] == "x y"
    again = df.select(normalize_anchor(normalize_anchor("t")).alias("a"), normalize_anchor("t").alias("b"))
    assert all(r.a == r.b for r in again.collect())
    assert df.select(normalize_anchor(F.lit(None).cast("string")).alias("a")).first().a is None
