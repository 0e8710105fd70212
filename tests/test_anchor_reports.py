"""Anchor reports on small rows worked out by hand."""

from linkscope.operators import anchors as A


def test_changes_between_crawls(spark):
    old = spark.createDataFrame([("home", 6), ("gone", 2), ("same", 2)], "anchor string, count long")
    new = spark.createDataFrame([("home", 1), ("", 3), ("same", 1)], "anchor string, count long")
    got = {r.anchor: (r.old_count, r.new_count, r.old_share, r.new_share, r.change) for r in A.anchor_changes(A.paired_counts(old, new)).collect()}
    assert got == {
        "home": (6, 1, 0.6, 0.2, "down"), "gone": (2, 0, 0.2, 0.0, "gone"),
        "same": (2, 1, 0.2, 0.2, "same"), "": (0, 3, 0.0, 0.6, "new"),
    }
    first = {r.anchor: (r.old_share, r.change) for r in A.anchor_changes(A.paired_counts(old.where("false"), new)).collect()}
    assert first == {"home": (0.0, "new"), "same": (0.0, "new"), "": (0.0, "new")}


def test_characteristic_words(spark):
    rows = [("a", "h1", "red shoes"), ("a", "h2", "shoes"), ("a", "h2", "shoes shop"), ("b", "h1", "shop"), ("c", "h1", "")]
    anchors = spark.createDataFrame(rows, "target_domain string, host string, anchor string")
    got = [tuple(r) for r in A.characteristic_words(A.target_word_hosts(anchors), 2).orderBy("target_domain", "rank").collect()]
    assert got == [("a", 1, "shoes", 2, 1.386294361), ("a", 2, "red", 1, 0.693147181), ("b", 1, "shop", 1, 0.0)]
