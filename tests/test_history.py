"""Link history, daily bursts and anchor search on a few made-up rows worked out by hand."""

import datetime
import os

from linkscope.operators import bursts, history, search
from linkscope.plans.context import Crawl
from linkscope.streaming import jobs as S


def _day(n):
    return datetime.datetime(2030, 1, n, 12)


def test_a_link_is_lost_at_the_next_capture_without_it(spark):
    captures = [
        ("p", _day(1), ["kept", "lost", "back"]), ("p", _day(2), ["kept", "lost"]), ("p", _day(2), ["late"]),
        ("p", _day(3), ["kept", "back"]), ("p", _day(3), ["kept", "back"]), ("q", _day(5), ["kept"]), ("q", _day(6), []),
    ]
    rows = history.backlink_history(spark.createDataFrame(captures, "source_url string, warc_date timestamp, urls array<string>")).collect()
    got = {(r.source_url, r.url): (r.first_seen.day, r.last_seen.day, r.lost_at and r.lost_at.day, r.captures) for r in rows}
    assert got == {("p", "kept"): (1, 3, None, 3), ("p", "lost"): (1, 2, 3, 2), ("p", "back"): (1, 3, None, 2),
                   ("p", "late"): (2, 2, 3, 1), ("q", "kept"): (5, 5, 6, 1)}


def test_bursts_are_measured_against_the_week_before(spark):
    counts = [("2030-01-01", "a", 10), ("2030-01-01", "b", 90), ("2030-01-02", "a", 30), ("2030-01-02", "b", 70),
              ("2030-01-09", "a", 29), ("2030-01-09", "new", 6), ("2030-01-09", "few", 5), ("2030-01-20", "a", 50)]
    daily = spark.createDataFrame(counts, "day string, anchor string, count long")
    got = {(str(r.day), r.anchor): (r.links, round(r.share, 6), round(r.usual_share, 6)) for r in bursts.anchor_bursts(daily).collect()}
    # The second day's share is exactly three times the usual; nothing was seen in the week before the last day.
    assert got == {("2030-01-02", "a"): (30, 0.3, 0.1), ("2030-01-09", "new"): (6, 0.15, 0.0)}
    assert bursts.anchor_bursts(daily.limit(0)).collect() == []


def test_late_records_count_on_their_own_day_after_a_restart(spark, sf0001, scratch):
    arrivals, out = f"{scratch}/arrivals", f"{scratch}/out"
    records = spark.read.parquet(os.path.join(sf0001, "wat_records.parquet"))
    middle = records.selectExpr("percentile_approx(unix_seconds(warc_date), 0.5)").first()[0]
    for late in (f"unix_seconds(warc_date) >= {middle}", f"unix_seconds(warc_date) < {middle}"):
        records.where(late).write.mode("append").parquet(arrivals)
        S.running_daily_counts(spark, sf0001, arrivals, out, max_files=1).awaitTermination()
    S.running_daily_counts(spark, sf0001, arrivals, out).awaitTermination()
    got = {tuple(r) for r in S.current_totals(spark, f"{out}/totals", ["day", "anchor"]).collect()}
    assert got == {tuple(r) for r in bursts.daily_anchor_counts(Crawl(spark, sf0001).annotated).collect()}
    assert len({day for day, _, _ in got}) > 1


def test_search_prefers_rare_words_and_breaks_ties_by_name(spark):
    anchors = [("b.com", "h1", "red shoes"), ("a.com", "h1", "red shoes"), ("a.com", "h1", "red shoes"), ("c.com", "h1", "red hats"), ("d.com", "h2", "")]
    index = search.anchor_index(spark.createDataFrame(anchors, "target_domain string, host string, anchor string"))
    phrases = spark.createDataFrame([("red shoes",), ("unknown",), (None,)], "phrase string")
    got = [(r.phrase, r["rank"], r.target_domain) for r in search.search_index(index, phrases).orderBy("rank").collect()]
    assert got == [("red shoes", 1, "a.com"), ("red shoes", 2, "b.com"), ("red shoes", 3, "c.com")]
    assert search.search_index(index.limit(0), phrases).collect() == []
