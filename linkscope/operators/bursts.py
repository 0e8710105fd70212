"""Anchors whose share of a day's external links jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions.anchors import normalize_anchor
from linkscope.operators.links import external_link_array

SECONDS_A_DAY = 86_400


def daily_anchor_counts(annotated: DataFrame) -> DataFrame:
    """External links for each anchor and day of capture (UTC, as text): day, anchor, count."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("warc_date") / SECONDS_A_DAY).cast("int")).cast("string")
    links = annotated.select(day.alias("day"), F.explode(external_link_array(require_text=True)).alias("link"))
    anchors = links.select("day", normalize_anchor(F.col("link")["text"]).alias("anchor"))
    return anchors.groupBy("day", "anchor").agg(F.count(F.lit(1)).alias("count"))


def anchor_bursts(daily: DataFrame, min_links: int = 5, factor: int = 3, days: int = 7) -> DataFrame:
    """Days on which an anchor has at least ``factor`` times its usual share of all links.

    ``daily`` has day, anchor and count. The usual share is that over the ``days``
    calendar days before, taken together; a day with no links at all in these has
    nothing to be compared with and no rows. Anchors with ``min_links`` links or fewer
    on a day are left out. The shares are compared as whole numbers, without rounding.
    Returns day, anchor, links, share and usual_share.
    """
    dated = daily.select(F.to_date("day").alias("day"), "anchor", F.col("count").alias("links")).withColumn("n", F.unix_date("day"))
    # One row for each day of the crawl, so a single ordered window over them is small.
    totals = dated.groupBy("day", "n").agg(F.sum("links").alias("total"))
    totals = totals.select("day", "total", F.sum("total").over(Window.orderBy("n").rangeBetween(-days, -1)).alias("usual_total"))
    before = Window.partitionBy("anchor").orderBy("n").rangeBetween(-days, -1)
    usual = dated.withColumn("usual", F.coalesce(F.sum("links").over(before), F.lit(0))).where(F.col("links") > min_links)
    links, usual_links, total, usual_total = (F.col(c).cast("decimal(18,0)") for c in ("links", "usual", "total", "usual_total"))
    jumped = usual.join(totals.where("usual_total > 0"), "day").where(links * usual_total >= usual_links * total * factor)
    return jumped.select("day", "anchor", "links", (F.col("links") / F.col("total")).alias("share"), (F.col("usual") / F.col("usual_total")).alias("usual_share"))
