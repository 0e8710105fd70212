"""When links were seen on their pages, over repeated captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.operators.links import external_link_array


def page_captures(annotated: DataFrame) -> DataFrame:
    """source_url, warc_date and the distinct external URLs (``urls``) of each page record."""
    urls = F.array_distinct(F.transform(external_link_array(), lambda link: link["url"]))
    return annotated.select("source_url", "warc_date", urls.alias("urls"))


def backlink_history(captures: DataFrame) -> DataFrame:
    """When each external link was first and last seen on its page, and when it was gone.

    ``captures`` is a stored result of :func:`page_captures`, since it is read twice.
    Records of a page with one capture time are one capture. ``lost_at`` is the
    page's next capture after the link was last seen, null where there is none yet;
    ``captures`` counts those that hold the link.
    """
    held = captures.select("source_url", F.explode("urls").alias("url"), "warc_date").distinct()
    history = held.groupBy("source_url", "url").agg(
        F.min("warc_date").alias("first_seen"), F.max("warc_date").alias("last_seen"), F.count(F.lit(1)).alias("captures"))
    times = captures.select("source_url", F.col("warc_date").alias("last_seen")).distinct()
    following = times.withColumn("lost_at", F.lead("last_seen").over(Window.partitionBy("source_url").orderBy("last_seen")))
    return history.join(following, ["source_url", "last_seen"]).select("source_url", "url", "first_seen", "last_seen", "lost_at", "captures")
