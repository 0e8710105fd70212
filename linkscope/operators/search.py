"""Search for sites by the words that others use when they link to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def anchor_index(anchors: DataFrame) -> DataFrame:
    """How often each word stands in the anchors of links to each target domain.

    An anchor counts once for each source host that uses it. Returns word,
    target_domain, tf (the word's occurrences) and length (the domain's words).
    """
    texts = anchors.select("target_domain", "host", "anchor").distinct()
    words = texts.select("target_domain", F.explode(F.split("anchor", " ")).alias("word")).where("word != ''")
    counted = words.groupBy("target_domain", "word").agg(F.count(F.lit(1)).alias("tf"))
    lengths = counted.groupBy("target_domain").agg(F.sum("tf").alias("length"))
    return counted.join(lengths, "target_domain").select("word", "target_domain", "tf", "length")


def search_index(index: DataFrame, phrases: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` best target domains for each of ``phrases`` (column phrase), ranked by BM25.

    ``index`` is a stored result of :func:`anchor_index`. A phrase matches domains
    that have any of its words; a phrase without a match has no rows. Ties go to the
    first domain in byte order.
    """
    wanted = phrases.where("phrase is not null").select("phrase", F.explode(F.array_distinct(F.split("phrase", " "))).alias("word")).distinct()
    sites, words = index.agg(F.count_distinct("target_domain"), F.sum("tf")).first()
    mean = (words or 0) / max(sites, 1)
    # Only the phrases' own words leave the index.
    postings = index.join(wanted.select("word").distinct(), "word", "left_semi")
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (sites - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = (k1 + 1) * F.col("tf") / (F.col("tf") + k1 * (1 - b) + k1 * b * F.col("length") / F.lit(mean))
    scored = postings.join(spread, "word").select("word", "target_domain", (rarity * weight).alias("part"))
    scores = scored.join(wanted, "word").groupBy("phrase", "target_domain").agg(F.round(F.sum("part"), 9).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "target_domain")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("phrase", "rank", "target_domain", "score")
