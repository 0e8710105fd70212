"""Anchor-text aggregations.

All counts are 64-bit and exact. Grouping uses Spark's hash aggregation with
map-side partial aggregation, so a dominant anchor or host is collapsed to one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions.anchors import normalize_anchor
from linkscope.operators.links import external_link_array


def external_anchors(annotated: DataFrame) -> DataFrame:
    """One row per external link with text: ``segment_id, host, target_host, target_domain, anchor``."""
    return annotated.select(
        "segment_id", "host", F.explode(external_link_array(require_text=True)).alias("l")
    ).select(
        "segment_id",
        "host",
        F.col("l")["target_host"].alias("target_host"),
        F.col("l")["target_domain"].alias("target_domain"),
        normalize_anchor(F.col("l")["text"]).alias("anchor"),
    )


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Number of rows per key combination, as ``count`` (bigint)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def anchor_counts(anchors: DataFrame, by_segment: bool = False) -> DataFrame:
    keys = ("segment_id", "anchor") if by_segment else ("anchor",)
    return count_by(anchors, *keys)


def host_anchor_counts(anchors: DataFrame, by_segment: bool = False) -> DataFrame:
    keys = ("segment_id", "host", "anchor") if by_segment else ("host", "anchor")
    return count_by(anchors, *keys)


def apply_threshold(counts: DataFrame, threshold: int | None = None) -> DataFrame:
    """Keep counts strictly above ``threshold``; ``None`` or ``-1`` keeps every row.

    Apply it to final totals only: thresholding partial sums that are merged
    later would make the result depend on how the input is split.
    """
    if threshold is None or threshold == -1:
        return counts
    return counts.filter(F.col("count") > F.lit(threshold))


def host_presence(host_counts: DataFrame) -> DataFrame:
    """One ``(anchor, 1)`` row per distinct (host, anchor) pair, host dropped."""
    return host_counts.select("host", "anchor").distinct().select(
        "anchor", F.lit(1).cast("bigint").alias("count")
    )


def anchor_host_counts(host_counts: DataFrame) -> DataFrame:
    """Number of distinct hosts per anchor.

    Counts the distinct (host, anchor) pairs per anchor; ``host_counts`` is
    already unique on (host, anchor) when it comes from
    :func:`host_anchor_counts`, otherwise it is de-duplicated first.
    """
    pairs = host_counts.select("host", "anchor").distinct()
    return count_by(pairs, "anchor")


def merge_counts(counts: DataFrame, keys: tuple[str, ...] = ("anchor",)) -> DataFrame:
    """Sum stored counts per key in 64-bit arithmetic."""
    return counts.groupBy(*keys).agg(F.sum(F.col("count").cast("bigint")).alias("count"))


def top_anchors(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most used anchors, ties broken by anchor bytes; ``rank`` is 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so no full sort happens.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("anchor").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("anchor").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "anchor", "count"
    )


def target_anchor_counts(anchors: DataFrame, target: str = "target_domain") -> DataFrame:
    """Links and distinct source hosts per anchor and ``target`` (a domain or host column)."""
    per_host = anchors.groupBy(target, "anchor", "host").agg(
        F.count(F.lit(1)).alias("links")
    )
    return per_host.groupBy(target, "anchor").agg(
        F.sum("links").alias("links"), F.count(F.lit(1)).alias("hosts")
    )


def target_word_hosts(anchors: DataFrame) -> DataFrame:
    """Distinct source hosts that link to each target domain with an anchor holding each word."""
    words = anchors.select("target_domain", "host", F.explode(F.split("anchor", " ")).alias("word"))
    return words.where("word != ''").distinct().groupBy("target_domain", "word").agg(F.count(F.lit(1)).alias("hosts"))


def characteristic_words(word_hosts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that most tell each target domain from the others.

    ``word_hosts`` is a stored result of :func:`target_word_hosts`, since it is
    read several times. A word scores its hosts times the logarithm of how rare
    it is among the domains. Spark keeps the best ``k`` rows of each domain in
    every task before it moves them.
    """
    domains = word_hosts.agg(F.count_distinct("target_domain")).first()[0]
    spread = word_hosts.groupBy("word").agg(F.count(F.lit(1)).alias("domains"))
    score = F.round(F.col("hosts") * F.log(F.lit(float(domains)) / F.col("domains")), 9)
    best = Window.partitionBy("target_domain").orderBy(F.col("score").desc(), "word")
    scored = word_hosts.join(spread, "word").withColumn("score", score)
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("target_domain", F.col("rank").cast("int").alias("rank"), "word", "hosts", "score")


def paired_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """The totals of each anchor in two crawls, null where it is absent."""
    both = old.withColumnRenamed("count", "old_count").join(new.withColumnRenamed("count", "new_count"), "anchor", "full")
    return both.select("anchor", "old_count", "new_count")


def anchor_changes(pairs: DataFrame) -> DataFrame:
    """Whether each anchor is new, gone, or has a greater or smaller share of all links.

    ``pairs`` is a stored result of :func:`paired_counts`, since it is read twice.
    """
    totals = pairs.agg(F.sum("old_count"), F.sum("new_count")).first()
    old, new = (F.coalesce(F.try_divide(F.col(c), F.lit(t).cast("bigint")), F.lit(0.0))
                for c, t in zip(("old_count", "new_count"), totals))
    change = (F.when(F.col("old_count").isNull(), "new").when(F.col("new_count").isNull(), "gone")
              .when(new > old, "up").when(new < old, "down").otherwise("same"))
    return pairs.select("anchor", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("old_count", "new_count")),
                        old.alias("old_share"), new.alias("new_share"), change.alias("change"))


def approx_anchor_host_counts(anchors: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct source hosts per anchor.

    One shuffle instead of two: each task keeps a fixed-size sketch per anchor
    and the sketches are merged after the exchange. With ``rsd=0.02`` the
    estimate is within 5% for the large majority of anchors; small counts are
    near exact.
    """
    return anchors.groupBy("anchor").agg(
        F.greatest(F.approx_count_distinct("host", rsd), F.lit(1)).cast("bigint").alias("hosts_est")
    )


def heavy_anchors(counts: DataFrame, phi: float = 0.001) -> DataFrame:
    """Anchors carrying at least ``phi`` of all counted links.

    The total is one global sum brought back as a single number; the filter
    then runs on the distributed counts, so no anchor list is ever collected.
    ``counts`` is a stored result of :func:`anchor_counts`, since it is read twice.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(F.col("count") >= F.lit(phi * total)).select(
        "anchor", F.col("count").alias("count_est")
    )
