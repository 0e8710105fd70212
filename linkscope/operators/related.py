"""Domains that the same resource pages list, and pages that could list a domain too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.operators.links import external_link_array

#: Domains in a block of a page's list; a long list is paired block by block.
BLOCK = 64


def listed_domains(rich_pages: DataFrame) -> DataFrame:
    """Each distinct external domain that a resource page links to, over all its captures.

    ``rich_pages`` are page records with annotated links. Columns: source_url,
    source_domain, domain.
    """
    domains = F.array_distinct(F.transform(external_link_array(), lambda link: link["target_domain"]))
    return rich_pages.select("source_url", "source_domain", F.explode(domains).alias("domain")).distinct()


def related_domains(listed: DataFrame, k: int = 10, min_pages: int = 2) -> DataFrame:
    """For each domain, the ``k`` most similar ones by the pages that list them.

    Similarity is the number of pages that list both, divided by those that list
    either. Only pairs on ``min_pages`` pages or more count, so domains on fewer
    pages are left out before any pair is made. A page's list is cut into blocks,
    and each pair of blocks is a row of its own: however long the list, the pairs
    are spread over tasks, and counted in each task before they are shuffled.
    """
    frequent = listed.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    lists = listed.join(frequent, "domain").groupBy("source_url").agg(F.sort_array(F.collect_list("domain")).alias("list"))
    last = F.ceil(F.size("list") / BLOCK).cast("int") - 1
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("list", i * BLOCK + 1, F.lit(BLOCK)))
    first = lists.where(F.size("list") > 1).select("source_url", blocks.alias("blocks")).select("source_url", "blocks", F.posexplode("blocks").alias("i", "left"))
    cells = first.select("source_url", "i", "left", F.posexplode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("j", "right"))
    cells = cells.repartition("source_url", "i", "j")
    pairs = cells.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where("a < b")
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages)
    sizes = [frequent.select(F.col("domain").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab"]
    scored = pairs.join(sizes[0], "a").join(sizes[1], "b").withColumn("similarity", F.col("pages") / (F.col("n_a") + F.col("n_b") - F.col("pages")))
    both = scored.select(F.inline(F.array(*(
        F.struct(F.col(own).alias("domain"), F.col(other).alias("related_domain"), "pages", "similarity") for own, other in ("ab", "ba")))))
    best = Window.partitionBy("domain").orderBy(F.desc("similarity"), F.desc("pages"), "related_domain")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("domain", "rank", "related_domain", "pages", "similarity")


def link_prospects(listed: DataFrame, related: DataFrame, k: int = 20) -> DataFrame:
    """For each domain, the ``k`` pages that list most of its related domains, but neither
    list it nor belong to it. ``related`` is the result of :func:`related_domains`."""
    wanted = related.select(F.col("domain").alias("prospect"), F.col("related_domain").alias("domain"))
    matches = listed.join(wanted, "domain").where("source_domain != prospect").groupBy("prospect", "source_url").agg(F.count(F.lit(1)).alias("matches"))
    open_pages = matches.join(listed.select(F.col("domain").alias("prospect"), "source_url"), ["prospect", "source_url"], "left_anti")
    best = Window.partitionBy("prospect").orderBy(F.desc("matches"), "source_url")
    return open_pages.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("prospect").alias("domain"), "rank", "source_url", "matches")
