"""Which URLs to fetch: rules for sites, and a learned judgement for all others.

The judgement is that of gradient-boosted trees on the wording of the URL
alone, trained on the URLs that the rules decide.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The trees are trained on about so many URLs at most.
TRAINING_URLS = 20_000
#: Host endings share so many places in the table of their statistics.
SUFFIX_PLACES = 1024
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "dots", "suffix_share", "suffix_weight"]


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


SITE_RULES = [
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    def choose(rest: Column, rule: Rule) -> Column:
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        return F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(rest)

    by_length = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)))
    return reduce(choose, by_length, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _lexical(rows: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.split(url, "")

    def share_bits(char: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, char, F.lit("")))) / size
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    return rows.withColumns({
        "length": F.length(url).cast("double"),
        "depth": (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double"),
        "digits": (F.length(url) - F.length(F.translate(url, "0123456789", ""))) / size,
        "entropy": F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + share_bits(c)),
        "parameters": F.size(F.regexp_extract_all(url, F.lit(r"[?&][^=&#]+="), F.lit(0))).cast("double"),
        "dots": F.size(F.split("host", r"\.")).cast("double"),
        "place": F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_PLACES)).cast("int"),
    })


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Allow or block every URL.

    ``pages`` has page_id and url; other columns are ignored. ``rules`` is a
    short list. Returns a row per input row: page_id, host, path, rule (the
    longest that fits, as host and path, else null) and verdict. Where no rule
    fits, also for null URLs and those without ``://``, the trees decide; if the
    rules decide no URL, or all alike, that verdict or ``allow`` is given.
    """
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    ruled = _lexical(ruled.withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules)))
    labelled = ruled.where("ruled is not null").withColumn("label", (F.col("ruled.verdict") == "block").cast("double"))

    # At most SUFFIX_PLACES rows, so every task may have them all.
    suffixes = labelled.groupBy("place").agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    if not total.n or total.blocked in (0, total.n):
        verdict = "block" if total.n and total.blocked else "allow"
        return ruled.select("page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", F.lit(verdict)).alias("verdict"))
    mean = total.blocked / total.n
    table = suffixes.select("place", ((F.col("blocked") + 10 * mean) / (F.col("n") + 10)).alias("suffix_share"), F.log1p("n").alias("suffix_weight"))

    def vectors(rows: DataFrame) -> DataFrame:
        joined = rows.join(F.broadcast(table), "place", "left").na.fill({"suffix_share": mean, "suffix_weight": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)

    share = min(1.0, TRAINING_URLS / total.n)
    sample = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000))
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=1)
    model = trees.fit(vectors(sample).select("label", "features"))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(vectors(ruled)).select("page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every URL of ``pages`` by the site rules and what they teach."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), SITE_RULES)
