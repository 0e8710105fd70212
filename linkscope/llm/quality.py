"""Document quality from the text and from the site it comes from.

A logistic model of words and text shape gives each document a chance of being
good. Each site, and each section of a site, has a posterior share of good
documents; one with few documents is drawn toward the level above it, by a
strength estimated from how much sites differ. The two are combined as odds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.scratch import stored

#: The text model is fitted on about so many labelled documents at most.
TRAINING_DOCUMENTS = 20_000
#: The traits that tell good from bad best, at most so many, are what it weighs.
MOST_TRAITS = 4096
#: How many standard errors its shares among the two must be apart.
LEAST_SIGNAL = 4.0
_SURE = 1e-6


def _traits(text: Column) -> Column:
    """The distinct words of a text, the starts of longer ones, which inflected
    forms share, and marks for its shape: symbols, capitals, repetition."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.lower(text), r"[^\p{L}]+")

    def mark(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"#{name}:"), F.floor(value).cast("string"))

    length = F.log2(F.size(words))
    varied = F.size(F.array_distinct(words)) / F.size(words)
    distinct = F.array_distinct(words)
    starts = F.transform(F.filter(distinct, lambda w: F.length(w) > 5), lambda w: F.concat(F.substring(w, 1, 4), F.lit("-")))
    return F.concat(distinct, F.array_distinct(starts), F.array(
        mark("symbols", 20 * F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")) / size),
        mark("capitals", 10 * F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / size),
        F.concat(mark("varied", 10 * varied), mark("length", length / 2)),
        mark("length", length)))


class TextModel(NamedTuple):
    """Finds the telling traits of a text and weighs them."""

    traits: CountVectorizerModel
    weights: LogisticRegressionModel

    def evidence(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the chance that each text is good, by its wording alone."""
        found = self.traits.transform(rows.withColumn("traits", _traits(F.col("text"))))
        chance = vector_to_array(F.col("probability")).getItem(1)
        return self.weights.transform(found).withColumn("evidence", F.least(F.greatest(chance, F.lit(_SURE)), F.lit(1 - _SURE))).drop(
            "traits", "features", "rawPrediction", "probability", "prediction")


def _telling_traits(rows: DataFrame, good: int, bad: int) -> list[str]:
    """The traits whose share among good documents differs most surely from that among bad ones."""
    n = rows.select("good", F.explode("traits").alias("trait")).groupBy("trait").agg(F.sum("good").alias("g"), F.sum(1 - F.col("good")).alias("b"))
    share = (F.col("g") + F.col("b")) / (good + bad)
    signal = F.abs(F.col("g") / good - F.col("b") / bad) / F.sqrt(share * (1 - share) * (1 / good + 1 / bad))
    n = n.where(F.col("g") + F.col("b") < good + bad)  # what all have tells nothing
    return [r.trait for r in n.select("trait", signal.alias("signal")).where(F.col("signal") >= LEAST_SIGNAL).orderBy(F.desc("signal"), "trait").limit(MOST_TRAITS).collect()]


def fit_text_model(docs: DataFrame, labels: DataFrame) -> TextModel | None:
    """Fit the text model on documents labelled good or bad.

    ``labels`` has doc_id and good (0 or 1). At most about
    ``TRAINING_DOCUMENTS`` labelled documents are used, chosen by a hash of the
    doc_id. Returns None unless there are labels of both kinds and traits that
    tell them apart.
    """
    labels = labels.where("doc_id is not null and good is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("good").cast("double").alias("good"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample's size is bounded, so every task may have it whole.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")
    rows = stored(rows.select("good", _traits(F.col("text")).alias("traits")), "training")
    sizes = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    traits = _telling_traits(rows, sizes[1.0], sizes[0.0]) if len(sizes) == 2 else []
    if not traits:
        return None
    finder = CountVectorizerModel.from_vocabulary(traits, inputCol="traits", outputCol="features").setBinary(True)
    found = finder.transform(rows).select("good", "features")
    return TextModel(finder, LogisticRegression(labelCol="good", featuresCol="features", regParam=0.001, maxIter=50).fit(found))


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge_documents(docs: DataFrame, model: TextModel | None, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` with two more columns: quality (0 to 1) and keep (quality of 0.5 or more).

    ``docs`` has text and the columns named by ``host`` and ``path``, a section
    of the host; rows without a host or path share one. Any columns of ``docs``
    named quality or keep are replaced. A null text is judged as an empty one.
    Without a model every document has quality 1.
    """
    docs = docs.drop("quality", "keep")
    if model is None:
        return docs.withColumns({"quality": F.lit(1.0), "keep": F.lit(True)})
    own = docs.columns
    site = F.struct(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((host, "host"), (path, "path"))))

    named = docs.select(F.struct(*own).alias("row"), "text", site.alias("site"))
    sections = stored(model.evidence(named.select("text", "site")).groupBy("site.host", "site.path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")), "sections")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    overall = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good"), F.sum(F.pow(F.col("host_good"), 2) / F.col("host_n")).alias("squares"), F.count("*").alias("hosts")).first()
    if not overall.n:
        return docs.withColumns({"quality": F.lit(1.0), "keep": F.lit(True)})
    mean = min(max(overall.good / overall.n, _SURE), 1 - _SURE)
    spread = max(overall.squares / overall.n - mean**2 - mean * (1 - mean) * overall.hosts / overall.n, 1e-4)
    strength = max(mean * (1 - mean) / spread - 1, 1.0)
    # A document's own evidence counts once: what is known of its site leaves it out.
    own_evidence = F.col("evidence")
    host_share = (F.greatest(F.col("host_good") - own_evidence, F.lit(0.0)) + strength * mean) / (F.col("host_n") - 1 + strength)
    share = (F.greatest(F.col("good") - own_evidence, F.lit(0.0)) + strength * host_share) / (F.col("n") - 1 + strength)
    sites = sections.join(hosts, "host").select(F.struct("host", "path").alias("site"), "n", "good", "host_n", "host_good")
    judged = model.evidence(named).join(sites, "site", "left")
    quality = 1 / (1 + F.exp(F.log(F.lit(mean / (1 - mean))) - _odds(own_evidence) - _odds(share)))
    return judged.select("row.*", quality.alias("quality")).withColumn("keep", F.col("quality") >= 0.5)


def good_labels(labels: DataFrame) -> DataFrame:
    """A document is good if it is labelled as of quality and not as toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judge all ``documents`` with a model fitted on their ``labels``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_text_model(docs, good_labels(spark.read.parquet(f"{tables}/labels.parquet")))
    return judge_documents(docs.select("doc_id", "text", "source", "lang"), model).select("doc_id", "quality", "keep")
