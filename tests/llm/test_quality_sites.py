"""Site posteriors against a plain version of them, with text evidence given by hand."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkscope.llm.quality import judge_documents


class Given:
    """Stands for the text model: each text is its own evidence."""

    def evidence(self, rows):
        return rows.withColumn("evidence", F.col("text").cast("double"))


def plain(rows):
    """Quality of each (evidence, host, path)."""
    hosts, paths = defaultdict(list), defaultdict(list)
    for e, host, path in rows:
        hosts[host].append(e)
        paths[host, path].append(e)
    n = len(rows)
    mean = sum(e for e, *_ in rows) / n
    squares = sum(sum(es) ** 2 / len(es) for es in hosts.values())
    spread = max(squares / n - mean**2 - mean * (1 - mean) * len(hosts) / n, 1e-4)
    strength = max(mean * (1 - mean) / spread - 1, 1.0)

    def odds(p):
        return math.log(p / (1 - p))

    for e, host, path in rows:
        of_host, of_path = hosts[host], paths[host, path]
        share = (sum(of_host) - e + strength * mean) / (len(of_host) - 1 + strength)
        share = (sum(of_path) - e + strength * share) / (len(of_path) - 1 + strength)
        yield 1 / (1 + math.exp(odds(mean) - odds(e) - odds(share)))


def test_posteriors_of_several_sites(spark):
    rows = [(0.9, "a", "en")] * 30 + [(0.8, "a", "de")] * 4 + [(0.2, "b", "en")] * 20 + [(0.6, "b", "fr"), (0.6, "lone", "en"), (0.4, "lone2", "en")]
    df = spark.createDataFrame([(i, str(e), h, p) for i, (e, h, p) in enumerate(rows)], "doc_id long, text string, source string, lang string")
    got = {r.doc_id: (r.quality, r.keep) for r in judge_documents(df, Given()).collect()}
    for i, want in enumerate(plain(rows)):
        assert got[i] == (pytest.approx(want, abs=1e-9), want >= 0.5)


def test_a_lone_document_is_judged_by_its_text(spark):
    """Though most others are better, nothing else is known of its site."""
    rows = [(str(e), s, "en") for e, s in [(0.6, "lone")] + [(0.9, f"s{i}") for i in range(40)]]
    judged = judge_documents(spark.createDataFrame(rows, "text string, source string, lang string"), Given())
    lone = judged.where("source = 'lone'").first()
    assert lone.keep and lone.quality == pytest.approx(0.6, abs=1e-6)
