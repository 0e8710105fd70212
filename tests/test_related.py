"""Related domains and link prospects on a long list of links, which is made up."""

from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from linkscope.operators import related as R


def test_long_lists_equal_plain_pair_counts(spark):
    rng = np.random.default_rng(4)
    lists = {f"http://p{i}/": {f"d{int(d):03}" for d in rng.integers(0, 300, 12)} for i in range(60)}
    lists["http://long/"] = {f"d{d:03}" for d in range(290)}
    lists["http://long2/"] = {f"d{d:03}" for d in range(100, 300)}
    listed = spark.createDataFrame([(p, "src", d) for p, ds in lists.items() for d in ds], "source_url string, source_domain string, domain string")
    sizes = Counter(d for ds in lists.values() for d in ds)
    both = Counter(pair for ds in lists.values() for pair in permutations(ds, 2))
    best = {}
    for (a, b), n in both.items():
        if n >= 2:
            best.setdefault(a, []).append((-n / (sizes[a] + sizes[b] - n), -n, b))
    want = {(a, i): b for a, found in best.items() for i, (*_, b) in enumerate(sorted(found)[:10], 1)}
    related = R.related_domains(listed)
    assert {(r.domain, r["rank"]): r.related_domain for r in related.collect()} == want

    prospects = R.link_prospects(listed, related, k=3).where("domain = 'd005'").orderBy("rank").collect()
    mine = {b for (a, _), b in want.items() if a == "d005"}
    open_pages = sorted((-len(ds & mine), p) for p, ds in lists.items() if ds & mine and "d005" not in ds)
    assert [(-r.matches, r.source_url) for r in prospects] == open_pages[:3]


def test_a_long_list_is_paired_in_blocks(spark):
    listed = spark.range(3000).select(F.explode(F.array(F.lit("http://a/"), F.lit("http://b/"))).alias("source_url"), F.lit("s").alias("source_domain"), F.format_string("d%04d", "id").alias("domain"))
    related = R.related_domains(listed, k=1)
    assert related.count() == 3000
    assert related.where("domain = 'd0000'").first().related_domain == "d0001"
