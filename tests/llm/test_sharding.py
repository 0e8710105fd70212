"""Balanced shards, on small made-up rows."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from linkscope.llm.sharding import assign_shards, pack


def shards_of(rows, shards):
    text = F.coalesce("text", F.lit(""))
    size = F.length(text) + 16
    kept = {"doc_id": F.col("doc_id"), "text": F.col("text"), "size": size}
    return assign_shards(rows, text, [size, F.size(F.split(text, " ")), F.lit(1)], shards, kept).collect()


def test_all_measures_are_balanced_and_hot_groups_spread(spark):
    """A third of the rows are copies of one text, which no single shard could hold."""
    rng = np.random.default_rng(3)
    texts = [" ".join(["ab" * int(rng.integers(1, 9))] * int(rng.lognormal(3, 1) + 1)) + f" {i}" for i in range(4000)]
    texts += ["copied text"] * 2000 + ["pair a", "pair b", "pair c"] * 5 + [None, "", "x" * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"key": F.lit("a"), "shard": F.lit(9), "m0": F.lit(0)}).repartition(4)
    got = shards_of(df, 8)
    assert sorted((r.doc_id, r.text) for r in got) == list(enumerate(texts))
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        homes[r.text or ""].add(r.shard)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {t for t, s in homes.items() if len(s) > 1} == {"copied text"}
    for measure in (lambda r: r.size, lambda r: len((r.text or "").split(" ")), lambda r: 1):
        sums = Counter()
        for r in got:
            sums[r.shard] += measure(r)
        assert max(sums.values()) < 1.03 * sum(sums.values()) / 8


def test_few_equal_and_no_rows(spark):
    few = spark.createDataFrame([(None, None), (None, None), (1, "a")], "doc_id long, text string")
    assert len(shards_of(few, 4)) == 3
    assert shards_of(few.where("false"), 4) == []


def test_a_vector_goes_where_most_is_lacking():
    assert pack(np.array([[4, 0], [0, 4], [3, 0], [0, 3], [1, 0], [0, 1]]), 2).tolist() == [0, 0, 1, 1, 1, 1]
