"""Hard negatives against a plain search, on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscope.llm import hard_negatives as H


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 40), (70, 130, 99), (0, 40, 40)])
@pytest.mark.parametrize("size", [9, 2**28])
def test_product_is_exact(shape, size):
    n, k, m = shape
    rng = np.random.default_rng(n)
    a, b = rng.integers(-size, size, (n, k)), rng.integers(-size, size, (k, m))
    assert (H.multiply(a, b) == a @ b).all()


def plain(rows, is_anchor):
    usable = {}
    for i, label, vector in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[i] = min(usable.get(i, row), row)
    out = []
    for a in filter(is_anchor, usable):
        label, v = usable[a]
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in usable.items()}
        best = sorted((i for i in usable if i != a and usable[i][0] == label), key=lambda i: (-score[i], i))[:5]
        for p in best:
            near = [i for i in usable if usable[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            near = sorted(near, key=lambda i: (-score[i], i))[:3]
            out += [(a, p, r, i, score[p], score[i]) for r, i in enumerate(near, 1)]
    return sorted(out)


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    """Also with ties, repeated ids, odd vectors, and several groups and tiles."""
    monkeypatch.setattr(H, "GROUP_BYTES", 4000)
    monkeypatch.setattr(H, "TILE", (7, 16))
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), [float(np.float32(x)) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    rows += [(i, i % 3, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0]) for i in range(300, 400)]  # equal vectors
    rows += rows[40:60] + [(10, 2, [9.0]), (400, 1, [1.0, 1.0]), (401, 1, []), (402, None, [1.0]), (None, 1, [1.0]), (403, 1, None),
                           (404, 1, [1.0, None]), (405, 2, [float("nan")]), (406, 2, [float("inf"), 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumns({"id": F.lit("x"), "rank": F.lit(0), "score": F.lit(0)})
    got = sorted(map(tuple, H.mine_hard_negatives(df, F.col("vec_id") % 9 == 0).collect()))
    assert got == plain(rows, lambda i: i % 9 == 0)
    assert len(got) > 100


def test_vectors_too_long_for_exact_scores_take_no_part(spark):
    rows = [(0, 1, [1.0]), (1, 1, [1e30]), (2, 1, [1.0]), (3, 2, [0.9])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    assert [r[:4] for r in H.mine_hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 2, 1, 3)]


def test_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert H.mine_hard_negatives(df, F.lit(True)).collect() == []
