"""The dataset manifest against a plain Merkle tree, on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from linkscope.llm.manifest import dataset_manifest, folded, proof_digest

FIELDS = ["doc_id", "source", "lang", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if v is None else str(v) for v in row]
    return h(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def climb(digests):
    """The top of a tree, and each leaf's path of siblings to it."""
    nodes = [(d, [i]) for i, d in enumerate(digests)]
    paths = [[] for _ in digests]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            for j, (_, under) in enumerate(run):
                for k in under:
                    paths[k].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1:])))
            above.append((h(*(d for d, _ in run)), [k for _, under in run for k in under]))
        nodes = above
    return nodes[0][0], paths


def plain(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    tops = {t: climb([d for *_, d in sorted(trees[t])]) for t in names}
    root, crown = climb([tops[t][0] for t in names])
    out = []
    for t, above in zip(names, crown):
        for (has_id, doc_id, digest), path in zip(sorted(trees[t]), tops[t][1]):
            out.append((doc_id if has_id else None, digest, tops[t][0], root, path + above))
    return sorted(out, key=repr)


def rows_of(sizes):
    rows = [(i * 7 % 1000, f"s{i % 3}" if i % 5 else None, t, f"text {i} ünï") for t, n in sizes.items() for i in range(n)]
    return [r[:3] + (None,) if i % 17 == 0 else r for i, r in enumerate(rows)]


@pytest.mark.parametrize("sizes", [
    {"en": 530, "de": 64, "fr": 65, "": 1, None: 9, "zh": 8},
    {"en": 1}, {f"l{i:02}": 1 + i % 2 for i in range(20)},
], ids=["mixed", "one row", "many trees"])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    rows += rows[:2] + [(None, None, "en", ""), (None, None, "en", "")] if len(rows) > 100 else []
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").withColumns({"tree": F.lit(1), "path": F.lit(2), "place": F.lit(3)})
    got = dataset_manifest(df.repartition(5), FIELDS, "lang", "doc_id", {"doc_id": F.col("doc_id")})
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [(s.left, s.right) for s in r.path]) for r in got.collect()]
    assert sorted(found, key=repr) == plain(rows)


def test_a_changed_row_gives_another_root(spark):
    rows = rows_of({"en": 70, "de": 3})
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    kept = {"doc_id": F.col("doc_id"), "claimed": F.when(F.col("doc_id") == 14, F.sha2(F.lit("other"), 256))}
    got = dataset_manifest(df, FIELDS, "lang", "doc_id", kept)
    got = got.select("doc_id", "root", folded(F.coalesce("claimed", "leaf"), F.col("path")).alias("again"), proof_digest(F.col("path")).alias("proof"), "path").collect()
    assert {r.doc_id for r in got if r.again != r.root} == {14}
    assert all(r.proof == h(*(s.left + s.right for s in r.path)) for r in got)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, source string, lang string, text string")
    assert dataset_manifest(df, FIELDS, "lang", "doc_id", {"doc_id": F.col("doc_id")}).collect() == []
