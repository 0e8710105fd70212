"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of each tree are its leaves, in order. Every node is labelled with the
interval of leaves that it covers, so a node's parent is the one of the next
level whose interval contains it, and its siblings are what the parent covers
besides. The trees' top nodes are the leaves of one more tree.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.numbering import numbered
from linkscope.llm.scratch import stored

#: Nodes under one parent.
FANOUT = 8


def digest_of(values: list[Column]) -> Column:
    """SHA-256, in hexadecimal, of values in order: ``-`` for a null, else the
    length of its UTF-8 text, a colon and the text, so that no two rows run together."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _bucket(level: int) -> Column:
    """Which interval of ``level`` contains the node: equal for all nodes under one parent."""
    return F.floor(F.col("first") / FANOUT**level).alias("bucket")


class _Trees(NamedTuple):
    """``levels[k]`` has a row for each node k steps above the leaves: tree, first and
    last leaf covered, total leaves of the tree, digest, and the nodes below it."""

    levels: list[DataFrame]

    @classmethod
    def over(cls, leaves: DataFrame) -> _Trees:
        """``leaves`` has tree, place, total and digest."""
        most = leaves.agg(F.max("total")).first()[0] or 1
        none = F.lit(None).cast("array<struct<first:long,last:long,digest:string>>")
        levels = [leaves.select("tree", F.col("place").alias("first"), F.col("place").alias("last"), "total", "digest", none.alias("below"))]
        while FANOUT ** (len(levels) - 1) < most:
            level = len(levels)
            below = F.sort_array(F.collect_list(F.struct("first", "last", "digest"))).alias("below")
            nodes = levels[-1].where(F.col("total") > FANOUT ** (level - 1)).groupBy("tree", _bucket(level)).agg(
                F.min("first").alias("first"), F.max("last").alias("last"), F.max("total").alias("total"), below)
            levels.append(stored(nodes.select("tree", "first", "last", "total", F.sha2(_joined(F.col("below")), 256).alias("digest"), "below"), "nodes"))
        return cls(levels)

    def tops(self) -> DataFrame:
        """The node of each tree that covers all of it."""
        found = [nodes.where(F.col("total") <= FANOUT**k).select("tree", "digest") for k, nodes in enumerate(self.levels)]
        top = found[0]
        for more in found[1:]:
            top = top.union(more)
        return top

    def proofs(self, above: DataFrame) -> DataFrame:
        """For each parent of leaves, and each tree of one leaf, what ``above`` (tree, top,
        path) says of its tree, with the path made longer down to it."""
        known = None
        for level in range(len(self.levels) - 1, 0, -1):
            nodes = self.levels[level]
            tops = nodes.where(F.col("total") <= FANOUT**level).join(above, "tree").select("tree", _bucket(level), "below", "top", "path")
            if known is None:
                known = tops
            else:
                inner = nodes.where(F.col("total") > FANOUT**level).withColumn("bucket", _bucket(level + 1))
                known = with_siblings(inner, known).select("tree", _bucket(level), F.col("own_below").alias("below"), "top", "path").union(tops)
        return known


def with_siblings(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Attach to each of ``nodes`` its parent's path, led by the node's own siblings."""
    below, first = F.col("below"), F.col("first")
    siblings = F.struct(_joined(F.filter(below, lambda n: n["last"] < first)).alias("left"), _joined(F.filter(below, lambda n: n["first"] > first)).alias("right"))
    return nodes.withColumnRenamed("below", "own_below").join(parents, ["tree", "bucket"]).withColumn("path", F.concat(F.array(siblings), "path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


_PATH = "array<struct<left:string,right:string>>"


def dataset_manifest(rows: DataFrame, fields: list[str], tree: str, order: str, keep: Mapping[str, Column]) -> DataFrame:
    """A leaf for each row, the roots above it, and the siblings that prove it.

    A leaf is the digest of the row's ``fields``. Rows equal in ``tree`` form one
    tree, their leaves in ascending order of the column ``order``; nulls come
    first in both, and ties go by the leaf. Repeated rows are leaves of their own.

    Returns the columns of ``keep`` (name to expression), leaf, subroot (the top
    of the row's tree), root, and path: for each level the digests to the left
    and to the right, joined. ``folded(leaf, path)`` gives the root again if
    neither has changed. A table without rows has no root.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = stored(rows.select(named.alias("tree"), F.col(order).alias("key"), digest_of([F.col(f) for f in fields]).alias("digest"),
                              F.struct(*(c.alias(n) for n, c in keep.items())).alias("row")), "leaves")
    leaves = numbered(rows.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest"), "tree")
    trees = _Trees.over(leaves)
    tops = trees.tops().select(F.lit("").alias("all"), "tree", "digest")
    crowns = stored(numbered(tops.repartitionByRange("tree").sortWithinPartitions("tree"), "all").select(
        F.col("all").alias("tree"), "place", "total", "digest", F.col("tree").alias("name")), "subroots")
    crown = _Trees.over(crowns)
    root = crown.tops().first()
    top = F.lit(root.digest if root else None)
    start = rows.sparkSession.range(1).select(F.lit("").alias("tree"), F.lit("").alias("top"), F.array().cast(_PATH).alias("path"))
    above = _leaf_paths(crown, crowns, start).select(F.col("name").alias("tree"), F.col("digest").alias("top"), "path")
    return _leaf_paths(trees, leaves, above).select("row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), top.alias("root"), "path")


def _leaf_paths(trees: _Trees, leaves: DataFrame, above: DataFrame) -> DataFrame:
    """``leaves`` with top and path, as :meth:`_Trees.proofs` gives them for their parents."""
    alone = leaves.where("total = 1").join(above, "tree")
    parents = trees.proofs(above)
    if parents is None:
        return alone
    children = leaves.where("total > 1").withColumns({"first": F.col("place"), "below": F.lit(None), "bucket": F.floor(F.col("place") / FANOUT)})
    return with_siblings(children, parents).select(alone.columns).union(alone)
