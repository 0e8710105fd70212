"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``edges`` has long columns ``a`` and ``b``. Each pass hangs every node's
    larger neighbours, then its smaller ones, on the smallest neighbour; the
    number of passes grows with the logarithm of the graph, and each edge is a
    row of its own, so a node with very many edges is spread over tasks.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))

    def open_nodes(pairs: DataFrame) -> DataFrame:
        """Nodes with two smaller neighbours, or with smaller and larger ones."""
        ends = pairs.selectExpr("inline(array(named_struct('node', u, 'low', 1, 'high', 0), named_struct('node', v, 'low', 0, 'high', 1)))")
        return ends.groupBy("node").agg(F.sum("low").alias("low"), F.max("high").alias("high")).where("low > 1 or low = 1 and high = 1")

    current = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "edges")
    while True:
        if open_nodes(current).isEmpty():
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = current.union(current.select("v", "u")).toDF("u", "v")
        large = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "edges")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        current = stored(small, "edges")
