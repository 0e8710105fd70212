"""Balanced shards: bytes, tokens and rows are spread evenly at the same time.

Rows of equal text are one group, and each group is a vector of its measures.
Large groups are packed one by one, small ones in pools of like rows, so that
a bounded number of vectors stands for any number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.numbering import numbered
from linkscope.llm.scratch import stored

#: A group with more than this part of a shard, in any measure, is packed by itself.
LARGE = 1 / 64
#: Pools for the small groups of each size class; a class holds sizes up to twice its smallest.
POOLS = 512


def pack(vectors: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each vector. The largest come first; each goes where its dot
    product with what the bin still lacks to an equal share is highest."""
    total = vectors.sum(axis=0)
    parts = vectors / np.where(total > 0, total, 1)
    lacking = np.full((bins, parts.shape[1]), 1 / bins)
    where = np.zeros(len(parts), np.int64)
    for i in np.argsort(-parts.max(axis=1), kind="stable"):
        where[i] = (lacking @ parts[i]).argmax()
        lacking[where[i]] -= parts[i]
    return where


def assign_shards(rows: DataFrame, group: Column, measures: list[Column], shards: int, keep: Mapping[str, Column]) -> DataFrame:
    """Put ``rows`` into ``shards`` shards, with equal sums of each of ``measures``.

    Returns the columns of ``keep`` (name to expression), ``shard`` (from 0)
    and ``slot``, the row's place in its shard, from 0 without gaps. ``measures``
    are not negative; a null one counts as 0, and the first one sorts small
    groups into size classes. Rows equal in ``group`` share a shard; only a group
    that is larger than a shard in some measure is spread, in pieces of about
    half a shard. Rows with a null group are a group too. Repeated rows each
    have a slot. With few rows, shards are as equal as whole groups allow.
    """
    spark = rows.sparkSession
    names = [f"m{i}" for i in range(len(measures))]
    amounts = [F.coalesce(m.cast("double"), F.lit(0.0)).alias(n) for m, n in zip(measures, names)]
    rows = stored(rows.select(F.struct(*(c.alias(n) for n, c in keep.items())).alias("row"), F.xxhash64(group).alias("key"),
                              F.monotonically_increasing_id().alias("id"), *amounts), "measured")
    sums = [F.sum(n).alias(n) for n in names]
    total = rows.agg(*sums).first()
    if total[0] is None:
        return rows.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    # In shards: 1 is all that one shard should hold. The parts of all groups add
    # up to ``shards`` for each measure, which bounds how many of them are large.
    part = F.greatest(*(F.col(n) * (shards / (t or 1)) for n, t in zip(names, total)), F.lit(0.0))
    pieces = F.when(part > 1, F.ceil(2 * part)).otherwise(1).alias("pieces")
    large = rows.groupBy("key").agg(*sums).where(part > LARGE).select("key", pieces)
    size_class = F.floor(F.log2(F.col("m0") + 1))
    crate = F.when(F.col("pieces").isNull(), F.xxhash64(size_class, F.pmod("key", F.lit(POOLS)))).otherwise(F.xxhash64("key", F.pmod(F.xxhash64("id"), "pieces")))
    crated = rows.join(F.broadcast(large), "key", "left").withColumn("crate", crate)
    crates = crated.groupBy("crate").agg(*sums).orderBy("crate").collect()
    where = pack(np.array([r[1:] for r in crates]), shards)
    placed = spark.createDataFrame([(r.crate, int(s)) for r, s in zip(crates, where)], "crate long, shard int")
    return numbered(crated.join(F.broadcast(placed), "crate").select("row", "shard").sortWithinPartitions("shard"), "shard").select(
        "row.*", "shard", F.col("place").alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` in 40 shards of equal bytes, words and rows."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 16
    words = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    kept = {"doc_id": F.col("doc_id"), "size": size, "text_crc32": F.crc32(text.cast("binary"))}
    return assign_shards(docs, text, [size, words, F.lit(1)], 40, kept).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
