"""Links between texts whose word shingles overlap, by a grouped prefix join.

Two texts with Jaccard similarity of at least ``percent`` / 100 share some of the
first shingles of each, in any fixed order of all shingles. Texts with equal
shingle sets are one class; classes with the same first shingles and the same
size form a group. Groups that share enough such shingles, and whose sizes and
positions allow the overlap, are paired, then expanded to their members, whose
whole sets are compared. One shared shingle is never enough, save for the
shortest texts: the more texts there are, the more of them share one by chance.

A large family of near copies would give a pair for every two of its members.
So each shingle's groups are first compared with one of them only, the group in
which that shingle comes earliest. What this links is already one component,
and only pairs across components are compared after it. The first comparison
may leave out any pair; the second one finds every link that is still missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.components import connected_components
from linkscope.llm.hashing import mix, shingle_sets
from linkscope.llm.scratch import stored

#: Shingles are counted in so many buckets; the counts only set their order.
ORDER_BUCKETS = 1 << 20
_PART = 1 << 12


def bucket_counts(rows: DataFrame, buckets_of: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """How many of the hashes that ``buckets_of`` finds in all rows fall in each
    bucket; always 4 MB, whatever the number of rows."""
    def parts(total: np.ndarray, numbers: list[int]) -> pa.RecordBatch:
        counts = np.minimum(total, 2**32 - 1).astype(np.uint32).reshape(-1, _PART)
        return pa.record_batch([pa.array(numbers, pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], ["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ORDER_BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount((buckets_of(batch) % np.uint64(ORDER_BUCKETS)).astype(np.int64), minlength=ORDER_BUCKETS)
        if total.any():
            yield parts(total, list(range(ORDER_BUCKETS // _PART)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        for part, counts in total.items():
            yield parts(counts, [part])

    schema = "part int, counts binary"
    result = np.zeros(ORDER_BUCKETS, np.uint64)
    for part, counts in rows.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        result[part * _PART:(part + 1) * _PART] = np.frombuffer(counts, np.uint32)
    return result


def shingle_frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold a shingle of each bucket, over all rows of the one text column."""
    return bucket_counts(texts, lambda batch: np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0), words)]))


def _id_hashes(ids: pa.Array) -> np.ndarray:
    return mix(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


def _least_shared(n):
    """How many of their first shingles two similar sets must share, if the smaller
    one's size is ``n`` (a number or a column). Each one asked for makes what counts
    as first longer by one."""
    return 2 + n // 100 if isinstance(n, int) else 2 + F.floor(n / 100)


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, and its first shingles."""
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs.select("text"), words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequency.value
        for batch in batches:
            sizes, low, high, first = [], [], [], []
            for h in shingle_sets(batch.column(1), words):
                n = len(h)
                rank = np.minimum(counts[h % np.uint64(ORDER_BUCKETS)], 2**24 - 1) << np.uint64(40) | h >> np.uint64(24)
                keep = n - -(-percent * n // 100) + _least_shared(n) if n else 0
                sizes.append(n)
                low.append(h.sum(dtype=np.uint64))
                high.append(((h ^ h >> np.uint64(29)) * np.uint64(0x9FB21C651E98DF25)).sum(dtype=np.uint64))
                first.append(h[np.argsort(rank, kind="stable")[:keep]].view(np.int64))
            cuts = np.cumsum([0, *map(len, first)])
            yield pa.record_batch([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *first]))),
            ], ["doc_id", "n", "low", "high", "first"])

    return docs.mapInArrow(sign, "doc_id long, n long, low long, high long, first array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose whole shingle sets overlap enough.

    Texts travel to their partners, as they compress to less than half of their
    shingle hashes.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(likely.value[_id_hashes(batch.column(0)) % np.uint64(ORDER_BUCKETS)]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words)):
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs.distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    # Most documents have no partner; a table of the others' hashed ids, of fixed
    # size, leaves them out before the join.
    likely = docs.sparkSession.sparkContext.broadcast(bucket_counts(wanted, lambda batch: _id_hashes(batch.column(0))) > 0)
    texts = docs.where("doc_id is not null").mapInArrow(gather, "doc_id long, text string")
    sides = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return sides.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _possible(n: Column, at: Column, m: Column, there: Column, percent: int) -> Column:
    """Whether a shingle with these positions in sets of sizes n and m can be among
    the first :func:`_least_shared` that they share, if they overlap enough."""
    left = F.least(n - at, m - there) + _least_shared(F.least(n, m)) - 1
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (left * (100 + percent) >= (n + m) * percent)


def _sharing(places: DataFrame, least: Column, percent: int) -> DataFrame:
    """The pairs (g, h) of groups with ``least`` rows or more, one for each shingle that
    they share, or with as many as the whole overlap that similar sets of their sizes have.

    ``places`` has g, h and the sizes of their sets, ``small`` and ``large``.
    """
    counted = places.groupBy("g", "h", "small", "large").agg(F.count("*").alias("shared"))
    whole = F.col("shared") * (100 + percent) >= (F.col("small") + F.col("large")) * percent
    return counted.where((F.col("shared") >= least) | whole).select("g", "h").distinct()


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked, directly or through others, by similar wording.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Returns a row per input row: doc_id, n_shingles (distinct runs of ``words``
    words; a shorter text is one shingle), and component_id, the smallest doc_id
    reachable over pairs with 100 * intersection >= ``percent`` * union. A text
    that is null or has no words has no shingles and no links. Rows without a
    doc_id link to nothing and have no component; rows that share a doc_id count
    as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signatures(docs, words, percent).withColumn("start", F.xxhash64("n", "first")), "signatures")
    key = ["n", "low", "high"]
    usable = signed.where("n > 0 and doc_id is not null")
    classes = stored(usable.groupBy(*key, "start").agg(F.min("doc_id").alias("id")), "classes")
    groups = classes.groupBy("n", "start").agg(F.min("id").alias("group"))
    members = stored(classes.join(groups, ["n", "start"]).select("id", "group"), "members")

    # Most shingles are in one text only; they go before the rest of a row moves.
    repeated = usable.select(F.explode("first").alias("shingle")).groupBy("shingle").count().where("count > 1").select("shingle")
    leads = usable.withColumnRenamed("doc_id", "group").join(groups, ["group", "n", "start"])
    places = leads.select("group", "n", F.posexplode("first").alias("at", "shingle")).join(stored(repeated, "repeated"), "shingle")
    places = stored(places, "places")
    earliest = places.groupBy("shingle").agg(F.min(F.struct("at", "group", "n")).alias("lead"), F.count("*").alias("groups")).where("groups > 1")
    # Stored, so that Spark can split the join where very many texts hold a shingle.
    earliest = stored(earliest, "earliest")
    shared = stored(places.join(earliest, "shingle"), "shared")
    lead = F.col("lead.n")
    spokes = shared.where(_possible(F.col("n"), F.col("at"), lead, F.col("lead.at"), percent) & (F.col("group") != F.col("lead.group")))
    spokes = spokes.select(F.col("group").alias("g"), F.col("lead.group").alias("h"), F.least("n", lead).alias("small"), F.greatest("n", lead).alias("large"))
    spokes = _sharing(spokes, F.lit(2), percent).toDF("group", "b")
    spokes = spokes.join(members, "group").select(F.col("id").alias("a"), "b").union(members.where("id != group"))
    links = stored(_verified(spokes, docs, words, percent), "links")
    hubs = connected_components(links)

    members = members.join(hubs, members.id == hubs.node, "left").select("id", "group", F.coalesce("component", "id").alias("hub"))
    members = stored(members, "members")
    span = members.groupBy("group").agg(F.min("hub").alias("least"), F.max("hub").alias("most"))
    open_places = shared.select("shingle", "group", "n", "at", (F.col("group") == F.col("lead.group")).alias("leads")).join(span, "group")
    # Most of a shingle's groups are in one component, that of the lead; of these, no two are compared.
    mixed = open_places.groupBy("shingle").agg(F.min("least").alias("l"), F.max("most").alias("m"), F.max(F.when(F.col("leads"), F.col("least"))).alias("main")).where("l < m")
    open_places = open_places.join(mixed.select("shingle", "main"), "shingle").withColumn("apart", F.expr("least != main or most != main"))
    open_places = stored(open_places.drop("leads", "main"), "shared")
    x, y = open_places.where("apart").alias("x"), open_places.alias("y")
    across = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & ((F.col("x.group") < F.col("y.group")) | ~F.col("y.apart"))
                    & ((F.col("x.least") != F.col("y.most")) | (F.col("x.most") != F.col("y.least")))
                    & _possible(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"), percent))
    across = across.select(*(f(f"x.{c}", f"y.{c}").alias(name) for f, c, name in (
        (F.least, "group", "g"), (F.greatest, "group", "h"), (F.least, "n", "small"), (F.greatest, "n", "large"))))
    across = _sharing(across, _least_shared(F.col("small")), percent)
    across = across.union(span.where("least < most").select("group", "group"))
    left, right = members.toDF("a", "g", "hub_a"), members.toDF("b", "h", "hub_b")
    rest = across.join(left, "g").join(right, "h").where("hub_a != hub_b and (g != h or a < b)").select("a", "b")
    links = hubs.toDF("a", "b").union(_verified(rest, docs, words, percent))
    found = connected_components(links)

    named = classes.join(found, classes.id == found.node, "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    return signed.join(named, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def similar_document_classes(spark, tables: str) -> DataFrame:
    """Classes of ``documents`` that share nine tenths of their three-word runs."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=90)
