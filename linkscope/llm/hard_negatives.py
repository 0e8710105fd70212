"""Hard negatives: rows of another label that score almost as high as a positive.

Rows are scored against anchors by exact integer inner products. Anchors and
rows are dealt into groups of bounded size, and each pair of groups is one
cell of work: its scores are computed tile by tile, and only the best of each
tile are kept, in heaps that merge across tiles and then across cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkscope.llm.scratch import stored

#: Bytes of vectors in a group of anchors or of rows.
GROUP_BYTES = 4 << 20
#: Anchors and rows of a tile, whose scores are held at once.
TILE = (512, 2048)
#: Matrices with a side of so many or fewer are multiplied without more splitting.
LEAF = 32
#: Vectors must be shorter than this, squared, so that 64 bits hold a hundred times any score.
MOST_SQUARED = 2.0**55
_NONE = np.iinfo(np.int64).min


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite,
    or if the vector is too long to be scored exactly."""
    real = F.transform(vector, lambda x: x.cast("double") * scale)
    whole = F.forall(real, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    squared = F.aggregate(real, F.lit(0.0), lambda total, x: total + x * x)
    return F.when(whole & (squared < MOST_SQUARED), F.transform(real, lambda x: F.floor(x)))


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A plain product; in floating point where every sum is exact there."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion: seven half-size
    products instead of eight. Odd sides are padded with zeros. Sums that leave 64
    bits on the way wrap round and come back, so a result that fits is exact."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return _leaf(a, b)
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l] = p1 + p4 - p5 + p7
    out[:i, l:] = p3 + p5
    out[i:, :l] = p2 + p4
    out[i:, l:] = p1 - p2 + p3 + p6
    return out[:n, :m]


class Best:
    """For each of ``n`` anchors, the ``k`` rows of highest score; of equal ones, those of smallest id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores = np.full((n, k), _NONE)
        self.ids = np.zeros((n, k), np.int64)

    def add(self, scores: np.ndarray, eligible: np.ndarray, ids: np.ndarray) -> None:
        """Take in one tile, whose ``ids`` ascend."""
        left = np.where(eligible, scores, _NONE)
        rows = np.arange(len(left))
        found_scores, found_ids = [self.scores], [self.ids]
        for _ in range(min(self.k, left.shape[1])):
            at = left.argmax(axis=1)
            found_scores.append(left[rows, at][:, None])
            found_ids.append(ids[at][:, None])
            left[rows, at] = _NONE
        scores, ids = np.hstack(found_scores), np.hstack(found_ids)
        order = np.lexsort((ids, ~scores), axis=-1)[:, :self.k]
        self.scores = np.take_along_axis(scores, order, 1)
        self.ids = np.take_along_axis(ids, order, 1)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector, shorter ones padded with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _tiles(anchors: pa.Table, rows: pa.Table, width: int):
    """Scores of every anchor against every row, tile by tile: the tile's anchors, its
    rows in order of id, their scores, and whether both have one label."""
    rows = rows.sort_by("id")
    a, b = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    ids, labels, own = (t.to_numpy() for t in (rows["id"], rows["label"], anchors["label"]))
    for i in range(0, len(a), TILE[0]):
        some = slice(i, i + TILE[0])
        for j in range(0, len(b), TILE[1]):
            part = slice(j, j + TILE[1])
            yield some, ids[part], multiply(a[some], b[part].T), own[some, None] == labels[part]


def _best_rows(rows: DataFrame, key: list[str], k: int) -> DataFrame:
    """Merge the heaps of all cells: the ``k`` best rows of each key, ranked from 1."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within a window.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. A score is the inner product of two vectors whose components are
    multiplied by ``scale`` and rounded down. An anchor's positives are the
    rows of its label with the highest scores; a positive's negatives are the
    best rows of other labels that score between the two ``window`` percentages
    of the positive. Equal scores go by the smaller vec_id.

    Rows without a vec_id or label take no part, nor do those whose vector is
    null, has a component that is null or not finite, or is too long for exact
    scores. Shorter vectors count as padded with zeros. Of rows that repeat a
    vec_id, the one of smallest label and vector stands for all.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. An anchor without positives, or a positive without
    negatives, has no row.
    """
    usable = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        integer_vector(F.col("embedding"), scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and vector is not null")
    usable = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"), "vectors")
    size = usable.agg(F.count("*").alias("rows"), F.sum(F.col("anchor").cast("long")).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = max(size.width or 1, 1)

    def groups(n: int | None) -> int:
        return max(1, -(-(n or 0) * width * 8 // GROUP_BYTES))

    anchor_groups, row_groups = groups(size.anchors), groups(size.rows)

    def dealt(df: DataFrame, own: str, own_groups: int, other: str, other_groups: int) -> DataFrame:
        """Each row in the group of its id, once for every group of the other side."""
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(own_groups)), other: F.explode(F.sequence(F.lit(0), F.lit(other_groups - 1)).cast("array<long>"))})

    candidates = dealt(usable.drop("anchor"), "row_group", row_groups, "anchor_group", anchor_groups)

    def score(anchors: DataFrame, keep, schema: str) -> DataFrame:
        left = dealt(anchors, "anchor_group", anchor_groups, "row_group", row_groups)
        cells = left.groupBy("anchor_group", "row_group").cogroup(candidates.groupBy("anchor_group", "row_group"))
        return cells.applyInArrow(keep, schema)

    def best_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own = anchors["id"].to_numpy()
        best = Best(len(own), positives)
        for some, ids, scores, same in _tiles(anchors, rows, width):
            part = Best(0, positives)
            part.scores, part.ids = best.scores[some], best.ids[some]
            part.add(scores, same & (own[some, None] != ids), ids)
            best.scores[some], best.ids[some] = part.scores, part.ids
        at, _ = found = np.nonzero(best.scores != _NONE)
        return pa.table({"anchor_id": own[at], "id": best.ids[found], "score": best.scores[found]})

    anchors = usable.where("anchor").drop("anchor")
    found = score(anchors, best_positives, "anchor_id long, id long, score long")
    chosen = _best_rows(found, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), "score"))).alias("positives"))
    with_positives = stored(anchors.join(chosen.withColumnRenamed("anchor_id", "id"), "id"), "positives")

    def best_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        # One heap for each anchor and positive.
        lists = anchors["positives"].combine_chunks()
        flat, sizes = lists.flatten(), lists.value_lengths().to_numpy(zero_copy_only=False)
        first = np.cumsum(sizes) - sizes
        target = flat.field("score").to_numpy(zero_copy_only=False)
        low, high = -(-window[0] * target // 100), window[1] * target // 100
        best = Best(len(target), negatives)
        for some, ids, scores, same in _tiles(anchors, rows, width):
            for place in range(positives):
                has = np.flatnonzero(sizes[some] > place)
                heap = first[some][has] + place
                s = scores[has]
                part = Best(0, negatives)
                part.scores, part.ids = best.scores[heap], best.ids[heap]
                part.add(s, ~same[has] & (s >= low[heap, None]) & (s <= high[heap, None]), ids)
                best.scores[heap], best.ids[heap] = part.scores, part.ids
        at, _ = found = np.nonzero(best.scores != _NONE)
        anchor = np.repeat(anchors["id"].to_numpy(), sizes)
        return pa.table({"anchor_id": anchor[at], "positive_id": flat.field("positive_id").to_numpy(zero_copy_only=False)[at],
                         "positive_score": target[at], "id": best.ids[found], "score": best.scores[found]})

    found = score(with_positives, best_negatives, "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _best_rows(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
