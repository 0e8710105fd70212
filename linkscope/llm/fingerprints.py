"""Similarity digests of texts, made of their most improbable byte windows.

Each window of ``WINDOW`` bytes has an entropy, and the rarer its entropy is in
the corpus, the more it tells about a text. Windows that are the rarest around
them are kept and inserted into a chain of small Bloom filters. Two digests are
alike as far as their filters share more bits than chance explains.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.hashing import chunks, mix

WINDOW = 16
#: A kept window is the rarest of the windows that start up to this far from it.
REACH = 8
FILTER_BYTES = 256
#: Windows inserted before the chain gets another filter.
FILTER_ITEMS = 160
HASHES = 5
#: Entropies are counted in so many levels.
LEVELS = 1 << 10
_SCALE = 1 << 16
_TERM = np.array([round(c * np.log2(c) * _SCALE) if c else 0 for c in range(WINDOW + 2)], np.int64)
_MOST = int(_TERM[WINDOW])


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of every window of ``data``.

    From one window to the next one byte leaves and one enters, so only how
    often these two occur in between is needed.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    leaves, enters = ahead[:n - 1], behind[WINDOW:]
    change = _TERM[leaves] - _TERM[leaves + 1] + _TERM[enters + 1] - _TERM[enters]
    total = _TERM[np.bincount(data[:WINDOW])].sum() + np.concatenate([[0], np.cumsum(change)])
    return (_MOST - total) * (LEVELS - 1) // _MOST


def level_counts(docs: DataFrame) -> np.ndarray:
    """How many windows of all texts have each entropy level."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, data, _ in chunks(batch.column(0)):
                total += np.bincount(entropy_levels(data), minlength=LEVELS)
        yield pa.record_batch([pa.array(range(LEVELS), pa.int32()), pa.array(total)], ["level", "windows"]).filter(pa.array(total > 0))

    result = np.zeros(LEVELS, np.int64)
    for level, windows in docs.select("text").mapInArrow(count, "level int, windows long").groupBy("level").agg(F.sum("windows")).collect():
        result[level] = windows
    return result


def _rarest(keys: np.ndarray, reach: int) -> np.ndarray:
    """Whether each key is the smallest among those up to ``reach`` places away."""
    padded = np.concatenate([np.full(reach, np.iinfo(np.int64).max), keys, np.full(reach, np.iinfo(np.int64).max)])
    width, low = 1, padded
    while 2 * width <= 2 * reach + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = 2 * reach + 1 - width
    low = np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
    return keys == low


class Digester:
    """Makes digests with one table of how rare each entropy level is."""

    def __init__(self, counts: np.ndarray):
        self.rank = np.empty(LEVELS, np.int64)
        self.rank[np.argsort(counts, kind="stable")] = np.arange(LEVELS)

    def digest(self, text: bytes) -> np.ndarray:
        """The chain of filters, a row of bits each; an empty text has none."""
        if not text:
            return np.zeros((0, FILTER_BYTES * 8), bool)
        data = np.frombuffer(text.ljust(WINDOW, b"\0"), np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
        level = entropy_levels(data)
        at = np.flatnonzero(_rarest(self.rank[level] * (1 << 40) + np.arange(len(level)), REACH))
        words = np.ascontiguousarray(windows[at]).view(np.uint64)
        h = mix(mix(words[:, 0] + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(3) + words[:, 1])
        filters = np.zeros((-(-len(h) // FILTER_ITEMS), FILTER_BYTES * 8), bool)
        owner = np.arange(len(h)) // FILTER_ITEMS
        for i in range(HASHES):
            filters[owner, (h >> np.uint64(12 * i) & np.uint64(FILTER_BYTES * 8 - 1)).astype(np.int64)] = True
        return filters


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two digests are, 0 to 1: the best match in the other for each of
    the shorter chain's filters, averaged by set bits. Two empty digests are equal."""
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    shared = a.astype(np.float32) @ b.T.astype(np.float32)
    x, y = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    chance, most = x * y / a.shape[1], np.minimum(x, y)
    score = np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1)
    return float(np.average(score.max(axis=1), weights=x[:, 0]))


def encode_digest(filters: np.ndarray) -> str:
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def _ordered_with_next(docs: DataFrame) -> DataFrame:
    """Each document in partitions that follow doc_id, the rows of a partition in
    order, and after them a copy (``copy``) of the row that comes next."""
    spark = docs.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    key = F.coalesce(F.col("doc_id"), F.lit(-2**63))
    cuts = sorted(set(docs.select(key.alias("k")).approxQuantile("k", [i / n for i in range(1, n)], 0.1 / n)))
    part = F.lit(0)
    if cuts:
        part = F.aggregate(F.array(*map(F.lit, cuts)), F.lit(0), lambda total, cut: total + (key >= cut).cast("int"))
    placed = docs.withColumn("part", part)
    firsts = {r.part: r.k for r in placed.groupBy("part").agg(F.min(key).alias("k")).collect()}
    used = sorted(firsts)
    before = {firsts[p]: used[i - 1] for i, p in enumerate(used)}
    extra = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), key) if before else F.lit(None).cast("int")
    copies = F.when(extra.isNull(), F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("copy")))).otherwise(
        F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("copy")), F.struct(extra.alias("part"), F.lit(True).alias("copy"))))
    rows = placed.select("doc_id", "text", F.inline(copies))
    return rows.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("copy", "doc_id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Digest each text and an edited version of it, and compare them.

    ``docs`` has doc_id and text; other columns are ignored and a null text is
    an empty one. In the edited text the last quarter of the characters gives
    way to as many from the start of the next text (or all of it). Documents
    follow each other by doc_id, then text, null first; the first comes after
    the last. Returns a row per input row: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next (0 to 1). Equal
    texts get equal fingerprints within a corpus.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    digester = docs.sparkSession.sparkContext.broadcast(Digester(level_counts(docs)))
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = digester.value.digest
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, copy in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own = digest(text.encode())
                if last:
                    old_id, old, old_digest = last
                    cut = len(old) // 4
                    edited = (old[:len(old) - cut] + text[:cut]).encode()
                    other = digest(edited)
                    rows.append((old_id, len(old), hashlib.sha256(edited).hexdigest(), encode_digest(old_digest), encode_digest(other), likeness(old_digest, other), likeness(old_digest, own)))
                last = None if copy else (doc_id, text, own)
            values = zip(*rows) if rows else [[]] * len(columns)
            yield pa.record_batch([pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))], columns)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _ordered_with_next(docs).select("doc_id", "text", "copy").mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of ``documents``, each compared with an edited text and the next one."""
    return fingerprint_documents(spark.read.parquet(f"{tables}/documents.parquet"))
