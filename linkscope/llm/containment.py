"""Benchmark items inside longer texts, found by size-partitioned MinHash sketches.

A short item and the long text around it have few shingles in common in
proportion to the text, so texts are partitioned by the size of their shingle
sets and each partition has a sketch to suit: one smallest hash for each of
``BINS_PER_SHINGLE`` bins for every shingle that a text may have. The items'
sketches are made for every partition. An item whose sketch meets a text's in
any bin is then compared with the text's whole set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkscope.llm.hashing import shingle_sets

#: A shared shingle is missed when a smaller one of the text has the same bin:
#: once in 32 or more at this setting.
BINS_PER_SHINGLE = 16
#: Items below this size are looked up by all their shingles, so that none is missed.
SHORT_ITEM = 8
#: Items are searched in blocks of about so many shingles, each in a pass of its own.
BLOCK_SHINGLES = 1_000_000


def sketch(shingles: np.ndarray, size_class: int) -> np.ndarray:
    """The smallest hash of each bin; ``shingles`` ascend, and a bin is a range of hashes."""
    bins = shingles >> np.uint64(64 - min(63, size_class + BINS_PER_SHINGLE.bit_length() - 1))
    first = np.ones(len(bins), bool)
    first[1:] = bins[1:] != bins[:-1]
    return shingles[first]


class ItemIndex:
    """The sketches of one block of items, for texts of every size class."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.classes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _of(self, size_class: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if size_class not in self.classes:
            keys = [s if len(s) < SHORT_ITEM else sketch(s, size_class) for s in self.sets]
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = np.concatenate([np.zeros(0, np.uint64), *keys])
            order = np.argsort(flat, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[flat >> np.uint64(44)] = True
            self.classes[size_class] = flat[order], owner[order], seen
        return self.classes[size_class]

    def matches(self, text: np.ndarray) -> list[tuple[int, int]]:
        """(item, shared shingles) for each item of which the text holds enough."""
        if not len(text):
            return []
        size_class = int(len(text) - 1).bit_length()
        flat, owner, seen = self._of(size_class)
        near = text[seen[text >> np.uint64(44)]]
        low, high = np.searchsorted(flat, near, "left"), np.searchsorted(flat, near, "right")
        candidates = {int(i) for a, b in zip(low[high > low], high[high > low]) for i in owner[a:b]}
        found = []
        for i in sorted(candidates):
            shared = int(np.isin(self.sets[i], text, assume_unique=True).sum())
            if 100 * shared >= self.percent * len(self.sets[i]):
                found.append((i, shared))
        return found


def _blocks(items: DataFrame, words: int, percent: int) -> Iterator[tuple[list, ItemIndex]]:
    ids, sets, total = [], [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        shingles = next(shingle_sets(pa.array([text], pa.string()), words))
        if len(shingles):
            ids.append(item_id)
            sets.append(shingles)
            total += len(shingles)
        if total >= BLOCK_SHINGLES:
            yield ids, ItemIndex(sets, percent)
            ids, sets, total = [], [], 0
    yield ids, ItemIndex(sets, percent)


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Which benchmark items each document contains.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are ignored. Returns a row for each document row and item with at least
    ``percent`` per cent of the item's distinct ``words``-word shingles in the
    document: doc_id, item_id, item_shingles, shared_shingles. Texts and items
    that are null or without words match nothing; one with fewer words is a
    single shingle. Repeated rows are reported as often as they occur.
    """
    def search(block: tuple[list, ItemIndex]) -> DataFrame:
        shared_block = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, index = shared_block.value
            for batch in batches:
                rows = [(r, ids[i], len(index.sets[i]), n) for r, s in enumerate(shingle_sets(batch.column(1), words)) for i, n in index.matches(s)]
                row, *rest = zip(*rows) if rows else ([], [], [], [])
                yield pa.record_batch([batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in rest)],
                                      ["doc_id", "item_id", "item_shingles", "shared_shingles"])

        return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, item_id long, item_shingles long, shared_shingles long")

    return reduce(DataFrame.union, map(search, _blocks(items, words, percent)))


def without_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    def clean(rest: DataFrame, block: tuple[list, ItemIndex]) -> DataFrame:
        shared_block, at = docs.sparkSession.sparkContext.broadcast(block), docs.columns.index("text")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _, index = shared_block.value
            for batch in batches:
                yield batch.filter(pa.array([not index.matches(s) for s in shingle_sets(batch.column(at), words)], pa.bool_()))

        return rest.mapInArrow(run, docs.schema)

    return reduce(clean, _blocks(items, words, percent), docs)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in ``documents``, with the document that holds it."""
    return contained_items(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
