"""The languages a text is written in, and how much of it is in each.

Every language is a distribution over three-character windows. A text is a
mixture of these; expectation-maximisation finds the shares, and a further
language counts only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Windows are counted in so many buckets, for each language.
BUCKETS = 1 << 16
UNKNOWN = "und"
_PART = 1 << 12
#: Windows looked at together, times languages.
_CELLS = 2_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket, count) of the windows around each letter; others count as spaces."""
    joined = [" " + t.lower() + " " if t else " " for t in texts]
    points = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(joined)), [len(t) for t in joined])
    letter = _letters()[points]
    points = np.where(letter, points, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    h = points[at - 1] * np.uint64(0x9E3779B97F4A7C15) + points[at] * np.uint64(0xC2B2AE3D27D4EB4F) + points[at + 1] * np.uint64(0x165667B19E3779F9)
    keys, counts = np.unique(row[at] * BUCKETS + ((h ^ h >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.int64), return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, counts.astype(np.float64)


def _slices(column: pa.Array, languages: int) -> Iterator[list[str | None]]:
    """Runs of whole texts that are small enough to weigh together."""
    part, size = [], 0
    for text in column.to_pylist():
        part.append(text)
        size += len(text or "")
        if size * max(languages, 4) >= _CELLS:
            yield part
            part, size = [], 0
    if part:
        yield part


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language codes and, for each, the log-probability of every bucket.

    Counts all rows of ``docs`` (text, lang) that have both. The result takes
    512 KB a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = batch.column(1).to_pylist(), 0
            for texts in _slices(batch.column(0), 1):
                row, bucket, n = _windows(texts)
                own = np.array(langs[at:at + len(texts)], object)
                for lang in set(own):
                    here = (own == lang)[row]
                    totals[lang] = totals.get(lang, 0) + np.bincount(bucket[here], n[here], BUCKETS)
                at += len(texts)
        for lang, total in totals.items():
            yield rows(lang, total, range(BUCKETS // _PART))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for lang, part, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                totals[lang, part] = totals.get((lang, part), 0) + np.frombuffer(counts)
        for (lang, part), total in totals.items():
            yield rows(lang, total, [part])

    def rows(lang: str, total: np.ndarray, parts) -> pa.RecordBatch:
        return pa.record_batch([pa.array([lang] * len(parts)), pa.array(parts, pa.int32()), pa.array([c.tobytes() for c in total.reshape(-1, _PART)], pa.binary())], ["lang", "part", "counts"])

    schema = "lang string, part int, counts binary"
    found = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(count, schema).repartition("lang", "part").mapInArrow(add, schema).collect()
    langs = sorted({r.lang for r in found})
    table = np.zeros((len(langs), BUCKETS))
    for r in found:
        table[langs.index(r.lang), r.part * _PART:(r.part + 1) * _PART] = np.frombuffer(r.counts)
    table = table[(known := table.any(axis=1))]
    langs = [lang for lang, k in zip(langs, known) if k]
    table = (table + 0.02) / (table.sum(axis=1, keepdims=True) + 0.02 * BUCKETS)
    return langs, np.log(table).astype(np.float32)


def mixtures(texts: list[str | None], table: np.ndarray, rounds: int = 8, penalty: float = 3.0) -> np.ndarray:
    """Each text's share of every language; all zero for a text without letters.

    A language joins the set, largest share first, while the log-likelihood
    gains more than ``penalty`` times half the logarithm of the window count.
    """
    row, bucket, n = _windows(texts)
    shares = np.zeros((len(texts), len(table)))
    if not len(row) or not len(table):
        return shares
    first = np.flatnonzero(np.diff(row, prepend=-1))
    docs, own = row[first], np.repeat(np.arange(len(first)), np.diff([*first, len(row)]))
    total = np.add.reduceat(n, first)
    logs = table[:, bucket].T.astype(np.float64)
    likely = np.exp(logs)

    def settle(theta: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares and log-likelihood of the chosen texts, from a start whose zeros stay."""
        here = np.isin(own, docs)
        p, count, at = likely[here], n[here], np.searchsorted(docs, own[here])
        cut = np.flatnonzero(np.diff(at, prepend=-1))
        for _ in range(rounds):
            joint = p * theta[at]
            theta = np.add.reduceat(joint * (count / joint.sum(axis=1))[:, None], cut) / total[docs][:, None]
        return theta, np.add.reduceat(count * np.log((p * theta[at]).sum(axis=1)), cut)

    everyone = np.arange(len(first))
    full, _ = settle(np.full((len(first), len(table)), 1 / len(table)), everyone)
    alone = np.add.reduceat(logs * n[:, None], first)
    best = np.zeros_like(full)
    best[everyone, alone.argmax(axis=1)] = 1
    reached = alone.max(axis=1)
    order = np.argsort(-full, axis=1, kind="stable")
    open_docs = everyone
    for k in range(2, len(table) + 1):
        open_docs = open_docs[full[open_docs, order[open_docs, k - 1]] > 0.02]
        if not len(open_docs):
            break
        start = np.zeros((len(open_docs), len(table)))
        np.put_along_axis(start, order[open_docs, :k], 1 / k, axis=1)
        theta, value = settle(start, open_docs)
        better = value - reached[open_docs] > penalty * np.log(total[open_docs] + 1) / 2
        open_docs, theta, value = open_docs[better], theta[better], value[better]
        best[open_docs], reached[open_docs] = theta, value
    shares[docs] = best
    return shares


def identify_languages(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """Name the main language of each document and list its whole mixture.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row per
    input row: doc_id, lang_pred, score (its share of the text, 0 to 1) and
    mixture, the share of every language found. A text that is null or has no
    letters is ``und`` with score 0, and so is every text if no language was
    learned; equal shares go to the first code in alphabetical order.
    """
    model = docs.sparkSession.sparkContext.broadcast((langs, table))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, table = model.value
        for batch in batches:
            names, scores, mixture = [], [], []
            for texts in _slices(batch.column(1), len(langs)):
                for share in mixtures(texts, table):
                    known = len(share) and share.max() > 0
                    names.append(langs[share.argmax()] if known else UNKNOWN)
                    scores.append(min(1.0, float(share.max())) if known else 0.0)
                    mixture.append([(langs[i], float(share[i])) for i in np.flatnonzero(share)])
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(mixture, pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "mixture"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double, mixture map<string,double>")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of ``documents``; one in four documents is held out of the learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, *learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")
