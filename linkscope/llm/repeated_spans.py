"""Removal of passages that occur earlier in the corpus, by spans of sentences.

The shortest runs of consecutive sentences that begin and that end with each
sentence are hashed, runs that occur more than once are found over the whole
corpus, and the sentences of all but the first occurrence are taken out. Such
runs cover every repeated passage of enough sentences and words to both its ends.

In scripts without spaces each letter counts as a word. A long sentence is cut at
places that the words around them decide, so a passage is cut alike wherever it is;
of a passage inside longer sentences, the words before its first and after its last
such place stay.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.hashing import chunks, mix, power_tables, word_hashes, word_starts
from linkscope.llm.scratch import stored

#: A run has at least so many sentences and so many words.
RUN_SENTENCES = 2
RUN_WORDS = 20
#: A longer sentence is cut at each word whose hash, with the next word's, is the
#: smallest among those up to ``CUT_REACH`` words away.
SENTENCE_WORDS = 30
CUT_REACH = 4

_STOPS = ".!?。！？｡؟۔।॥։።။។‼⁇⁈⁉"
#: Thai to Tibetan, Myanmar, Khmer, kana and Bopomofo, Chinese characters, half-width kana.
_SPACELESS = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F))
_MARK, _OPENING, _STOP, _LETTER, _SPACELESS_LETTER = range(5)


def _kind(code: int) -> int:
    category = unicodedata.category(chr(code))
    if chr(code) in _STOPS:
        return _STOP
    if category[0] == "L" and any(low <= code <= high for low, high in _SPACELESS):
        return _SPACELESS_LETTER
    return _OPENING if category in ("Ps", "Pi") else _LETTER if category[0] in "LMN" else _MARK


#: The kind of each character below U+10000.
_KINDS = np.array([_kind(code) for code in range(1 << 16)], np.uint8)


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kind of the character that begins at each byte (a mark where none does),
    and where words begin besides those after white space."""
    kinds = np.where(data < 128, _KINDS[data], _MARK).astype(np.uint8)
    at = np.flatnonzero(data >= 0xC0)
    if not len(at):
        return kinds, at
    b = [np.append(data, np.zeros(3, np.uint8))[at + i].astype(np.int64) for i in range(4)]
    tail = [x & 63 for x in b]
    size = np.where(b[0] < 0xE0, 2, np.where(b[0] < 0xF0, 3, 4))
    code = np.select([size == 2, size == 3], [(b[0] & 31) << 6 | tail[1], (b[0] & 15) << 12 | tail[1] << 6 | tail[2]], (b[0] & 7) << 18 | tail[1] << 12 | tail[2] << 6 | tail[3])
    # Beyond U+10000, the second and third plane hold Chinese characters.
    own = np.where(code < 1 << 16, _KINDS[code & 0xFFFF], np.where(code >> 17 == 1, _SPACELESS_LETTER, _LETTER))
    kinds[at] = own
    before = np.where(data[at - 1] < 128, kinds[at - 1], np.append(_MARK, own[:-1]))
    begins = (own == _SPACELESS_LETTER) & (before != _OPENING) | (own == _OPENING) & (before != _OPENING) & (before != _LETTER)
    # A letter right after a stop, or after the quote that closes behind it.
    after = (at + size)[(own == _STOP) | (own == _MARK) & (before == _STOP)]
    after = after[after < len(data)]
    return kinds, np.concatenate([at[begins], after[data[after] < 128][kinds[after[data[after] < 128]] == _LETTER]])


def _sentence_starts(kinds: np.ndarray, data: np.ndarray, owner: np.ndarray, at: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Index of the first word of each sentence. A sentence ends at a line break
    or after a word with a stop behind its last letter."""
    last_letter = np.maximum.accumulate(np.where(kinds >= _LETTER, np.arange(len(data)), -1))
    is_stop = kinds == _STOP
    stops, lines = np.cumsum(is_stop), np.cumsum(data == 10)
    before = at[1:] - 1
    ended = stops[before] > np.where((last_letter[before] >= at[:-1]), stops[np.maximum(last_letter[before], 0)], stops[at[:-1]] - is_stop[at[:-1]])
    starts = np.concatenate([[True], ended | (lines[before] > lines[at[:-1]]) | (owner[1:] != owner[:-1])])
    sizes = np.diff(np.append(np.flatnonzero(starts), len(at)))
    long = np.repeat(sizes > SENTENCE_WORDS, sizes)
    if long.any():
        pairs = np.pad(mix(words + np.append(words[1:], np.uint64(0)) * np.uint64(3)), CUT_REACH, constant_values=2**64 - 1)
        least = np.lib.stride_tricks.sliding_window_view(pairs, 2 * CUT_REACH + 1).min(axis=1)
        starts |= long & (pairs[CUT_REACH:-CUT_REACH] == least)
    return np.flatnonzero(starts)


def sentence_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, start byte, end byte, hash, second hash) of every run, in blocks of rows.

    For each sentence there are the shortest run that begins and the shortest
    one that ends with it and has enough sentences and words; a text too short
    for any is one run.
    """
    for first_row, data, rows in chunks(column):
        at = word_starts(data, rows)
        if not len(at):
            continue
        kinds, more = _characters(data)
        at = np.union1d(at, more) if len(more) else at
        words, owner = word_hashes(data, rows, at)
        starts = _sentence_starts(kinds, data, owner, at, words)
        whose = owner[starts]
        ends = np.append(starts[1:], len(words))
        i = np.arange(len(starts))
        text_first, text_last = np.searchsorted(whose, whose, "left"), np.searchsorted(whose, whose, "right") - 1
        last = np.maximum(np.searchsorted(starts, starts + RUN_WORDS - 1, "right") - 1, i + RUN_SENTENCES - 1)
        fits = (last <= text_last) & (ends[np.minimum(last, len(ends) - 1)] - starts >= RUN_WORDS)
        whole = (text_first == i) & ~fits
        last = np.where(whole, text_last, last)
        first = np.minimum(np.searchsorted(starts, ends - RUN_WORDS, "right") - 1, i - RUN_SENTENCES + 1)
        begins, closes = fits | whole, first >= text_first
        runs = np.unique(np.concatenate([i[begins] * len(i) + last[begins], first[closes] * len(i) + i[closes]]))
        i, last = runs // len(i), runs % len(i)
        a, b = starts[i], ends[last]
        up, down = power_tables(len(words) + 1)
        hashes = []
        for values in (words, mix(words ^ np.uint64(0x5851F42D4C957F2D))):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(words)], dtype=np.uint64)])
            hashes.append(mix((sums[b] - sums[a]) * down[a]).view(np.int64))
        stop = np.where(b < len(at), at[np.minimum(b, len(at) - 1)], len(data))
        stop = np.minimum(stop, rows[whose[i] + 1])
        yield first_row + whose[i], at[a] - rows[whose[i]], stop - rows[whose[i]], *hashes


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """Take out every passage that an earlier document, or the same one, has already.

    ``docs`` has doc_id and text; other columns are ignored. Documents are in
    the order of doc_id, null first. Returns a row per input row: doc_id, text
    without the repeated sentences, removed_spans and removed_bytes (0 where the
    text is as it was). Case and white space do not tell sentences apart. Rows
    with equal doc_id and text are one document, and keep the same text; a null
    text stays null. A text whose every sentence is repeated becomes empty. A
    passage that repeats itself without a break keeps its first run.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.select("*", F.coalesce("doc_id", F.lit(-2**63)).alias("place"), F.xxhash64("text").alias("version"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, end, low, high in sentence_runs(batch.column(0)):
                row = pa.array(row)
                yield pa.record_batch([pa.array(low), pa.array(high), batch.column(1).take(row), batch.column(2).take(row), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                                      ["low", "high", "place", "version", "start", "end"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, sizes = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, kept, at = (text or "").encode(), [], 0
                joined = []
                for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(end, joined[-1][1])
                    else:
                        joined.append([start, end])
                for start, end in joined:
                    kept.append(data[at:start])
                    at = end
                rest = b"".join([*kept, data[at:]])
                texts.append(text if text is None or not joined else rest.decode())
                counts.append(len(joined))
                sizes.append(len(data) - len(rest))
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())], ["doc_id", "text", "removed_spans", "removed_bytes"])

    spans = docs.select("text", "place", "version").mapInArrow(runs, "low long, high long, place long, version long, start long, end long")
    where = F.struct("place", "version", "start", "end")
    first = spans.groupBy("low", "high").agg(F.min(where).alias("first"), F.max(where).alias("last")).where("first != last").drop("last")
    # Stored, so that Spark can split the join where one passage is in very many texts.
    first = stored(first, "passages")
    later = spans.join(first, ["low", "high"]).where(
        "place != first.place or version != first.version or start >= first.end")
    marks = later.groupBy("place", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.join(marks, ["place", "version"], "left").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, text string, removed_spans long, removed_bytes long")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """``documents`` without the passages that earlier ones hold."""
    return without_repeated_spans(spark.read.parquet(f"{tables}/documents.parquet"))
