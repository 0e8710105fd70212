"""Training sequences of power-of-two length, each from a single document."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Token ids that follow every document.
END_ID = 1
#: Bytes of text encoded together.
ENCODED_BYTES = 4 << 20
_PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


class WordEncoder:
    """Encodes texts with a tokenizer that treats each word by itself.

    Such a tokenizer never joins across spaces or between a letter and the
    punctuation after it. So Arrow splits the texts and numbers their distinct
    words, each of these is encoded once, and texts are put together by number.
    """

    #: So many words, and so many stems, are remembered before their memory is emptied.
    MOST_WORDS = 400_000
    MOST_STEMS = 600_000

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.known: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {"": b""}

    def _learn(self, stems: list[str]) -> None:
        """Encode many words in one call where each is one run of letters."""
        plain = [s for s in stems if s.isalpha()]
        for i in range(0, len(plain), 500):
            part = plain[i:i + 500]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids, word = np.array(encoded.ids, "<u4").tobytes(), np.array(encoded.word_ids)
            cuts = [*np.flatnonzero(np.diff(word, prepend=-1)).tolist(), len(word)]
            if len(cuts) == len(part) + 1:
                self.stems.update((s, ids[4 * a:4 * b]) for s, a, b in zip(part, cuts, cuts[1:]))
        rest = [s for s in stems if s not in self.stems]
        for i in range(0, len(rest), 500):
            part = rest[i:i + 500]
            for s, encoded in zip(part, self.tokenizer.encode_batch(part, add_special_tokens=False)):
                self.stems[s] = np.array(encoded.ids, "<u4").tobytes()

    def _cut(self, word: str) -> tuple[str, str]:
        """A word's stem and the punctuation after it, which many words share. It is cut
        only where the stem still ends in a letter once the tokenizer has folded its case."""
        stem = word.rstrip(_PUNCTUATION)
        folded = stem.lower()
        if not folded[-1:].isalpha() or any(s in word for s in self.special):
            return word, ""
        # Below this letter, case folding looks at each letter alone.
        return folded if max(stem) < "\u0130" else stem, word[len(stem):]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin; null counts as empty."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        numbers = words.flatten().dictionary_encode()
        distinct = numbers.dictionary.to_pylist()
        if len(self.known) > self.MOST_WORDS:
            self.known = {"": b""}
        if len(self.stems) > self.MOST_STEMS:
            self.stems = {"": b""}
        new = [w for w in distinct if w not in self.known]
        parts = [self._cut(w) for w in new]
        self._learn(list({s for pair in parts for s in pair if s not in self.stems}))
        self.known.update((w, self.stems[a] + self.stems[b]) for w, (a, b) in zip(new, parts))
        found = [self.known[w] for w in distinct]
        cuts = np.cumsum([0, *map(len, found)]) // 4
        lists = pa.LargeListArray.from_arrays(cuts, pa.array(np.frombuffer(b"".join(found), "<u4")))
        ids = lists.take(numbers.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, which share its memory."""
    return WordEncoder(tokenizer_json)


def binary_lengths(n: int, most: int) -> list[int]:
    """``n`` as falling powers of two, none above ``most`` (a power of two)."""
    rest = n % most
    return [most] * (n // most) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048) -> DataFrame:
    """Tokenize documents and split each into sequences of power-of-two length.

    ``docs`` has doc_id and text; other columns are ignored and a null text is
    an empty one. A document's tokens are its ids and one ``END_ID``. Returns a
    row for each piece: doc_id, start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit values), doc_tokens, sequence_id, offset.
    Each piece is a sequence of its own, so no sequence crosses documents, needs
    padding, or has an offset other than 0. The sequences of one length, a
    bucket to draw equal batches from, have a range of sequence_ids to
    themselves. Repeated rows are packed as often as they occur.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    source = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source.value)
        for batch in batches:
            # Texts are encoded together up to so many bytes; a longer one is encoded alone.
            run = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)) // ENCODED_BYTES
            borders = np.flatnonzero(np.diff(run, prepend=-1, append=-1)).tolist()
            for first, last in zip(borders, borders[1:]):
                part = batch.slice(first, last - first)
                ids, begins = encoder.encode(part.column(1))
                ids = ids.astype("<u4").tobytes()
                rows = []
                for r, (begin, stop) in enumerate(zip(begins.tolist(), begins[1:].tolist())):
                    own, start = ids[4 * begin:4 * stop] + end, 0
                    for n in binary_lengths(len(own) // 4, length):
                        rows.append((r, start, n, own[4 * start:4 * (start + n)], len(own) // 4))
                        start += n
                row, start, n, ids, total = zip(*rows)
                yield pa.record_batch([part.column(0).take(pa.array(row)), pa.array(start, pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                                      ["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long")
    bucket = F.log2("length").cast("long")
    return pieces.withColumns({"sequence_id": F.shiftleft(bucket, 58) + F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` as sequences of at most 2048 tokens, with a checksum of each."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
