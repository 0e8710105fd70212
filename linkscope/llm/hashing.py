"""Word and shingle hashes of whole Arrow text columns.

Words are runs of bytes other than the six ASCII white-space characters, with
A-Z folded to lower case. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BYTE[SPACES] = 0
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its row offsets (one more than rows); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), rows


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, bytes, offsets from 0."""
    data, rows = utf8(column)
    first = 0
    while first < len(rows) - 1:
        last = max(first + 1, int(np.searchsorted(rows, rows[first] + limit, "right")) - 1)
        yield first, data[rows[first]:rows[last]], rows[first:last + 1] - rows[first]
        first = last


def power_tables(n: int) -> list[np.ndarray]:
    """The first ``n`` or more powers of a fixed odd number and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def word_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where in ``data`` each word begins; no word crosses rows."""
    begins = ~SPACES[data]
    edge = np.zeros(len(data), bool)
    edge[rows[:-1][rows[:-1] < len(data)]] = True
    begins[1:] &= SPACES[data[:-1]] | edge[1:]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, rows: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the row each belongs to."""
    at = word_starts(data, rows) if at is None else at
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, down = power_tables(len(data))
    sums = np.add.reduceat(_BYTE[data] * up[:len(data)], at)
    return mix(sums * down[at]), np.searchsorted(rows[1:], at, "right")


def shingle_hashes(words: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words within a row; a shorter row is one shingle."""
    n = len(words)
    found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if n >= k:
        h = np.zeros(n - k + 1, np.uint64)
        for j in range(k):
            h = h * _STEP + words[j:n - k + 1 + j]
        whole = row[:n - k + 1] == row[k - 1:]
        found.append(mix(h[whole]))
        owner.append(row[:n - k + 1][whole])
    if n:
        ids, first, count = np.unique(row, return_index=True, return_counts=True)
        short = count < k
        ids, first, count = ids[short], first[short], count[short]
        h = count.astype(np.uint64)
        for j in range(k - 1):
            more = count > j
            h[more] = h[more] * _STEP + words[first[more] + j]
        found.append(mix(h))
        owner.append(ids)
    return np.concatenate(found), np.concatenate(owner)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """For each text, the ascending distinct hashes of its ``k``-word shingles."""
    for _, data, rows in chunks(column):
        h, owner = shingle_hashes(*word_hashes(data, rows), k)
        order = np.lexsort((h, owner))
        h, owner = h[order], owner[order]
        keep = np.ones(len(h), bool)
        keep[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
        h, owner = h[keep], owner[keep]
        cuts = np.searchsorted(owner, np.arange(len(rows)))
        for i in range(len(rows) - 1):
            yield h[cuts[i]:cuts[i + 1]]
