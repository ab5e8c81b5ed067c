"""Vectorised word and shingle hashes of text columns.

Inside Arrow-batched tasks a text column is one block of UTF-8 bytes plus row
offsets.  These helpers find and hash every word of a whole batch with array
operations, so no Python code runs per word.  Words are runs of bytes other
than space and ``\\t \\n \\v \\f \\r``, with A-Z lower-cased; all other
characters count as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; intermediate arrays take eight times as much.
BLOCK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODE = _LOWER.astype(np.uint64) + np.uint64(1)
#: Which bytes belong to words: all but white space.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, 9, 10, 11, 12, 13]] = False
#: Or letters, digits and all beyond ASCII only, so punctuation is no part of a word.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])

#: An odd base has an inverse modulo 2**64, so a word's hash does not depend on its place.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MULTIPLIERS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables = (_powers(_BASE, BLOCK + 1), _powers(_INVERSE, BLOCK + 1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; a null row is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = offsets[0] if len(offsets) else 0
    return raw[first : offsets[-1] if len(offsets) else 0], offsets - first


def _blocks(raw: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about BLOCK bytes that end between words."""
    at, end = 0, len(raw)
    while at < end:
        cut = min(at + BLOCK, end)
        if cut < end:
            row = offsets[np.searchsorted(offsets, cut, "right") - 1]
            if row > at:
                cut = int(row)
            else:
                size = BLOCK
                while True:
                    blanks = np.flatnonzero(~is_word[raw[at : at + size]])
                    if len(blanks):
                        cut = at + int(blanks[-1]) + 1
                        break
                    if at + size >= end:
                        cut = end
                        break
                    size *= 2
                later = offsets[np.searchsorted(offsets, at, "right")]
                cut = min(cut, int(later)) if later > at else cut
        yield at, cut
        at = cut


def word_places(raw: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_BLANK, beginning: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word in a column's bytes, in order.

    With ``beginning``, only so many first bytes of each word count.
    """
    global _tables
    hashes, starts, ends = [], [], []
    for at, cut in _blocks(raw, offsets, is_word):
        part = raw[at:cut]
        if len(part) >= len(_tables[0]):
            _tables = (_powers(_BASE, len(part) + 1), _powers(_INVERSE, len(part) + 1))
        inside = is_word[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        lo, hi = np.searchsorted(offsets, (at, cut))
        rows = offsets[lo:hi] - at
        rows = rows[rows < len(part)]
        first[rows] = inside[rows]
        begin = np.flatnonzero(first)
        if not len(begin):
            continue
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        closing = rows[rows > 0] - 1
        last[closing] = inside[closing]
        stop = np.flatnonzero(last) + 1
        stop = stop if beginning is None else np.minimum(stop, begin + beginning)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODE[part] * _tables[0][: len(part)], out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * _tables[1][begin]))
        starts.append(begin + at)
        ends.append(stop + at)
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def word_hashes(column: pa.Array, is_word: np.ndarray = NOT_BLANK, beginning: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in the column, in order, and the word offsets of its rows; ``beginning`` as above."""
    raw, offsets = text_bytes(column)
    hashes, starts, _ = word_places(raw, offsets, is_word, beginning)
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and the shingle offsets of the rows.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    counts = np.diff(offsets)
    n = len(words)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(n, dtype=np.uint64)
    left = np.repeat(offsets[1:], counts) - np.arange(n)
    for j in range(size):
        part = padded[j : j + n] * _MULTIPLIERS[j % 5]
        part[left <= j] = 0
        out = (out ^ (out >> np.uint64(29))) + part
    keep = left >= size
    short = offsets[:-1][(counts > 0) & (counts < size)]
    keep[short] = True
    kept = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    return mix(out[keep]), np.concatenate([[0], np.cumsum(kept)])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
