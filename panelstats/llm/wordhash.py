"""Hash the words and word shingles of many texts at once with numpy.

The functions work on the byte buffer of a whole Arrow string column, so no
Python object is made per word. Word hashes are polynomial sums over random
per-byte values modulo 2**64, mixed at the end; equal words always get equal
hashes, and different words collide with a chance of about 2**-56.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space, and tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Texts are hashed in runs of about this many bytes, which bounds memory.
RUN_BYTES = 256 << 10

_BASE = 0x9E3779B97F4A7C13
_UNBASE = pow(_BASE, -1, 1 << 64)
_POSITION = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Turn texts into flat arrays of word hashes.

    `lower` treats A-Z as a-z. The tables of powers are kept between calls.
    """

    def __init__(self, lower: bool = False, spaces: np.ndarray = SPACES):
        self._values, self._spaces = _byte_values(lower), spaces
        self._up = self._down = np.ones(1, np.uint64)

    def words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of the texts, and the number of words before each text's end.

        `data` holds the bytes of all texts, each followed by one line feed;
        `ends` the positions after those line feeds.
        """
        hashes, first = self.pieces(data)
        return hashes, np.searchsorted(first, ends)

    def pieces(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and first positions of all runs of bytes that aren't spaces."""
        if len(data) >= len(self._up):
            self._up, self._down = _powers(_BASE, len(data) * 2), _powers(_UNBASE, len(data) * 2)
        space = self._spaces[data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        first, last = edge[::2], edge[1::2]
        total = np.concatenate([[np.uint64(0)], np.cumsum(self._values[data] * self._up[: len(data)], dtype=np.uint64)])
        hashes = mix((total[last] - total[first]) * self._down[first] + (last - first).astype(np.uint64))
        return hashes, first


def runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: first row, row after the last, bytes, text ends.

    Each text gets one line feed at its end, so that words and lines never
    join. Nulls are empty texts.
    """
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + run_bytes, "right")) - 1)
        lengths = np.diff(offsets[begin : end + 1])
        part = np.insert(data[offsets[begin] : offsets[end]], np.cumsum(lengths), np.uint8(0x0A))
        yield begin, end, part, np.cumsum(lengths + 1)
        begin = end


def shingles(words: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside each text, and each text's end among them.

    A text of fewer words, but not none, is a single shingle of all its words.
    """
    counts = np.diff(ends, prepend=0)
    out_counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_ends = np.cumsum(out_counts)
    text = np.repeat(np.arange(len(ends)), out_counts)
    start = np.arange(len(text)) - np.repeat(out_ends - out_counts, out_counts) + np.repeat(ends - counts, out_counts)
    result = np.zeros(len(text), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    width = counts[text]
    for k in range(size):
        word = padded[start + k]
        if (counts < size).any():
            word = np.where(width > k, word, np.uint64(0))
        result = mix(result + word) * _POSITION[k % 3]
    return mix(result), out_ends


def repeated(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once in their text, and which of those aren't the first."""
    text = np.repeat(np.arange(len(ends), dtype=np.uint64), np.diff(ends, prepend=0))
    keys = hashes ^ mix(text + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | later, later
