"""Whole texts as NumPy arrays: word, line and n-gram hashes of Arrow batches.

A word is a maximal run of characters other than space and the ASCII controls
9 to 13. Texts are handled as UTF-8 bytes; all functions below work on a *block*,
the joined bytes of several texts, so that cost does not depend on their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0x9FB21C651E98DF25)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32
IS_SPACE = np.isin(AS_IS, list(SPACES))
IS_LETTER = (LOWER >= 97) & (LOWER <= 122) | (AS_IS >= 128)
IS_DIGIT = (AS_IS >= 48) & (AS_IS <= 57)
#: Lower case; every ASCII character but letters and digits parts words.
PLAIN = np.where(IS_LETTER | IS_DIGIT, LOWER, 32).astype(np.uint8)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        _powers, _inverses = (
            np.concatenate([[np.uint64(1)], np.full(size, x, np.uint64)]).cumprod(dtype=np.uint64)
            for x in (_BASE, _INVERSE)
        )
    return _powers, _inverses


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of consecutive texts, about ``limit`` bytes each.

    A null counts as an empty text. A text longer than the limit is a block by itself.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


class Block:
    """Hashes of a block's words, lines and character n-grams.

    ``fold`` maps each byte before hashing; bytes that it maps to a space part words.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, fold: np.ndarray = AS_IS):
        self.data, self.bounds = fold[data], bounds
        self.powers, self.inverses = _tables(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = self.data.astype(np.uint64)
        values += np.uint64(1)
        values *= self.powers[:len(data)]
        np.cumsum(values, out=self.sums[1:])
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~IS_SPACE[self.data]
        begins = solid[1:] & ~solid[:-1]
        ends = solid[:-1] & ~solid[1:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        meet = inner[solid[inner] & solid[inner + 1]]  # a word ends one text and another begins the next
        begins[meet] = ends[meet] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends)
        self.solid = solid[1:-1]
        self.word_bounds = np.searchsorted(self.starts, bounds)
        self.text_of_word = np.repeat(np.arange(len(bounds) - 1), np.diff(self.word_bounds))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def words(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def shingles_at(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows of ``size`` words that begin at ``starts``, equal to those of ``shingles``."""
    h = np.zeros(len(starts), np.uint64)
    for i in range(size):
        h = h * _STEP + words[starts + i] + np.uint64(1)
    return mixed(h + np.uint64(size))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` word hashes; fewer words than that give one window of all."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * _STEP + words[i:i + n] + np.uint64(1)
    return mixed(h + np.uint64(size))
