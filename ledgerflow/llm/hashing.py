"""Vectorised word, shingle and window hashes of whole Arrow text columns.

Texts stay in the UTF-8 buffer in which Arrow delivers them; words are found and hashed with
a fixed number of NumPy passes over that buffer, so the cost is a few nanoseconds a byte and
no Python object is made per word. Hashes depend only on the bytes of a word, never on the
process, the batch or the position, so they can be grouped and joined across executors.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 17

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    h = h + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64), seed=7)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int) -> None:
        self._bases = base, pow(base, -1, 2**64)
        self._tables = tuple(np.ones(1, dtype=np.uint64) for _ in self._bases)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            size = max(n, CHUNK_BYTES + 1)
            tables = []
            for base in self._bases:
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                tables.append(np.multiply.accumulate(steps))
            if size > 8 * CHUNK_BYTES:  # for one very long text: not kept
                return tables[0], tables[1]
            self._tables = tuple(tables)
        return self._tables


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Order-sensitive hash of ``values[start:end]`` for every pair of bounds."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive items, by the index of the first."""
    starts = np.arange(max(0, len(hashes) - width + 1))
    return _runs(hashes, starts, starts + width, _WORD_POWERS)


@dataclass
class Words:
    """The words of consecutive texts: byte bounds in ``data``, hashes, and the range
    ``first[d]:first[d + 1]`` of words of text ``d``; ``offsets`` bounds the texts' bytes."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, hash) of every window of ``width`` words within one text."""
        found = rolling(self.hashes, width)
        text = np.repeat(np.arange(len(self)), self.counts())[:len(found)]
        at = np.arange(len(found))
        inside = at + width <= self.first[text + 1]
        return text[inside], at[inside], found[inside]


def word_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of parts of words, without the case of A-Z; whole words hash as in ``words``."""
    return _runs(_LOWER_CODES[data], starts, ends, _BYTE_POWERS)


def line_hashes(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every line that has words, from the sequence of its words."""
    text = np.repeat(np.arange(len(found)), found.counts())
    line = np.searchsorted(np.flatnonzero(found.data == 10), found.starts)
    opens = np.ones(len(line), dtype=bool)
    opens[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(opens)
    return text[first], _runs(found.hashes, first, np.append(first[1:], len(line))[:len(first)], _WORD_POWERS)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 text bounds; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), bounds


def words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of a text column in chunks of about ``CHUNK_BYTES`` of whole texts.

    ``lower`` hashes A-Z as a-z. Memory follows the chunk, or the longest single text.
    """
    if not len(texts):
        return
    data, bounds = buffers(texts)
    row = 0
    while row < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(bounds) - 1)
        yield _words(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row], lower)
        row = end


def _words(row: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    solid = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=solid[1:-1])
    opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = solid[edges + 1]       # a text's first byte starts a word of its own
    closes[edges - 1] = solid[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    return Words(row, data, offsets, starts, ends, _runs(codes, starts, ends, _BYTE_POWERS), np.searchsorted(starts, offsets))
