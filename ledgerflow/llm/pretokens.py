"""Byte-level BPE vocabularies and the pre-tokens that they encode one by one."""

from __future__ import annotations

import base64
import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import SparkSession

from ledgerflow.llm.hashing import buffers

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same with white space as Unicode defines it, which this module's \s is not.
SPLIT = regex.compile(PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))

Ranks = dict[bytes, int]

CHUNK_BYTES = 1 << 20
_LETTER, _NUMBER, _SPACE = 1, 2, 3


def read_ranks(spark: SparkSession, path: str) -> Ranks:
    """The ranks of a ``.tiktoken`` file, whose lines hold a token in base64 and its rank.

    Vocabularies have a fixed size, so the driver can hold one and send it to every task.
    """
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class WordEncoder:
    """Token ids of single pre-tokens. Each task that needs one builds its own."""

    def __init__(self, ranks: Ranks) -> None:
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, word: str) -> list[int]:
        return self._encoding.encode_ordinary(word)


@functools.cache
def _kinds() -> np.ndarray:
    """Letter, number, white space or other (0), for every code point."""
    every, kinds = "".join(map(chr, range(sys.maxunicode + 1))), np.zeros(sys.maxunicode + 1, np.uint8)
    for kind, name in ((_LETTER, "L"), (_NUMBER, "N"), (_SPACE, "White_Space")):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            kinds[run.start():run.end()] = kind
    return kinds


def _starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bytes at which pre-tokens begin, in texts that follow one another within ``bounds``."""
    codes = np.frombuffer((data.tobytes().decode() + "\0\0\0").encode("utf-32-le"), np.uint32)
    places = np.flatnonzero(data.view(np.int8) >= -64)         # first bytes of code points
    kinds, first, opens = _kinds()[codes], np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    first[np.searchsorted(places, bounds)] = True
    opens[1:] = kinds[1:] != kinds[:-1]
    opens |= first
    # The last white space before a word stands alone, or begins the word if it is a space.
    last = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~first[1:])
    opens[last] = True
    opens[last[codes[last] == ord(" ")] + 1] = False
    # An apostrophe that begins a pre-token takes one of these endings with it, but no more.
    marks = np.flatnonzero((codes == ord("'")) & opens)
    marks = marks[~first[marks + 1]]
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        found = marks[codes[marks + 1] == ord(ending[0])]
        if len(ending) == 2:
            found = found[(codes[found + 2] == ord(ending[1])) & ~first[found + 2]]
        opens[found + 1] = False
        opens[found + 1 + len(ending)] = True
    return places[np.flatnonzero(opens[:len(places)])]


def _encoded(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """The pre-tokens of a text column in chunks of whole texts, and how many each text has."""
    data, bounds = buffers(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1)
        part, edges = data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        starts = _starts(part, edges)
        offsets = np.append(starts, len(part)).astype(np.int32)
        yield np.diff(np.searchsorted(starts, edges)), pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(part)).dictionary_encode()
        row = end


def distinct(texts: pa.Array) -> pa.Array:
    """The distinct pre-tokens that ``SPLIT`` finds in a text column, as they first appear. Null counts as empty."""
    return pa.chunked_array([words.dictionary for _, words in _encoded(texts)], pa.string()).unique()


def numbered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many pre-tokens each text has, and for each its place in ``distinct``."""
    counts, places, found = [np.zeros(0, np.int64)], [], [pa.array([], pa.string())]
    for count, words in _encoded(texts):
        counts.append(count)
        places.append(words.indices.to_numpy().astype(np.uint32))
        found.append(words.dictionary)
    numbers, first = pa.concat_arrays(found).dictionary_encode().indices.to_numpy().astype(np.uint32), 0
    for place, words in zip(places, found[1:]):
        place[:] = numbers[first:first + len(words)][place]
        first += len(words)
    return np.concatenate(counts), np.concatenate([numbers[:0], *places])
