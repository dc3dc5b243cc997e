"""Repeated passages: removes every word that lies in a passage found elsewhere too.

A window is ``width`` consecutive words. Windows are counted over all documents, and each
word covered by a window that starts at two or more places goes, at all of them.

Most windows are unique, so a count-min sketch first tells which ones can't be. To keep it
small it counts anchors: of the shorter windows inside a full one, the one of smallest hash.
Equal windows have equal anchors, so an anchor's count, and the sketch's, which is never
lower, is at least that of any window it stands for. Only windows whose anchor seems repeated
are then grouped exactly. Those that prove unique are sent back to their documents, as the
shorter list; the others are removed. No count depends on where a copy lies, so a passage
that fills a third of all documents is combined on every executor before the shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import Batch, map_batches, with_row_key
from ledgerflow.llm.hashing import Words, mix, rolling, words

DEPTH = 2
SLICE_CELLS = 1 << 20


def remove_repeated_passages(docs: DataFrame, width: int = 35, most_sketch_bits: int = 31) -> DataFrame:
    """``docs`` with the text left (kept words joined by one space), n_words and n_removed.

    The sketch has about 16 cells for each expected anchor and at most
    ``2 ** most_sketch_bits``; beyond that it passes more windows on, and results stay the same.

    Null and empty texts have no words and give an empty text. Documents shorter than a window
    lose nothing. Rows equal in all columns count as several documents, so their passages are
    repeated. Other columns are kept, but those named like an added one are replaced. An empty
    table gives no rows. Windows are compared by 64-bit hashes.
    """
    docs = with_row_key(docs.drop("n_words", "n_removed"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchors = n_bytes / 6 * 4 / width
    bits = int(np.clip(np.ceil(np.log2(16 * anchors + 1)), 20, most_sketch_bits))
    slices = _sketch(docs, width, bits)
    repeated = docs.sparkSession.sparkContext.broadcast(slices)

    def candidates(batch: Batch) -> Batch | None:
        rows, parts = batch.column("_row").to_numpy(), []
        for found in words(batch.column("text")):
            text, at, window, likely = _likely(found, width, repeated.value, bits)
            parts.append((window[likely], rows[text[likely] + found.row], at[likely] - found.first[text[likely]]))
        window, row, at = map(np.concatenate, zip(*parts))
        return pa.record_batch([window.view(np.int64), row, at.astype(np.int32)], names=["window", "_row", "at"])

    # A window that occurs once has one row and one position, which min() returns.
    exact = map_batches(docs.select("_row", "text"), candidates, "window long, _row long, at int").groupBy("window").agg(
        F.count(F.lit(1)).alias("n"), F.min("_row").alias("_row"), F.min("at").alias("at"))
    unique = exact.where("n = 1").groupBy("_row").agg(F.collect_list("at").alias("_unique"))

    columns = [c for c in docs.columns if c not in ("text", "_row")]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}

    def clean(batch: Batch) -> Batch:
        kept, n_words, n_removed = [], [], []
        unique_at = batch.column("_unique")
        for found in words(batch.column("text")):
            text, at, _, likely = _likely(found, width, repeated.value, bits)
            gone = likely.copy()
            edges = np.searchsorted(text, np.arange(len(found) + 1))
            for d in np.flatnonzero(np.diff(edges)):
                if (lone := unique_at[found.row + int(d)]).is_valid:
                    gone[edges[d] + lone.values.to_numpy()] = False
            change = np.zeros(len(found.hashes) + 1, dtype=np.int32)
            np.add.at(change, at[gone], 1)
            np.add.at(change, at[gone] + width, -1)
            covered = np.cumsum(change[:-1]) > 0
            removed = np.concatenate(([0], np.cumsum(covered)))[found.first]
            n_words += found.counts().tolist()
            n_removed += np.diff(removed).tolist()
            kept += _joined(found, ~covered)
        return pa.record_batch([*map(batch.column, columns), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                               names=[*columns, "text", "n_words", "n_removed"])

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), "text string, n_words long, n_removed long"])
    cleaned = map_batches(docs.join(unique, "_row", "left").select(*columns, "text", "_unique"), clean, schema)
    return cleaned.select(*[c for c in docs.columns if c != "_row"], "n_words", "n_removed")


def _joined(found: Words, keep: np.ndarray) -> list[str]:
    """The kept words of each text, joined by one space."""
    out = []
    for d in range(len(found)):
        a, b = found.first[d], found.first[d + 1]
        starts, ends = found.starts[a:b][keep[a:b]], found.ends[a:b][keep[a:b]]
        # Word bytes and one space after each; the last space is cut off.
        inside = np.zeros(found.offsets[d + 1] - found.offsets[d] + 2, dtype=np.int8)
        inside[starts - found.offsets[d]] += 1
        inside[ends - found.offsets[d] + 1] -= 1
        mask = np.cumsum(inside[:-1], dtype=np.int8) > 0
        raw = np.append(found.data[found.offsets[d]:found.offsets[d + 1]], np.uint8(32))
        spaced = raw.copy()
        spaced[ends - found.offsets[d]] = 32
        out.append(spaced[mask][:-1].tobytes().decode("utf-8", "replace"))
    return out


def _anchors(found: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, hash) of every window, and the index of its leftmost smallest inner window."""
    text, at, window = found.windows(width)
    short = width // 2 + 1
    inner = mix(rolling(found.hashes, short), seed=3)
    best = np.arange(len(inner))
    span, need = 1, width - short + 1
    while span < need and len(best):
        step = min(span, need - span)
        left, right = best[:-step], best[step:]
        best = np.where(inner[right] < inner[left], right, left)
        span += step
    return text, at, window, best[at] if len(at) else at


def _cells(found: Words, places: np.ndarray, width: int, bits: int) -> np.ndarray:
    """The sketch cell of the inner window at each place, one row for each hash function."""
    inner = rolling(found.hashes, width // 2 + 1)[places]
    per_row = np.uint64(64 - (bits - 1))
    return np.stack([(mix(inner, seed=11 + k) >> per_row) + np.uint64(k << (bits - 1)) for k in range(DEPTH)])


def _likely(found: Words, width: int, sketch: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window as (text, first word, hash), and whether the sketch counts it twice or more."""
    text, at, window, anchor = _anchors(found, width)
    places, back = np.unique(anchor, return_inverse=True)
    cells = _cells(found, places, width, bits)
    hit = np.ones(len(places), dtype=bool)
    for row in cells:
        hit &= (sketch[row >> np.uint64(3)] >> (row & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return text, at, window, hit[back] if len(at) else np.zeros(0, dtype=bool)


def _sketch(docs: DataFrame, width: int, bits: int) -> np.ndarray:
    """One bit for each cell of the merged sketch: set where the count is two or more.

    Every task counts the anchors it sees; slices of the counts are then added up apart.
    """
    size = min(SLICE_CELLS, 1 << bits)

    def count(batches: Iterator[Batch]) -> Iterator[Batch]:
        held, n = [], 0
        for batch in batches:
            for found in words(batch.column("text")):
                places = np.unique(_anchors(found, width)[3])
                held.append(_cells(found, places, width, bits).ravel())
                n += len(held[-1])
            if n > 1 << 23:
                yield packed(np.concatenate(held))
                held, n = [], 0
        if n:
            yield packed(np.concatenate(held))

    def packed(cells: np.ndarray) -> Batch:
        """A slice's cells, each up to twice, as gaps between sorted numbers."""
        cells.sort()
        again = np.zeros(len(cells), dtype=bool)
        again[2:] = cells[2:] == cells[:-2]
        cells = cells[~again]
        owner = (cells // np.uint64(size)).astype(np.int32)
        edges = np.flatnonzero(np.diff(owner, prepend=-1))
        blobs = [zlib.compress(np.diff(part % np.uint64(size), prepend=np.uint64(0)).astype(np.uint32).tobytes(), 1)
                 for part in np.split(cells, edges[1:])]
        return pa.record_batch([pa.array(owner[edges]), pa.array(blobs, pa.binary())], names=["slice", "cells"])

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.uint8)
        for part in parts:
            for blob in part["cells"]:
                cells = np.cumsum(np.frombuffer(zlib.decompress(blob), dtype=np.uint32), dtype=np.uint32)
                once = np.unique(cells)
                total[once] = np.minimum(total[once] + 1, 2)
                total[cells[1:][cells[1:] == cells[:-1]]] = 2
        yield pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(total >= 2, bitorder="little").tobytes()]})

    counted = docs.select("text").mapInArrow(count, "slice int, cells binary")
    merged = counted.groupBy("slice").applyInPandas(merge, "slice int, bits binary")
    sketch = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for row in merged.collect():
        sketch[row["slice"] * size // 8:(row["slice"] + 1) * size // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return sketch
