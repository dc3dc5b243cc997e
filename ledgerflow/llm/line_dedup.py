"""Repeated lines: removes later copies of passages of three or more lines.

Every three consecutive lines of a document form a window. Of all windows with the same lines
the first one, by doc_id and then position, stays; the lines that any other one covers go. The
first place of each window comes from one aggregate, which is combined on every executor
before the shuffle, so a passage that a third of all documents carry costs no more than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import Batch, map_batches, with_row_key
from ledgerflow.llm.hashing import Words, line_hashes, rolling, words

WINDOW = 3


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the text left after the removal, and n_lines and n_removed.

    Lines end at line feeds; lines of white space alone are not counted, stand in no window
    and stay. Lines are equal when their words are. Documents of fewer than three lines stay
    as they are, as do null texts. Rows equal in doc_id and text stay or go alike; a null
    doc_id comes last. Other columns are kept, but those named like an added one are replaced.
    An empty table gives no rows.
    """
    docs = with_row_key(docs.drop("n_lines", "n_removed"))
    windows = map_batches(docs.select("doc_id", "_row", "text"), _windows, "window long, doc_id long, _row long, line int")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row", "line")
    first = windows.groupBy("window").agg(F.min(place).alias("place"))
    kept = first.groupBy(F.col("place._row").alias("_row")).agg(F.collect_list("place.line").alias("_first"))
    columns = [c for c in docs.columns if c not in ("text", "_row")]
    found = docs.join(kept, "_row", "left")
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns)
    cleaned = map_batches(found.select(*columns, "text", "_first"), _clean,
                          ", ".join(filter(None, [schema, "text string, n_lines long, n_removed long"])))
    return cleaned.select(*[c for c in docs.columns if c != "_row"], "n_lines", "n_removed")


def _line_windows(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, line within it, hash) of every window, and the number of lines of each text."""
    text, hashes = line_hashes(found)
    counts = np.bincount(text, minlength=len(found))
    first = np.concatenate(([0], np.cumsum(counts)))
    rolled = rolling(hashes, WINDOW)
    at = np.arange(len(rolled))
    inside = at + WINDOW <= first[text[:len(rolled)] + 1]
    owner = text[:len(rolled)][inside]
    return owner, at[inside] - first[owner], rolled[inside], counts


def _windows(batch: Batch) -> Batch:
    ids, rows = batch.column("doc_id"), batch.column("_row")
    parts = []
    for found in words(batch.column("text")):
        text, line, window, _ = _line_windows(found)
        at = pa.array(text + found.row)
        parts.append(pa.record_batch([pa.array(window.view(np.int64)), ids.take(at).cast(pa.int64()), rows.take(at), pa.array(line.astype(np.int32))],
                                     names=["window", "doc_id", "_row", "line"]))
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if sum(map(len, parts)) else None


def _clean(batch: Batch) -> Batch:
    texts = batch.column("text").to_pylist()
    kept = batch.column("_first")
    n_lines, n_removed = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for found in words(batch.column("text")):
        text, line, _, counts = _line_windows(found)
        n_lines[found.row:found.row + len(found)] = counts
        edges = np.searchsorted(text, np.arange(len(found) + 1))
        for d in np.flatnonzero(np.diff(edges)):
            row = found.row + int(d)
            later = np.ones(edges[d + 1] - edges[d], dtype=bool)
            if kept[row].is_valid:
                later[kept[row].values.to_numpy()] = False
            if later.any():
                covered = np.convolve(later, np.ones(WINDOW, dtype=int)) > 0
                texts[row] = _without(texts[row], covered)
                n_removed[row] = covered.sum()
    rest = [c for c in batch.schema.names if c not in ("text", "_first")]
    return pa.record_batch([*map(batch.column, rest), pa.array(texts, pa.string()), pa.array(n_lines), pa.array(n_removed)],
                           names=[*rest, "text", "n_lines", "n_removed"])


def _without(text: str, covered: np.ndarray) -> str:
    out, at = [], 0
    for line in text.split("\n"):
        counted = bool(line.strip(" \t\x0b\x0c\r"))
        if not (counted and covered[at]):
            out.append(line)
        at += counted
    return "\n".join(out)
