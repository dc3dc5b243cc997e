"""Byte-level BPE: token ids of whole texts, with every distinct word encoded once.

1. Documents are read in blocks. A block keeps its distinct pre-tokens, numbered, and for each
   document the sequence of their numbers, which holds the positions.
2. The blocks' words are dealt out by hash. Where the occurrences of a word meet it is encoded,
   once for all blocks, and each block gets the ids of its words back.
3. Ids are joined to the sequences by word number, which puts them together by position.

Words travel in packed lists and sequences as small compressed numbers, so what is moved is a
fraction of the text. A word that stands in every text is one entry of each block. The texts
are split twice, once for the words and once for the sequences, which saves writing either.
Documents leave a block in small parts, so a task holds the ids of one part at a time.
Splitting and numbering work on whole columns, so no Python object is made for each word.

Decoding joins the table of token bytes to the ids.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerflow.llm.arrow import Batch, lists
from ledgerflow.llm.hashing import buffers, word_slices
from ledgerflow.llm.pretokens import Ranks, WordEncoder, distinct, numbered

BLOCK_BYTES = 1 << 24
AT_ONCE = 1 << 18  # words put together at a time, or those of one longer text
_PACKED = pa.schema([("block", pa.int64()), ("share", pa.int32()), ("rows", pa.binary()), ("numbers", pa.binary()), ("words", pa.binary())])


def _pack(values: np.ndarray) -> bytes:
    """Numbers under 2**32, compressed with all low bytes first."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(blob), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _table(column: pa.Array) -> bytes:
    """One column as a compressed Arrow stream, nulls included."""
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([column], names=["doc_id"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def encode(docs: DataFrame, ranks: Ranks, shares: int = 64) -> DataFrame:
    """doc_id and ``tokens``, an array of ids, for every row, without special tokens.

    ``shares`` is the number of parts into which words are dealt. A task holds the distinct
    words of one part, so the number should grow with the corpus.

    ``docs`` is read twice and must give the same rows in the same partitions, as tables do;
    write the result of a shuffle first. A difference fails the job.

    Null and empty texts have an empty array. Repeated rows give repeated rows; other columns
    are ignored. An empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def blocks(part: Callable[[int, Batch], Batch]) -> Callable[[Iterator[Batch]], Iterator[Batch]]:
        def run(batches: Iterator[Batch]) -> Iterator[Batch]:
            name = TaskContext.get().partitionId() << 32
            for batch in batches:
                _, bounds = buffers(batch.column("text"))
                at = 0
                while at < len(batch):
                    end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, side="right")) - 1)
                    yield part(name, batch.slice(at, end - at))
                    name, at = name + 1, end
        return run

    def encoded(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, known = WordEncoder(sent.value), {}
        for part in parts:
            out = []
            for blob in part["words"]:
                ids = []
                for word in pa.ipc.open_stream(blob).read_all().column(0).to_pylist():
                    if word not in known:
                        known[word] = array("I", encoder(word)).tobytes()
                    ids.append(known[word])
                counts = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
                out.append(_pack(np.concatenate([counts, np.frombuffer(b"".join(ids), np.uint32)])))
            yield part[["block", "share", "rows", "numbers"]].assign(words=out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts, packed = docs.select("doc_id", "text"), "block long, share int, rows binary, numbers binary, words binary"
    words = texts.mapInArrow(blocks(lambda name, docs: _words(name, docs, shares)), packed)
    ids = words.groupBy("share").applyInPandas(encoded, packed)
    sequences = texts.mapInArrow(blocks(_sequences), packed)
    return sequences.unionByName(ids).groupBy("block").applyInArrow(_reassembled, f"doc_id {kind}, tokens array<int>")


def _words(name: int, docs: Batch, shares: int) -> Batch:
    """The distinct words of a block with their numbers, one row for each share."""
    words = distinct(docs.column("text"))
    data, bounds = buffers(words)
    dealt, rows = np.zeros(len(words), np.uint64), []
    for at in range(0, len(words), 10_000):
        ends = bounds[at:at + 10_001]
        dealt[at:at + 10_000] = word_slices(data[ends[0]:ends[-1]], ends[:-1] - ends[0], ends[1:] - ends[0]) % np.uint64(shares)
    for share in np.unique(dealt).tolist():
        numbers = np.flatnonzero(dealt == share)
        rows.append({"block": name, "share": share, "numbers": _pack(np.diff(numbers, prepend=0)), "words": _table(words.take(pa.array(numbers)))})
    return pa.RecordBatch.from_pylist(rows, schema=_PACKED)


def _sequences(name: int, docs: Batch) -> Batch:
    """The word numbers of a block's texts by position, and the doc_ids, as share -1."""
    counts, numbers = numbered(docs.column("text"))
    return pa.RecordBatch.from_pylist([{"block": name, "share": -1, "rows": _table(docs.column("doc_id")), "numbers": _pack(counts), "words": _pack(numbers)}], schema=_PACKED)


def _reassembled(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequences, places, sizes, ids = None, [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]
    for row in (row for batch in block for row in batch.to_pylist()):
        if row["share"] < 0:
            sequences = row
            continue
        places.append(np.cumsum(_unpack(row["numbers"]), dtype=np.int64))
        values = _unpack(row["words"])
        sizes.append(values[:len(places[-1])])
        ids.append(values[len(places[-1]):])
    words = _unpack(sequences["words"]) if sequences else places[0]
    places, sizes, ids = np.concatenate(places), np.concatenate(sizes).astype(np.int64), np.concatenate(ids).astype(np.int32)
    if not sequences or len(places) != (words.max() + 1 if len(words) else 0):
        raise ValueError("the documents gave other rows when they were read again; write them first")
    order = np.argsort(places)                              # by word number
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    rows = pa.ipc.open_stream(sequences["rows"]).read_all().column(0).combine_chunks()
    bounds, at = np.concatenate(([0], np.cumsum(_unpack(sequences["numbers"]), dtype=np.int64))), 0
    while at < len(rows):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + AT_ONCE, side="right")) - 1)
        part = words[bounds[at]:bounds[end]]
        ends = np.concatenate(([0], np.cumsum(sizes[part])))
        found = ids[np.repeat(starts[part] - ends[:-1], sizes[part]) + np.arange(ends[-1])]
        yield pa.record_batch([rows.slice(at, end - at), lists(found, np.diff(ends[bounds[at:end + 1] - bounds[at]]))], names=["doc_id", "tokens"])
        at = end


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """``encoded`` with ``bytes``, the bytes that its ``tokens`` stand for.

    Null tokens give null, an empty array no bytes. Unknown ids fail the job. Other columns
    are kept, but one named bytes is replaced.
    """
    encoded = encoded.drop("bytes")
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    sent = encoded.sparkSession.sparkContext.broadcast(table)

    def join(batches: Iterator[Batch]) -> Iterator[Batch]:
        known = pa.array(sent.value, pa.binary())
        for part in (batch.slice(at, 500) for batch in batches for at in range(0, len(batch), 500)):
            tokens = part.column("tokens")
            bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy())))
            whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), known.take(tokens.flatten())), b"")
            yield pa.record_batch([*part.columns, pc.if_else(tokens.is_valid(), whole, None)], names=[*part.schema.names, "bytes"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(join, f"{kinds}, bytes binary")
