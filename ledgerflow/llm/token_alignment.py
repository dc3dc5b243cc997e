"""How two tokenizers cut the same texts: a byte-level BPE (A) and a SentencePiece model (B).

Byte offsets at which a token of either side ends cut a text into groups. The last tokens of a
group are linked, and a link weighs as much as its pair of ids occurs in the whole corpus.

1. Documents are shuffled by their full text, so each distinct text is tokenised and aligned
   once, however many copies it has. Its links are written down.
2. Pair counts are sums over those links, weighted by the number of copies. Of two tokens that
   end together one is a suffix of the other, so there are at most as many pairs as the tokens
   of both vocabularies have bytes: the counts fit into every task at any corpus size.
3. Each distinct text's measures are joined to the documents that hold it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import Batch, map_batches
from ledgerflow.llm.pretokens import PATTERN, Ranks
from ledgerflow.session import written

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
AT_ONCE = 1 << 17  # characters aligned at a time

#: Neither side has tokens that go on after a space between two words, so texts can be cut there.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


@dataclass
class Vocabularies:
    """Ranks of A and the model of B. They have a fixed size, so every task gets them."""

    a: Ranks
    b: bytes


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: its own where that is
    visible in Latin-1; the letters from 256 on stand for the others in order."""
    visible = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}


def read_vocabularies(byte_model: str, piece_model: str) -> Vocabularies:
    """From a byte-level tokenizer's JSON file and a SentencePiece model.

    The ids of A must follow the order of its merges, as those of the usual vocabularies do.
    """
    with open(byte_model, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters, vocabulary = byte_letters(), model["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{byte_model}: ids don't follow the order of merges")
    with open(piece_model, "rb") as file:
        return Vocabularies({bytes(map(letters.get, t)): i for t, i in vocabulary.items() if set(t) <= letters.keys()}, file.read())


class Aligner:
    """Aligns texts. Each task builds its own."""

    def __init__(self, files: Vocabularies) -> None:
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=files.a, special_tokens={})
        a_bytes = [b""] * (max(files.a.values()) + 1)
        for token, i in files.a.items():
            a_bytes[i] = token
        self._b = sentencepiece.SentencePieceProcessor(model_proto=files.b)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._whole = any("▁" in p.lstrip("▁") for p in pieces)
        self._bytes = a_bytes, b_bytes
        self._sizes = tuple(np.array(list(map(len, side))) for side in self._bytes)
        #: Every id as text: within a group and at its end, for B also at the end of a part.
        self._names = np.array([f"{i}{end}" for side, ends in ((a_bytes, ",|"), (b_bytes, ",;\n")) for end in ends for i in range(len(side))], dtype=object)

    def texts(self, texts: list[str]) -> list[tuple[int, int, str, bytes]]:
        """Tokens of A and of B, digest of the groups, and the links as pairs of 32-bit ids.

        Zeros where the tokens' bytes are not those of the text after a space.
        """
        counts, odd = np.zeros((len(texts), 2), np.int64), set()
        digests, links = [hashlib.sha256() for _ in texts], [[] for _ in texts]
        for rows, parts in self._parts(texts):
            for row, found in zip(rows, self._align(parts)):
                if found is None:
                    odd.add(row)
                    continue
                digests[row].update(((";" if links[row] else "") + found[2]).encode())
                counts[row] += found[:2]
                links[row].append(found[3])
        return [(0, 0, "", b"") if row in odd or not links[row] else (*n, digests[row].hexdigest(), b"".join(links[row])) for row, n in enumerate(counts.tolist())]

    def _parts(self, texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
        """(rows, parts) of about ``AT_ONCE`` characters; long texts are cut between words."""
        rows, parts, size = [], [], 0
        for row, text in enumerate(texts):
            at = 0
            while at < len(text):
                cut = None if self._whole else _BETWEEN_WORDS.search(text, at + AT_ONCE)
                end = cut.start() if cut else len(text)
                rows.append(row)
                parts.append(text[at:end])
                size, at = size + end - at, end + 1
                if size >= AT_ONCE:
                    yield rows, parts
                    rows, parts, size = [], [], 0
        if rows:
            yield rows, parts

    def _align(self, parts: list[str]) -> list[tuple[int, int, str, bytes] | None]:
        """Both counts, the groups as text and the links of each part, None where bytes differ."""
        a = [self._a.encode_to_numpy(" " + part, disallowed_special=()) for part in parts]  # gives back every text
        b = self._b.encode(parts, num_threads=1)
        fits = [b"".join(map(self._bytes[1].__getitem__, ids)) == b" " + part.encode() for ids, part in zip(b, parts)]
        sides = [[ids for ids, fit in zip(side, fits) if fit] for side in (a, b)]
        counts = [np.fromiter(map(len, side), np.int64, len(side)) for side in sides]
        a = np.concatenate([np.zeros(0, np.int64), *sides[0]])
        b = np.fromiter(chain.from_iterable(sides[1]), np.int64, counts[1].sum())
        groups, links = self._groups(a, b, np.cumsum(counts[1]) - 1)
        out, at = [], 0
        for n_a, n_b, text in zip(*map(np.ndarray.tolist, counts), groups):
            end = at + 8 * text.count("|")
            out.append((n_a, n_b, text, links[at:end]))
            at = end
        found = iter(out)
        return [next(found) if fit else None for fit in fits]

    def _groups(self, a: np.ndarray, b: np.ndarray, last: np.ndarray) -> tuple[list[str], bytes]:
        """The groups of each part as text, and all links. ``last`` tells where parts end in ``b``.

        Both sides hold the same bytes, so tokens that end together have the same running length.
        """
        ends_a, ends_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        marks = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, np.int8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        closes_a, closes_b = marks[ends_a] == 3, marks[ends_b] == 3
        links = np.stack([a[closes_a], b[closes_b]], axis=1).astype("<u4").tobytes()
        style = closes_b.astype(np.int64)
        style[last] = 2
        n_a, n_b = map(len, self._bytes)
        before = np.concatenate(([0], np.flatnonzero(closes_b) + 1))[np.cumsum(closes_a) - closes_a]  # tokens of B in earlier groups
        upto = (np.flatnonzero(closes_a) + 1)[np.cumsum(closes_b) - closes_b]                         # tokens of A up to this group
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + before] = a + n_a * closes_a
        names[np.arange(len(b)) + upto] = b + n_b * style + 2 * n_a
        return "".join(self._names[names].tolist()).split("\n"), links


def _keys(links: bytes) -> np.ndarray:
    """One 64-bit number for each link."""
    pairs = np.frombuffer(links, "<u4").astype(np.int64)
    return pairs[::2] << 32 | pairs[1::2]


def align_distinct(docs: DataFrame, files: Vocabularies) -> DataFrame:
    """text_sha256, copies, n_a, n_b, groups_sha256 and ``links`` (packed) of each distinct text."""
    texts = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    sent = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[Batch]) -> Iterator[Batch]:
        aligner = Aligner(sent.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                n_a, n_b, groups, links = zip(*aligner.texts(part.column("text").to_pylist()))
                yield pa.record_batch([part.column("text_sha256"), part.column("copies"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups), pa.array(links, pa.binary())],
                                      names=["text_sha256", "copies", "n_a", "n_b", "groups_sha256", "links"])

    return texts.select("text", "copies", F.sha2("text", 256).alias("text_sha256")).mapInArrow(
        run, "text_sha256 string, copies long, n_a long, n_b long, groups_sha256 string, links binary")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """a, b and ``links``: how many links of the corpus hold each pair of ids."""

    def count(batch: Batch) -> Batch | None:
        parts = [_keys(blob) for blob in batch.column("links").to_pylist()]
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        times = np.bincount(place, np.repeat(batch.column("copies").to_numpy().astype(float), list(map(len, parts))), len(keys))
        return pa.record_batch([pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(times.astype(np.int64))], names=["a", "b", "links"])

    return map_batches(aligned.select("copies", "links"), count, "a long, b long, links long").groupBy("a", "b").agg(F.sum("links").alias("links"))


def align(docs: DataFrame, files: Vocabularies) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every row.

    n_a and n_b count tokens. n_best counts links whose pair is, for its token of B, the most
    frequent one of the corpus, ties included; count_sum adds up the pair counts of all links.
    groups_sha256 stands for the ids of all groups (``a1,a2|b1;a3|b2``).

    Null and empty texts have zeros and an empty groups_sha256, as have texts that a tokenizer
    doesn't give back byte by byte. Repeated rows give repeated rows; other columns are ignored.
    An empty table gives no rows.
    """
    aligned = written(align_distinct(docs, files), "aligned-texts")
    counts = pair_counts(aligned).toArrow()  # no more rows than the vocabularies have bytes
    a, b, links = (counts.column(c).to_numpy() for c in ("a", "b", "links"))
    order = np.argsort(a << 32 | b)
    keys, links, b = (a << 32 | b)[order], links[order], b[order]
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, links)
    sent = docs.sparkSession.sparkContext.broadcast((keys, links, links == most[b]))

    def measure(batch: Batch) -> Batch:
        keys, links, best = sent.value
        rows = []
        for blob in batch.column("links").to_pylist():
            at = np.searchsorted(keys, _keys(blob))
            rows.append((len(at), int(best[at].sum()), int(links[at].sum())))
        n, n_best, total = (pa.array(c, pa.int64()) for c in zip(*rows))
        return pa.record_batch([batch.column("text_sha256"), batch.column("n_a"), batch.column("n_b"), n, n, n_best, total, batch.column("groups_sha256")],
                               names=["text_sha256", *MEASURES, "groups_sha256"])

    measured = map_batches(aligned, measure, f"text_sha256 string, {', '.join(f'{c} long' for c in MEASURES)}, groups_sha256 string")
    found = docs.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(measured, "text_sha256", "left")
    return found.select("doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
