"""Phrases of two to five words that stand together more often than chance would have them.

Each place of a text where a word begins gives a window of up to five words. Windows are counted
in a trie over their first words whose leaves are hash tables; a table that grows too large
bursts into one for each next word. When a task holds enough windows, its largest subtrees are
written as sorted runs and forgotten, so memory stays bounded.

Runs are cut at fixed windows and the cuts meet in one part each. There, the count of a phrase is
the sum over all windows that begin with it. Cuts follow the windows' distribution, as those of
a range partitioning do, so a word or a pair that begins a third of all windows is spread over
many parts; phrases that a cut divides are added up at the end.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import Batch, map_batches
from ledgerflow.session import written

LONGEST = 5
#: Bytes of text between the windows from which cuts are taken, and of text in each part.
PROBE_BYTES, PART_BYTES = 1 << 14, 1 << 22
#: Windows that a task holds at most, and those of one table before it bursts.
HELD, BURST = 250_000, 1 << 14

_PIECES = re.compile(rb"[.,;:!?\n-\r]+")
_END = b"\0"  # ends each item of a window, and sorts before all that words are made of


def _escaped(data: bytes) -> bytes:
    """Without zero bytes, in the same order of words."""
    return data.replace(b"\1", b"\1\4").replace(b"\0", b"\1\2") if b"\0" in data or b"\1" in data else data


def _language(name: str) -> bytes:
    """A language as the first item of windows; line feeds separate windows."""
    return _escaped(name.encode()).replace(b"\n", b"\1\3") + _END


def _plain(data: bytes) -> str:
    return re.sub(rb"\x01([\x02-\x04])", lambda m: {b"\2": b"\0", b"\3": b"\n", b"\4": b"\1"}[m[1]], data).decode()


def _pieces(text: str) -> Iterator[list[bytes]]:
    """The words of each piece, A-Z in lower case."""
    for piece in _PIECES.split(_escaped(text.encode().lower())):
        if words := piece.split():
            yield words


class PhraseTrie:
    """Window counts by language and first words."""

    def __init__(self) -> None:
        self._tables: dict[bytes, dict[bytes, int]] = {}
        self._burst: set[bytes] = set()
        self.held = 0

    def add(self, language: bytes, words: list[bytes]) -> None:
        tables, burst = self._tables, self._burst
        for i, word in enumerate(words):
            first, at = language + word + _END, i + 1
            while first in burst and at < min(len(words), i + LONGEST):
                first, at = first + words[at] + _END, at + 1
            rest, table = _END.join(words[at:i + LONGEST]), tables.get(first)
            if table is None:
                table = tables[first] = {}
            if rest in table:
                table[rest] += 1
            else:
                table[rest] = 1
                self.held += 1
                if len(table) > BURST and at < i + LONGEST:
                    self._split(first)

    def _split(self, first: bytes) -> None:
        self._burst.add(first)
        for rest, count in self._tables.pop(first).items():
            word, _, rest = rest.partition(_END)
            self._tables.setdefault(first + word + _END if word else first, {})[rest] = count

    def spill(self, share: float = 1.0) -> tuple[list[bytes], np.ndarray]:
        """Takes out the largest subtrees with ``share`` of the windows: sorted windows and counts."""
        taken, left = [], self.held * (1 - share)
        for first in sorted(self._tables, key=lambda k: -len(self._tables[k])):
            if self.held <= left:
                break
            taken.append(first)
            self.held -= len(self._tables[first])
        windows, counts = [], []
        for first in sorted(taken):
            table = self._tables.pop(first)
            for rest in sorted(table):
                windows.append(first + rest + _END if rest else first)
                counts.append(table[rest])
        return windows, np.array(counts, "<u4")


def _runs(windows: list[bytes], counts: np.ndarray, cuts: list[bytes]) -> Batch:
    """One packed run for each part that the sorted windows reach."""
    pack, rows, at, part = zstandard.ZstdCompressor(3).compress, [], 0, 0
    while at < len(windows):
        while part < len(cuts) and cuts[part] <= windows[at]:
            part = part + 1 if part + 1 == len(cuts) or cuts[part + 1] > windows[at] else _after(cuts, windows[at])
        end = bisect_left(windows, cuts[part], at) if part < len(cuts) else len(windows)
        rows.append((part, pack(b"\n".join(windows[at:end])), pack(counts[at:end].tobytes())))
        at = end
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=["part", "windows", "counts"])


def _after(cuts: list[bytes], window: bytes) -> int:
    """The part of ``window``: cuts at or before it lie behind."""
    at = bisect_left(cuts, window)
    return at + 1 if at < len(cuts) and cuts[at] == window else at


def _cuts(docs: DataFrame) -> list[bytes]:
    """Windows that deal out all others about evenly, one for each ``PART_BYTES`` of text."""

    def probe(batch: Batch) -> Batch | None:
        found = []
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            data = text.encode()
            for at in range(zlib.crc32(data) % PROBE_BYTES, len(data), PROBE_BYTES):
                near = data[at:at + 400]
                words = _PIECES.split(near[near.find(b" "):].lower(), maxsplit=1)[0].split()[:LONGEST]
                found.append(_language(language) + b"".join(_escaped(word) + _END for word in words))
        return pa.record_batch([pa.array(found, pa.binary())], names=["window"]) if found else None

    probes = written(map_batches(docs, probe, "window binary"), "phrase-cuts")
    parts = max(1, probes.count() * PROBE_BYTES // PART_BYTES)
    least = probes.repartitionByRange(parts, "window").groupBy(F.spark_partition_id()).agg(F.min("window").alias("window"))
    return sorted({bytes(row.window) for row in least.collect()})[1:]


def _merge(cuts: list[bytes], least: int, part: int, runs: pa.Table) -> pa.Table:
    """Phrases of one part that are frequent, or that a cut may divide, with their counts."""
    unpack = zstandard.ZstdDecompressor().decompress
    opened = lambda: ((unpack(w.as_py()).split(b"\n"), np.frombuffer(unpack(c.as_py()), "<u4").tolist()) for w, c in zip(runs.column("windows"), runs.column("counts")))
    divided = set()
    for cut in cuts[max(0, part - 1):part + 1]:
        items = cut.split(_END)[:-1]
        divided.update(b"".join(i + _END for i in items[:k]) for k in range(1, len(items) + 1))

    counts: dict[bytes, int] = {}
    for windows, times in opened():          # by language and two words first: most are rare
        for window, n in zip(windows, times):
            end = window.find(_END, window.find(_END, window.find(_END) + 1) + 1) + 1
            first = window[:end] if end else window
            counts[first] = counts.get(first, 0) + n
    shorter: dict[bytes, int] = {}
    for first, n in counts.items():          # each without its last word
        prefix = first[:first.rfind(_END, 0, -1) + 1]
        shorter[prefix] = shorter.get(prefix, 0) + n
    languages: dict[bytes, int] = {}
    for prefix, n in shorter.items():
        language = prefix[:prefix.find(_END) + 1]
        languages[language] = languages.get(language, 0) + n
        if prefix != language:
            counts[prefix] = counts.get(prefix, 0) + n
    kept = {p: n for p, n in counts.items() if n >= least or p in divided} | languages
    longer: dict[bytes, int] = {}
    for windows, times in opened():
        for window, n in zip(windows, times):
            end = window.find(_END, window.find(_END, window.find(_END) + 1) + 1) + 1
            if end and end < len(window) and window[:end] in kept:
                while end := window.find(_END, end) + 1:
                    prefix = window[:end]
                    longer[prefix] = longer.get(prefix, 0) + n
    kept.update((p, n) for p, n in longer.items() if n >= least or p in divided)
    rows = [[_plain(i) for i in prefix.split(_END)[:-1]] for prefix in kept]
    return pa.table([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1:] for r in rows], pa.list_(pa.string())), pa.array(list(kept.values()), pa.int64())], names=["lang", "words", "n"])


def phrase_counts(docs: DataFrame, least: int = 100) -> DataFrame:
    """lang, ``words`` and ``n``: occurrences of every phrase of up to five words, if ``least`` or more.

    An empty phrase stands for each language's number of words. Phrases lie within pieces, which
    end at ``.,;:!?`` and line ends. A null lang counts as ``und``; null texts hold no words.
    """
    docs = docs.where("text != ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    cuts = _cuts(docs)
    sent = docs.sparkSession.sparkContext.broadcast(cuts)

    def count(batches: Iterator[Batch]) -> Iterator[Batch]:
        trie = PhraseTrie()
        for batch in batches:
            for language, text in zip(batch.column("lang"), batch.column("text")):
                language = _language(language.as_py())
                for words in _pieces(text.as_py()):
                    trie.add(language, words)
                    if trie.held > HELD:
                        yield _runs(*trie.spill(0.7), sent.value)
        if trie.held:
            yield _runs(*trie.spill(), sent.value)

    merge = lambda key, runs: _merge(sent.value, least, key[0].as_py(), runs)
    runs = docs.mapInArrow(count, "part int, windows binary, counts binary")
    found = runs.groupBy("part").applyInArrow(merge, "lang string, words array<string>, n long")
    return found.groupBy("lang", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.size("words") == 0))


def _parts(words: Column, longest: Column) -> Column:
    """All shorter phrases of two words or more within ``words``."""
    return F.flatten(F.transform(F.sequence(F.lit(2), longest - 1), lambda k: F.transform(
        F.sequence(F.lit(1), longest - k + 1), lambda at: F.slice(words, at, k))))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    A phrase of two to five words that occurs a times, cut into parts that occur l and r times
    among n words, scores floor(1000 a n / (l r)) at its weakest cut, of ties the first. Phrases
    inside a longer one that occurs at least ``percent`` % as often are left out. Equal scores
    rank by a, largest first, and then by the phrase's bytes.

    Texts are read as by ``phrase_counts``. Repeated rows count each time; columns but lang and
    text are ignored. An empty table gives no rows.
    """
    counts = written(phrase_counts(docs, least), "phrases")
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    inside = phrases.where(F.size("words") > 2).select("lang", F.explode(_parts(F.col("words"), F.size("words"))).alias("words"), "a")
    inside = inside.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    cut = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    left, right = (counts.select("lang", F.col("words").alias(side), F.col("n").alias(n)) for side, n in (("left", "l"), ("right", "r")))
    cut = cut.withColumns({"left": F.slice("words", F.lit(1), F.col("cut")), "right": F.slice("words", F.col("cut") + 1, F.size("words"))})
    total = counts.where(F.size("words") == 0).select("lang", "n")
    exact = "cast(a as decimal(20, 0)) * cast(n as decimal(18, 0)) * 1000 div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(total, "lang").withColumn("score", F.expr(exact))
    weakest = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    kept = weakest.join(inside, ["lang", "words"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))
    found = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "at.l", "at.r", "n", "at.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = lambda df, *by: df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    first = ranked(found.withColumn("share", F.abs(F.hash("phrase")) % 64), "lang", "share")  # no language is sorted whole
    return ranked(first, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
