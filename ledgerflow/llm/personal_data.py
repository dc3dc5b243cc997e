"""Personal data in texts: email addresses, IP addresses, payment cards and phone numbers.

Rules find the usual written forms in every whole text. A character-level BiLSTM-CRF then adds
forms that the rules don't cover, such as phone numbers without a country code, card numbers
grouped by dots, or addresses written with "at". It is trained from labelled spans: those the
rules find in a bounded sample of the same texts, partly rewritten into such forms.

Every form that the model knows holds a digit, an at sign, the word "at" in brackets or that word
before a dotted name, so it reads overlapping windows around those places alone. Each character takes its label
from the window in which it lies most central, and spans are read off the joined labels.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import sequence_tagger as tagger
from ledgerflow.llm.arrow import Batch, map_batches
from ledgerflow.llm.hashing import buffers

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPOKEN_AT = r" at [A-Za-z0-9-]+[.][A-Za-z]"
_TRIGGER = re.compile(r"[0-9@]|[\[(]at[\])]|" + _SPOKEN_AT)
_SYMBOLS = "@.+-()[]_%:/=\"', \n"

WINDOW, STEP = 64, 32
MARGIN = (WINDOW - STEP) // 2
N_CODES = 26 + len(_SYMBOLS) + 4


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def valid(kind: str, text: str) -> bool:
    """Whether a written form can be real: the check digit, number ranges and lengths."""
    if kind == "card":
        return 13 <= len(_digits(text)) <= 19 and luhn(_digits(text))
    if kind == "phone":
        return 9 <= len(_digits(text)) <= 15
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    return bool(re.search(r"[A-Za-z0-9].*(@|at).*[A-Za-z0-9]\W*[A-Za-z]", text))


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def rule_spans(text: str) -> list[Span]:
    """(kind, start, end) of the usual forms, in code points, by kind and then start.

    Matches of one kind never overlap. Each takes time in proportion to the text.
    """
    found = _emails(text)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def _codes(text: str) -> np.ndarray:
    """Character classes: each letter without case, each symbol, any digit, other letters, the rest."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    table = np.full(129, N_CODES - 1)
    for k, c in enumerate("abcdefghijklmnopqrstuvwxyz"):
        table[ord(c)] = table[ord(c.upper())] = k
    for k, c in enumerate(_SYMBOLS):
        table[ord(c)] = 26 + k
    table[ord("0"):ord("9") + 1] = N_CODES - 2
    table[128] = N_CODES - 3
    return table[np.minimum(points, 128)]


def _windows(text: str) -> np.ndarray:
    """Numbers of the steps that lie at or beside a trigger."""
    at = np.array([m.start() // STEP for m in _TRIGGER.finditer(text)], dtype=int)
    steps = np.unique(np.concatenate([at - 1, at, at + 1]))
    return steps[(steps >= 0) & (steps * STEP < len(text))]


def _cut(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Windows from each start; N_CODES stands for what lies outside the text."""
    padded = np.concatenate([np.full(WINDOW, N_CODES), codes, np.full(WINDOW, N_CODES)])
    return padded[starts[:, None] + WINDOW + np.arange(WINDOW)]


def model_spans(texts: list[str], model: tagger.Params | None) -> list[list[Span]]:
    """Valid spans that the tagger reads in each text, by start."""
    steps = [_windows(t) for t in texts]
    if model is None or not sum(map(len, steps)):
        return [[] for _ in texts]
    codes = np.concatenate([_cut(_codes(t), s * STEP - MARGIN) for t, s in zip(texts, steps) if len(s)])
    core = np.concatenate([tagger.decode(model, codes[k:k + 1024]) for k in range(0, len(codes), 1024)])[:, MARGIN:MARGIN + STEP]
    out, at = [], 0
    for text, own in zip(texts, steps):
        places = (own[:, None] * STEP + np.arange(STEP)).ravel()
        labels = core[at:at + len(own)].ravel()[places < len(text)]
        out.append([s for s in _read(labels, places[places < len(text)]) if valid(s[0], text[s[1]:s[2]])])
        at += len(own)
    return out


def _read(labels: np.ndarray, places: np.ndarray) -> list[Span]:
    """Spans of joined labels: 0 is outside, 1 + 2k begins kind k and 2 + 2k goes on with it."""
    spans, kind, start, last = [], -1, 0, -2
    for i in np.flatnonzero(labels):
        label, place = int(labels[i]), int(places[i])
        if kind >= 0 and (label % 2 or (label - 1) // 2 != kind or place != last + 1):
            spans.append((KINDS[kind], start, last + 1))
            kind = -1
        if kind < 0:
            kind, start = (label - 1) // 2, place
        last = place
    return spans + ([(KINDS[kind], start, last + 1)] if kind >= 0 else [])


def _rewritten(kind: str, text: str, rng: np.random.Generator) -> str:
    """The same data in one of the forms that rules miss, or as it is."""
    way = rng.integers(4)
    if kind == "phone" and way < 2:
        return re.sub(r"^\+[0-9]{1,3}[ -]?", "", text) if len(_digits(text)) > 10 else text[1:]
    if kind == "card" and way < 2 and text.isdigit():
        return "./"[way].join(text[k:k + 4] for k in range(0, len(text), 4))
    if kind == "email" and way < 3:
        return text.replace("@", (" at ", "[at]", " (at) ")[way])
    return text


def fit_tagger(docs: DataFrame, sample: int = 2000, windows: int = 1200) -> tagger.Params | None:
    """A tagger trained on about ``sample`` different texts with digits or at signs, and at most
    ``windows`` windows of them; None where the sample holds no span to learn from.

    The texts of smallest hash are taken. Their hashes are compared first, so no others are moved.
    """
    place = F.xxhash64("text")
    marked = F.col("text").rlike("[0-9]{4}|@|[0-9][.][0-9]") & (F.length("text") < 50_000)
    last = docs.where(marked).select(place.alias("place")).distinct().orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    chosen = docs.where((place <= F.lit(last).cast("long")) & marked).select("text").distinct().orderBy(place, "text").toPandas()["text"]
    rng = np.random.default_rng(3)
    codes, labels = [], []
    for text in chosen:
        spans, end = [], -1
        for span in sorted(rule_spans(text), key=lambda s: (s[1], -s[2])):
            if span[1] >= end:
                spans.append(span)
                end = span[2]
        pieces, marks, at = [], [], 0
        for kind, start, end in spans:
            new = _rewritten(kind, text[start:end], rng)
            first = 1 + 2 * KINDS.index(kind)
            pieces += [text[at:start], new]
            marks += [np.zeros(start - at, int), np.array([first] + [first + 1] * (len(new) - 1))]
            at = end
        text, marks = "".join([*pieces, text[at:]]), np.concatenate([*marks, np.zeros(len(text) - at, int)])
        starts = _windows(text) * STEP - MARGIN + int(rng.integers(-8, 9))
        codes.append(_cut(_codes(text), starts))
        labels.append(_cut(marks, starts) % N_CODES)
    if not codes or not any(m.any() for m in labels):
        return None
    codes, labels = np.concatenate(codes), np.concatenate(labels)
    order = rng.permutation(len(codes))[:windows]
    return tagger.train(codes[order], labels[order], N_CODES + 1, 1 + 2 * len(KINDS))


def find_personal_data(docs: DataFrame, model: tagger.Params | None = None) -> DataFrame:
    """doc_id and ``spans``, an array of (kind, start, end, by_rule), for every row.

    Bounds are code points, end exclusive. Spans come by kind (email, ip, card, phone) and
    start. Spans that only ``model`` finds have by_rule false and overlap no other span.

    Null and empty texts have an empty array. Repeated rows give repeated rows; other columns
    are ignored. An empty table gives no rows.
    """

    def find(batch: Batch) -> Batch:
        column = batch.column("text")
        data, bounds = buffers(column)
        marks = np.concatenate(([0], np.cumsum(((data[bounds[0]:bounds[-1]] - np.uint8(48)) < 10) | (data[bounds[0]:bounds[-1]] == 64)
                                               | (data[bounds[0]:bounds[-1]] == ord("[")) | (data[bounds[0]:bounds[-1]] == ord("(")))))
        spoken = pc.match_substring_regex(column, _SPOKEN_AT).fill_null(False).to_numpy(zero_copy_only=False)
        some = np.flatnonzero((np.diff(marks[bounds - bounds[0]]) > 0) | spoken)
        texts = column.take(pa.array(some)).to_pylist()
        spans: list[list[dict]] = [[] for _ in range(len(column))]
        for row, text, added in zip(some, texts, model_spans(texts, model)):
            ruled = rule_spans(text)
            new = [s for s in added if all(s[2] <= r[1] or r[2] <= s[1] for r in ruled)]
            every = [(*s, True) for s in ruled] + [(*s, False) for s in new]
            every.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            spans[row] = [dict(zip(("kind", "start", "end", "by_rule"), s)) for s in every]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]))
        return pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), find, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int,by_rule:boolean>>")
