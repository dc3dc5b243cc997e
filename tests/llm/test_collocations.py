"""Phrase counts and scores against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def texts():
    rng = random.Random(3)
    vocabulary = ["a", "b", "the", "The", "x\x00", "x\x01", "\x01", "é", "ß", "É", "q\x02"] + [f"w{k}" for k in range(30)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" "] * 8 + [". ", "\t", "\n", ", ", "  "]) for _ in range(n))
    rows = [(rng.choice(["en", "en", "de", None, "two\nlines"]), text(rng.choice([3, 40, 300]))) for _ in range(150)]
    common = " ".join(f"hot pair w{k % 30} q{k % 7}" for k in range(2000))
    return rows + rows[:3] + [("en", None), ("en", ""), (None, None), ("en", "hot pair " * 1500), ("en", common)]


def expected(rows, least, top):
    found, total = Counter(), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[language] += len(words)
            found.update((language, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    phrases = {p: n for p, n in found.items() if len(p[1]) > 1 and n >= least}
    inside = {(lang, words[i:i + k]) for (lang, words), n in phrases.items() for k in range(2, len(words))
              for i in range(len(words) - k + 1) if n >= phrases[lang, words[i:i + k]]}
    scored = {}
    for (lang, words), a in phrases.items():
        if (lang, words) not in inside:
            parts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
            score, cut = min((1000 * a * total[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *parts[cut]))
    return sorted((lang, k + 1, phrase.decode(), -a, l, r, total[lang], -score)
                  for lang, rows in scored.items() for k, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top]))


@pytest.mark.parametrize("least, top", [(5, 2000), (20, 30)])
def test_phrases_in_many_small_parts(spark, monkeypatch, least, top):
    for name, value in {"PROBE_BYTES": 512, "PART_BYTES": 8000, "HELD": 500, "BURST": 50}.items():
        monkeypatch.setattr(collocations, name, value)
    docs = spark.createDataFrame(texts(), "lang string, text string").selectExpr("*", "'x' as phrase", "1 as n")
    assert sorted(map(tuple, collocations.collocations(docs, least, top).collect())) == expected(texts(), least, top)


def test_scores_beyond_64_bits(spark, monkeypatch):
    words = [("en", [], 10**13), ("en", ["a"], 10**12), ("en", ["b"], 10**12 - 7), ("en", ["a", "b"], 10**12 - 9)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, least: spark.createDataFrame(words, "lang string, words array<string>, n long"))
    row = collocations.collocations(None).first()
    assert row.score == 1000 * (10**12 - 9) * 10**13 // (10**12 * (10**12 - 7))


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
