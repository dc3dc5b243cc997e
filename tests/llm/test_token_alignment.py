"""Aligned tokens against both tokenizers applied to whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    rng = random.Random(1)
    letters = list("ab .,'\"\n\t  é漢😀  ᠎​\x1c\x85s1٣")
    odd = ["".join(rng.choice(letters + ["▁"][:k % 3 == 0]) for _ in range(rng.randint(1, 40))) for k in range(400)]
    prose = " ".join(rng.choice(["alignment", "of", "the", "tokens", "über", "we'll", "x  y"]) for _ in range(3000))
    return [None, "", " ", "a▁b", "<|endoftext|> <s> </s>", "x\x00y", prose, prose, "the", "the", *odd]


def expected():
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    found = []
    for text in texts():
        sides = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        pieces = [bytes(map(letters.get, a.id_to_token(i))) for i in sides[0]], [
            bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in sides[1] for p in [b.id_to_piece(i)]]
        if not text or any(b"".join(side) != b" " + text.encode() for side in pieces):
            found.append((0, 0, [], ""))
            continue
        ends = [[sum(map(len, side[:k + 1])) for k in range(len(side))] for side in pieces] if len(text) < 100 else [_running(side) for side in pieces]
        at, groups, links = [0, 0], [], []
        for end in sorted(set(ends[0]) & set(ends[1])):
            upto = [side.index(end, start) + 1 for side, start in zip(ends, at)]
            groups.append("|".join(",".join(map(str, ids[start:stop])) for ids, start, stop in zip(sides, at, upto)))
            links.append((sides[0][upto[0] - 1], sides[1][upto[1] - 1]))
            at = upto
        found.append((len(sides[0]), len(sides[1]), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for row in found for link in row[2])
    most = Counter()
    for (_, piece), n in counts.items():
        most[piece] = max(most[piece], n)
    return [(k, n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for k, (n_a, n_b, links, digest) in enumerate(found)]


def _running(side):
    ends, total = [], 0
    for token in side:
        total += len(token)
        ends.append(total)
    return ends


@pytest.mark.parametrize("at_once", [token_alignment.AT_ONCE, 50])
def test_alignment_of_whole_texts(spark, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "AT_ONCE", at_once)
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").selectExpr("*", "'x' as n_a", "2 as copies", "3 as text_sha256")
    found = token_alignment.align(docs, token_alignment.read_vocabularies(*FILES))
    assert sorted(map(tuple, found.collect())) == expected()


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(none, token_alignment.read_vocabularies(*FILES)).count() == 0
