"""Each corpus operator against a plain version of itself, on small rows made up for the tests.

The rows include nulls in every column, empty and long texts, ties, repeated rows and columns
whose names clash with those that the operators add.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerflow.llm import (byte_bpe, exact_dedup, fingerprints, line_dedup, mixing, near_dedup, personal_data,
                            pretokens, sequence_tagger, substring_dedup, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, n_removed string, tokens string"
WORD = re.compile(r"[^ \t-\r]+")


def corpus():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))
    shared, base = prose(60), prose(300)
    texts = [None, "", "   \n\t", "one", "One two", "x", "a b c", prose(20_000), shared, base, base, base.replace(" ", "\n", 5)]
    texts += [f"{prose(40)} {shared} {prose(30)}" for _ in range(6)] + ["tick tock " * 60, "same " * 90, "l1 a\nl2 b\nl3 c\nl4 d\n\nl5 e"] * 2
    for k in range(40):  # copies with more and more changed words
        words = base.split(" ")
        for _ in range(k // 3):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    rows = [(k, t, "en", rng.choice(["a", "b", "b", "b", "é", None]), 7, "size", None, "t") for k, t in enumerate(texts)]
    return rows + [rows[9], rows[9], (None, "null id " + shared, None, None, None, None, None, None), (None,) * 8]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def ranks(spark):
    return pretokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_empty_tables(spark, ranks):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_groups(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert personal_data.fit_tagger(none) is None and personal_data.find_personal_data(none).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).count() == 0
    assert token_counts.count_tokens(none, ranks).count() == 0
    assert fingerprints.add_fingerprints(none).count() == 0
    assert toxicity.fit(none, none.selectExpr("doc_id", "1 as toxic")) is None and toxicity.score(none, None).count() == 0


def test_exact_groups(docs):
    groups = defaultdict(list)
    for row in corpus():
        groups[re.sub(r"[ \t-\r]", "", row[1] or "")].append(row)
    found = exact_dedup.exact_groups(docs, heavy_share=0.04).collect()
    assert len(found) == len(corpus()) and sum(r.kept for r in found) == len(groups)
    for text, rows in groups.items():
        best = min(rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        own = [r for r in found if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
        assert {(r.keep_id, r.group_size) for r in own} == {(best[0], len(rows))} and sum(r.kept for r in own) == 1


def test_mix_reaches_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(corpus())
    total, sources = sum(r["size"] for r in rows), defaultdict(list)
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or "")) and 0 <= r.copies <= 2
        sources[r.source].append(r)
    assert sum(own[0].target for own in sources.values()) == pytest.approx(1.5 * total)
    for own in sources.values():
        size = sum(r["size"] for r in own)
        assert own[0].source_size == size and own[0].target <= 2 * size
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1


def test_targets_of_capped_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, size long")
    found = {r.source_name: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    assert found == pytest.approx({"a": 20, "b": 500, "c": 980})


def test_repeated_lines(docs):
    seen, expected = set(), Counter()
    for row in sorted({r[:2] for r in corpus()}, key=lambda r: (r[0] is None, r[0] or 0)):
        lines = [line.split() for line in (row[1] or "").split("\n") if line.strip()]
        gone = set()
        for k in range(len(lines) - 2):
            window = str(lines[k:k + 3])
            gone |= {k, k + 1, k + 2} if window in seen else set()
            seen.add(window)
        expected[row[0], len(lines), len(gone)] += 1
    found = line_dedup.remove_repeated_lines(docs).collect()
    assert len(found) == len(corpus()) and {(r.doc_id, r.n_lines, r.n_removed) for r in found} == set(expected)


def test_repeated_passages(docs):
    texts = [WORD.findall(r[1] or "") for r in corpus()]
    starts = Counter(tuple(w[k:k + 35]) for w in texts for k in range(len(w) - 34))
    expected = Counter()
    for row, words in zip(corpus(), texts):
        gone = {j for k in range(len(words) - 34) if starts[tuple(words[k:k + 35])] > 1 for j in range(k, k + 35)}
        expected[row[0], len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = substring_dedup.remove_repeated_passages(docs)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()) == expected


@pytest.mark.parametrize("block", [512, 8])
def test_near_duplicates(docs, monkeypatch, block):
    """Small blocks send the largest group of copies through the hubs."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    monkeypatch.setattr(near_dedup, "HUBS", min(64, block // 2))
    sets = {}
    for row in corpus():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(row[1] or "")]
        sets[row[:2]] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    component = {key: key[0] for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    low = min((c for c in (component[a], component[b]) if c is not None), default=None)
                    changed |= component[a] != low or component[b] != low
                    component[a] = component[b] = low
    found = near_dedup.near_duplicates(docs, 3, 85).collect()
    assert len(found) == len(corpus())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(k[0], len(sets[k]), c) for k, c in component.items()}


def test_texts_with_common_phrases_do_not_all_meet(spark, monkeypatch):
    """Their comparisons follow their number, not its square; near copies among them are found."""
    met = []

    def compare(rows, *rest, own=near_dedup._compare):
        met.append(rows.count())
        return own(rows, *rest)

    monkeypatch.setattr(near_dedup, "_compare", compare)
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    monkeypatch.setattr(near_dedup, "HUBS", 4)
    phrase = " ".join(f"common{k}" for k in range(60))
    texts = [f"{phrase} " + " ".join(f"own{n}x{k}" for k in range(25)) for n in range(150)]
    rows = [*enumerate(texts), *((200 + n, f"{texts[n]} end") for n in range(0, 150, 10)), (None, texts[3]), (4, texts[4]), (400, None), (401, "")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((k, k - 200 if k and 200 <= k < 400 else 3 if k is None else k) for k, _ in rows)
    assert len(met) == 2 and met[1] < 2 * len(rows)


def test_few_texts_without_shared_keys_are_moved(spark):
    """All members pass, negative hashes too, and few others; their texts stay as they are."""
    rows = spark.range(40_000).select(F.xxhash64("id").alias("_row"), F.concat(F.lit("text "), "id").alias("text"), "id")
    found = near_dedup._marked(rows, rows.where("id < 4000").select("_row")).collect()
    assert sum(r.id < 4000 for r in found) == 4000 and len(found) < 4000 + 0.02 * 36_000
    assert all(r.text == f"text {r.id}" for r in found)


def test_one_row_stays_of_near_duplicates(spark):
    """Also where ids repeat or are null; a text goes only for its own copies."""
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    rows = [(1, a), (2, a + " end"), (2, b), (None, c), (None, c), (None, c + " end"), (5, d), (5, d), (6, ""), (None, None)]
    left = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, (r.text or "")[:1]) for r in left) == Counter([(1, "a"), (2, "b"), (None, "c"), (5, "d"), (6, ""), (None, "")])


def test_personal_data_rules():
    base = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(2)
    pieces = ["4111 1111 1111 1111", "1.2.3.4", "300.1.1.1", "+1 (333) 555-8558", "a.b@c.de", "@", "x@y", ".", "7", " ", "+", "-", "ß", "a@b.c@d.e"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        expected = [(kind, m.start(), m.end()) for kind, p in base.items() for m in re.finditer(p, text) if kind == "email" or personal_data.valid(kind, m[0])]
        assert personal_data.rule_spans(text) == expected, text
    for long in ("7" * 200_000, "a" * 200_000, "@" * 200_000, "a@" * 100_000, "+1" * 100_000):  # in time that follows the length
        personal_data.rule_spans(long)


def test_tagger_gradients():
    import numpy as np
    rng = np.random.default_rng(0)
    params = sequence_tagger.initial(6, 5, 4, rng)
    codes, labels = rng.integers(0, 6, (3, 7)), rng.integers(0, 5, (3, 7))
    _, grads = sequence_tagger.loss_and_gradients(params, codes, labels)
    for name, values in params.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        loss = []
        for step in (1e-5, -1e-5):
            moved = {k: v.copy() for k, v in params.items()}
            moved[name][at] += step
            loss.append(sequence_tagger.loss_and_gradients(moved, codes, labels)[0])
        assert grads[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-5, abs=1e-6)


def test_personal_data_adds_unusual_forms(spark):
    """All data here is invented. The tagger must find forms that no rule covers, in held-out text."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8)))
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    mail = lambda: f"{word()}.{rng.randint(10, 99)}@mail{rng.randint(0, 9)}.example.com"
    prose = lambda: " ".join(word() for _ in range(12))
    train = [(k, f"{prose()} {rng.choice([phone, mail])()} {prose()} code={rng.randint(10**5, 10**6)}f{word()}") for k in range(900)]
    model = personal_data.fit_tagger(spark.createDataFrame(train, "doc_id long, text string"))
    test = [(k, prose(), (phone()[3:], mail().replace("@", " (at) "))[k % 2], prose()) for k in range(60)]
    table = spark.createDataFrame([(k, f"{a} {x} {b}") for k, a, x, b in test] + [(99, "in 1999 there were 12 of them"), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(table, model).collect()}
    right = sum(any(s.start <= len(a) + 3 and s.end >= len(a) + len(x) - 1 and not s.by_rule for s in found[k]) for k, a, x, _ in test)
    assert right >= 48 and not found[99] and not found[None]


def test_personal_data_finds_spoken_addresses(spark):
    """All addresses are invented. They are written with "at", in texts without digits, at signs or brackets."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("etaoinshr") for _ in range(rng.randint(3, 8)))
    mail = lambda: f"{word()}.{word()}@{word()}.{rng.choice(['org', 'com'])}"
    prose = lambda: " ".join(word() for _ in range(12))
    train = [(k, f"{prose()} {mail()} {prose()}") for k in range(900)]
    model = personal_data.fit_tagger(spark.createDataFrame(train, "doc_id long, text string"))
    test = [(k, prose(), mail().replace("@", " at "), prose()) for k in range(60)]
    table = spark.createDataFrame([(k, f"{a} {x} {b}") for k, a, x, b in test] + [(99, "we met at noon. Then we left"), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(table, model).collect()}
    right = sum(any(s.start <= len(a) + 3 and s.end >= len(a) + len(x) - 1 and not s.by_rule for s in found[k]) for k, a, x, _ in test)
    assert right >= 48 and not found[99] and not found[None]


def test_tokens_match_the_tokenizer(docs, ranks):
    plain = tiktoken.Encoding("plain", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks, shares=5), ranks).collect()
    expected = Counter((r[0], tuple(plain.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in corpus())
    assert Counter((r.doc_id, tuple(r.tokens), bytes(r.bytes)) for r in found) == expected


def test_documents_leave_a_block_in_parts(monkeypatch):
    monkeypatch.setattr(byte_bpe, "AT_ONCE", 50)
    rows = [(k, r[1]) for k, r in enumerate(corpus())]
    block = pa.RecordBatch.from_pylist([{"doc_id": k, "text": t} for k, t in rows], schema=pa.schema([("doc_id", pa.int64()), ("text", pa.string())]))
    words = byte_bpe._words(0, block, 3).to_pylist()
    for row in words:  # each word's id is its length
        sizes = [len(w) for w in pa.ipc.open_stream(row["words"]).read_all().column(0).to_pylist()]
        row["words"] = byte_bpe._pack(np.array([1] * len(sizes) + sizes, np.uint32))
    parts = list(byte_bpe._reassembled(iter([byte_bpe._sequences(0, block), pa.RecordBatch.from_pylist(words, schema=byte_bpe._PACKED)])))
    assert all(len(part) == 1 or len(part.column("tokens").flatten()) <= 50 for part in parts)
    found = [(r["doc_id"], r["tokens"]) for part in parts for r in part.to_pylist()]
    assert found == [(k, [len(w) for w in pretokens.SPLIT.findall(t or "")]) for k, t in rows]


def test_columns_are_split_like_single_texts():
    """The texts are random signs, made up to hold apostrophes and white space of all kinds."""
    rng = random.Random(8)
    draw = lambda n: "".join(rng.choice("ab ''s\n\t re'lvtmdSé1!\u3000\xa0\x85\x1c\0漢²😀") for _ in range(n))
    texts = [rng.choice([None, "", draw(3), draw(9), draw(200)]) for _ in range(5000)]
    expected = [pretokens.SPLIT.findall(t or "") for t in texts]
    for column in (pa.array(texts), pa.array(["cut off", *texts])[1:]):
        (counts, numbers), words = pretokens.numbered(column), pretokens.distinct(column).to_pylist()
        assert counts.tolist() == [len(e) for e in expected] and len(set(words)) == len(words)
        assert [words[n] for n in numbers] == [w for e in expected for w in e]
    assert not len(pretokens.distinct(pa.array([None, ""]))) and not len(pretokens.numbered(pa.array([], pa.string()))[1])


def test_counts_follow_edits(spark, docs, ranks):
    plain = tiktoken.Encoding("plain", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, count = random.Random(1), token_counts._Counter(ranks)
    draw = lambda n: "".join(rng.choice("ab 's\n\t re'lvé1!  ") for _ in range(n))
    for _ in range(400):
        text = draw(rng.choice([0, 3, 40, 900]))
        tree = token_counts.build(text, count)
        for _ in range(4):
            at, removed, inserted = rng.randrange(len(text) + 2), rng.randrange(30), draw(rng.choice([0, 1, 3, 50]))
            expected = text[:at] + inserted + text[at + removed:]
            text, tree, _ = token_counts.edit(text, tree, at, removed, inserted, count)
            assert text == expected and tree.sums[1, 1] == len(plain.encode_ordinary(text))
    edited = token_counts.count_tokens(docs, ranks).selectExpr("*", "array(struct(100 as start, 5 as removed, ' new' as inserted), null) as edits")
    long = token_counts.apply_edits(edited, ranks).where("doc_id = 7").first()
    assert long.n_tokens == len(plain.encode_ordinary(long.text)) and long.n_encoded < 1000 < len(long.text)


def test_fingerprints(docs):
    found = fingerprints.add_fingerprints(docs)
    rows = found.collect()
    by_text = defaultdict(set)
    for r in rows:
        by_text[r.text or ""].add(r.fingerprint)
    assert len(rows) == len(corpus()) and all(len(v) == 1 and len(min(v)) == 32 for v in by_text.values())
    values = {r.fingerprint for r in rows}
    apart = lambda a, b: bin(int(a, 16) ^ int(b, 16)).count("1")
    expected = {(a, b, apart(a, b)) for a in values for b in values if apart(a, b) <= 9}
    assert {tuple(r) for r in fingerprints.within_radius(found, found, radius=9).collect()} == expected


def test_toxicity_on_held_out_texts(spark):
    """Insults and prose are invented; toxic texts hold made-up stems with many endings."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 7)))
    def text(toxic):
        words = [word() for _ in range(rng.randint(20, 120))]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["zorgl", "blikk", "vraxi"]) + word()[:3]
        return " ".join(words)
    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 1200"), table)
    scored = toxicity.score(table.where("doc_id >= 1200").unionByName(spark.createDataFrame([(None, None, None), (-1, "", None)], table.schema)), model).collect()
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored if r.toxic is not None) >= 380


def test_toxicity_of_rare_classes(spark):
    """Made-up texts, of which 5% are toxic. A third of those with the telling word are, also where few others are learned from."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(5))
    rows = [(k, " ".join([word() for _ in range(12)] + ["zorgl" if k % 20 < 3 else "table"]), int(k % 20 == 0)) for k in range(12_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(table, toxicity.fit(table, table, most_rows=1200)).collect()
    telling = [r.score for r in scored if r.doc_id % 20 < 3]
    assert sum(telling) / len(telling) == pytest.approx(1 / 3, abs=0.12)
    assert sum(r.score for r in scored) / len(scored) == pytest.approx(0.05, abs=0.02)
