"""Digests that the corpus queries derive from their operators, over a small folder of tables."""

import hashlib

import pytest

from ledgerflow.llm import queries

TEXTS = [None, "", "é token=abcdefgh AKIAAAAABBBBCCCC", "0f" * 16, "plain words"]  # secrets made up for the test


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("queries"))
    rows = [(k, t, "en", "a", len(t or "")) for k, t in enumerate(TEXTS)] + [(9, "big red, " * 120, None, "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def test_secret_places(spark, folder):
    rows = {r.doc_id: r for r in queries.secret_places(spark, folder).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    spans = {2: "assign:2:16,access:17:33", 3: "hex:0:32"}
    assert len(rows) == 6
    assert all(r.spans == spans.get(k, "") and r.base_sha256 == digest(r.spans) for k, r in rows.items())
    assert [(r.n_assign, r.n_access, r.n_hex) for r in (rows[0], rows[2], rows[3])] == [(0, 0, 0), (1, 1, 0), (0, 0, 1)]


def test_common_phrases(spark, folder):
    assert [tuple(r) for r in queries.common_phrases(spark, folder).collect()] == [("und", 1, "big red", 120, 120, 120, 240, 2000)]


def test_aligned_tokens(spark, folder):
    rows = {r.doc_id: r for r in queries.aligned_tokens(spark, folder).collect()}
    assert len(rows) == 6 and rows[0].groups_sha256 == rows[1].groups_sha256 == "" and rows[0].n_a == 0
    assert rows[4].n_groups == rows[4].n_links > 0 and len(rows[4].groups_sha256) == 64
