"""The pipeline's stages on small rows made up for the tests, with columns named like the stages' own."""

import random

import pytest

import corpus_pipeline

CLASHING = ("length", "size", "target", "copies", "_copy", "n_lines", "score", "features", "raw", "row", "_row", "node")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Every ninth text is an insult; two share most of their words and four a passage of lines."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(500)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    insult = lambda: f"{prose(5)} you zzstupid yyidiot {prose(5)} you xxmoron"
    texts = [insult() if k % 9 == 0 else prose(30) for k in range(1200)]
    lines, near = "\n".join(prose(6) for _ in range(4)), prose(200)
    texts += [f"{prose(20)}\n{lines}\n{prose(20)}" for _ in range(4)] + [near, near + " end", None, ""]
    rows = [(k, t, "en", rng.choice(["a", "b", None]), len(t or "")) for k, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.selectExpr("*", *(f"'{c}' as `{c}`" for c in CLASHING)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 9 == 0)) for k in range(1200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_take_effect_and_keep_columns(spark, folder):
    docs = corpus_pipeline.queries.documents(spark, folder)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, columns = corpus_pipeline.written(stage(spark, docs, folder), "stage"), docs.columns
        assert docs.columns == columns
        assert all(row[c] == c for row in docs.select(*CLASHING).distinct().collect() for c in CLASHING)
        sizes.append(docs.count())
        if name == "toxicity":
            kept = {r.doc_id for r in docs.select("doc_id").collect()}
            assert not [k for k in kept if k < 1200 and k % 9 == 0] and len(kept) >= 0.99 * (sizes[0] - 134)
        if name == "line dedup":
            assert [r.text.count("\n") for r in docs.where("doc_id between 1200 and 1203").orderBy("doc_id").collect()] == [5, 1, 1, 1]
        if name == "near dedup":
            assert [r.doc_id for r in docs.where("doc_id in (1204, 1205)").collect()] == [1204]
    assert sizes[2] == sizes[1] and sizes[3] == sizes[2] - 1 and sizes[4] > sizes[3]
    tokens = corpus_pipeline.to_tokens(spark, docs, folder).collect()
    assert len(tokens) == sizes[4]
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    assert all(r.text == texts[r.doc_id] and r.n_tokens == len(r.tokens) for r in tokens)


def test_no_documents(spark, folder):
    docs = corpus_pipeline.queries.documents(spark, folder).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
