"""Corpus queries: each applies one operator to the whole ``documents`` table of a folder.

Texts themselves stay out of most results. SHA-256 digests stand for them, so that results of
two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_bpe, collocations, exact_dedup, line_dedup, mixing, near_dedup, personal_data, secrets, substring_dedup, token_alignment, toxicity
from ledgerflow.llm.pretokens import Ranks, read_ranks
from ledgerflow.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def ranks(spark: SparkSession, folder: str | None = None) -> Ranks:
    """The vocabulary of the queries, from ``folder`` or the one that TOKENIZER_DIR names."""
    return read_ranks(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that stand together most strongly, of those found 100 times."""
    return collocations.collocations(documents(spark, sf_dir))


def held_out() -> Column:
    """Documents that no classifier learns from: a fifth, by a hash of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of email and IP addresses, card and phone numbers of each document.

    The counts and base_sha256 cover what the rules find, spans also what the tagger adds.
    """
    docs = documents(spark, sf_dir)
    found = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    by_rule = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of passwords, access keys, private keys and signed tokens of each document.

    The counts and base_sha256 cover what the rules find, spans also keys and tokens whose
    structure was confirmed.
    """
    found = secrets.find_secrets(documents(spark, sf_dir))
    by_rule = F.filter("spans", lambda s: s["kind"].isin(*secrets.RULES))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur elsewhere."""
    left = substring_dedup.remove_repeated_passages(documents(spark, sf_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of each document and the bytes that they decode to, as digests."""
    vocabulary = ranks(spark)
    tokens = byte_bpe.decode(byte_bpe.encode(documents(spark, sf_dir), vocabulary), vocabulary)
    return tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("bytes", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the tokens of two tokenizers fit together in each document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED)
    return token_alignment.align(documents(spark, sf_dir).select("doc_id", "text"), token_alignment.read_vocabularies(*files))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_dedup.near_duplicates(documents(spark, sf_dir), width=3, percent=85).drop("row_key", "kept_key")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without later copies of passages of three or more lines."""
    return line_dedup.remove_repeated_lines(documents(spark, sf_dir).select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability of being toxic, from a model that never saw the held-out fifth."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out())
    model = toxicity.fit(docs, labels)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's target."""
    mixed = mixing.mix(documents(spark, sf_dir).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most, and the one that stays."""
    return exact_dedup.exact_groups(documents(spark, sf_dir))
