"""From raw documents to training tokens.

Toxic documents go, then repeated passages of lines, then near duplicates; what is left is
mixed by source and encoded. Every stage takes (spark, docs, sf_dir) and returns a DataFrame,
and all but the last return the columns of the documents.

Stages take null and empty texts, repeated rows and empty tables, and keep further columns
whatever their names, as each stage says where it matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_bpe, line_dedup, mixing, near_dedup, queries, toxicity
from ledgerflow.session import written
from ledgerflow.sources.tables import read_table


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """``used`` columns and all others in one, so that no name clashes with an operator's own."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used]).alias("_others"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs`` as they were."""
    return rows.select([F.col(c) if c in rows.columns and c in ("doc_id", "text", "source") else F.col("_others")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5, from a model of the labelled ones.

    Null and empty texts have no toxic words and stay. Repeated rows stay or go alike.
    """
    model = toxicity.fit(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return _unpacked(toxicity.score(_packed(docs, "doc_id", "text"), model).where("score < 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of passages of lines; those of which nothing is left go.

    Null and empty texts stay. The first copy by doc_id stays; rows equal in doc_id and text are alike.
    """
    left = line_dedup.remove_repeated_lines(_packed(docs, "doc_id", "text")).where("n_removed = 0 or n_removed < n_lines")
    return _unpacked(left, docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles.

    That of smallest doc_id stays. Null and empty texts are like no other and stay.
    """
    return _unpacked(near_dedup.drop_near_duplicates(_packed(docs, "doc_id", "text")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    A null source is a source of its own. Null and empty texts come along where a source is taken whole.
    Repeated rows are taken each for itself.
    """
    mixed = mixing.mix(_packed(docs, "doc_id", "source", "text"))
    return _unpacked(mixed.withColumn("_copy", F.explode(F.expr("array_repeat(0, cast(copies as int))"))), docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, tokens, their number, and the text that they decode to.

    Null and empty texts have no tokens and decode to an empty text.
    """
    vocabulary = queries.ranks(spark)
    decoded = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), F.decode("bytes", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next begins."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
