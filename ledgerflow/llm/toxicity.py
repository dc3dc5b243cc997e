"""Toxicity scores: boosted trees over a few dense text features, calibrated to probabilities.

The features are the density of lexicon words, how near they stand to second-person words,
and the rates of capitals, punctuation and obfuscated words. The lexicon is learned from
labelled texts, as words and word beginnings that are common in toxic ones and rare in others,
so it covers the languages and inflected forms that the labels cover.

Labelled texts are split three ways: half teach the lexicon, three tenths the trees and the rest
the isotonic calibration, so none of them judges texts it has learned from.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import Batch, lists, map_batches
from ledgerflow.llm.hashing import Words, mix, word_slices, words
from ledgerflow.session import written

FEATURES = ("hits", "density", "strongest", "distinct", "near_you", "capitals", "punctuation", "obfuscated", "length")

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "usted", "ustedes", "ti", "tus")
STEMS = (4, 5, 6, 8)
NEAR = 5


@dataclass
class ToxicityModel:
    terms: np.ndarray
    strengths: np.ndarray
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def _terms(found: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of each word without outer punctuation, whole and cut to each stem length."""
    starts, ends = found.starts.copy(), found.ends.copy()
    plain = _PLAIN[found.data]
    for _ in range(3):
        starts += (starts < ends) & ~plain[np.minimum(starts, len(plain) - 1)]
        ends -= (starts < ends) & ~plain[ends - 1]
    whole = word_slices(found.data, starts, ends)
    return whole, [np.where(ends - starts > n, mix(word_slices(found.data, starts, np.minimum(starts + n, ends)), seed=n), whole) for n in STEMS]


_PLAIN = np.ones(256, dtype=bool)
_PLAIN[:128] = [chr(c).isalnum() for c in range(128)]
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A"):ord("Z") + 1] = True


def _hashes(listed: tuple[str, ...]) -> np.ndarray:
    return np.sort(np.concatenate([_terms(w)[0] for w in words(pa.array(listed), lower=True)]))


def _strength(hashes: np.ndarray, terms: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    if not len(terms):
        return np.zeros(len(hashes))
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, strengths[at], 0.0)


def features(terms: np.ndarray, strengths: np.ndarray) -> Callable[[str], Column]:
    """A function of a text column that gives FEATURES as an array, all 0 where there are no words.

    Only these numbers come back from Python; all other columns stay where they are.
    """
    you = _hashes(SECOND_PERSON)

    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for found in words(texts, lower=True):
            n, doc = found.counts(), np.repeat(np.arange(len(found)), found.counts())
            total = lambda values: np.bincount(doc, weights=values, minlength=len(found))
            whole, stems = _terms(found)
            strength = _strength(whole, terms, strengths)
            for stem in stems:
                strength = np.maximum(strength, _strength(stem, terms, strengths))
            hit = strength > 0
            best = np.zeros(len(found))
            np.maximum.at(best, doc[hit], strength[hit])
            place = np.flatnonzero(np.isin(whole, you))
            near = np.zeros(len(doc))
            if len(place) and hit.any():
                where = np.flatnonzero(hit)
                right = np.minimum(np.searchsorted(place, where), len(place) - 1)
                for side in (right, np.maximum(right - 1, 0)):
                    near[where] = np.maximum(near[where], (np.abs(place[side] - where) <= NEAR) & (doc[place[side]] == doc[where]))
            kinds = np.zeros(len(found))
            pairs = np.unique(np.stack([doc[hit].astype(np.uint64), whole[hit]]), axis=1)
            np.add.at(kinds, pairs[0].astype(int), 1)
            sums = lambda flags: np.concatenate(([0], np.cumsum(flags)))
            upper, marks = sums(_UPPER[found.data]), sums(~_PLAIN[found.data])
            inner = marks[np.maximum(found.ends - 1, found.starts)] - marks[np.minimum(found.starts + 1, found.ends)]
            size, each = np.maximum(np.diff(found.offsets), 1), np.maximum(n, 1)
            parts.append(np.stack([total(hit), total(strength) / each, best, kinds, total(near), np.diff(upper[found.offsets]) / size,
                                   np.diff(marks[found.offsets]) / size, total(inner > 0) / each, np.log1p(n)], axis=1))
        table = np.concatenate([np.zeros((0, len(FEATURES))), *parts])
        return lists(table.ravel(), np.full(len(table), len(FEATURES)))

    return F.arrow_udf(run, "array<double>", F.ArrowUDFType.SCALAR)


def learn_lexicon(labelled: DataFrame, most_terms: int = 5000, least_docs: int = 3, least_ratio: float = 8.0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of telling terms, sorted, and their strengths (log of how much more common they
    are in toxic texts). ``labelled`` has text and toxic; equal texts count once."""

    def run(batch: Batch) -> Batch:
        toxic, out, flags = batch.column("toxic").to_numpy(zero_copy_only=False), [], []
        for found in words(batch.column("text"), lower=True):
            doc = np.repeat(np.arange(len(found)), found.counts()).astype(np.uint64)
            whole, stems = _terms(found)
            seen = np.unique(np.stack([np.tile(doc, 1 + len(stems)), np.concatenate([whole, *stems])]), axis=1)
            out.append(seen[1].view(np.int64))
            flags.append(toxic[seen[0].astype(int) + found.row])
        return pa.record_batch([np.concatenate(out), np.concatenate(flags).astype(np.int32)], names=["term", "toxic"])

    texts = written(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")), "lexicon-texts")
    n = texts.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    counts = map_batches(texts, run, "term long, toxic int").groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    ratio = ((F.col("bad") + 0.5) / (n.toxic + 1)) / ((F.col("n") - F.col("bad") + 0.5) / (n.all - n.toxic + 1))
    told = counts.where(F.col("bad") >= least_docs).withColumn("ratio", ratio).where(F.col("ratio") >= least_ratio)
    top = told.orderBy(F.desc(F.col("bad") * F.log("ratio")), "term").limit(most_terms).toPandas().sort_values("term", key=lambda t: t.to_numpy().view(np.uint64))
    return top["term"].to_numpy(np.int64).view(np.uint64), np.log(top["ratio"].to_numpy(float))


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """text, toxic and weight of at most ``most_rows`` different texts, up to half of them toxic, by text hash.

    Texts are chosen by hash and doc_id alone, so only the chosen ones are moved. Equal texts
    count as one, toxic where any of them is. The weight is the number of labelled texts that a
    row stands for, so weighted rows have the classes in their true proportion.
    """
    hashed = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("place"))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    places = hashed.select("doc_id", "place").join(known, "doc_id").groupBy("place").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    places, most = written(places, "toxicity-labelled"), most_rows // 2
    totals = {r["toxic"]: r["count"] for r in places.groupBy("toxic").count().collect()}
    half = [places.where(F.col("toxic") == k).orderBy("place").limit(most).withColumn("weight", F.lit(max(1.0, totals.get(k, 0) / most))) for k in (0, 1)]
    chosen = written(half[0].unionByName(half[1]), "toxicity-choice")
    return hashed.join(F.broadcast(chosen), ["doc_id", "place"]).select("text", "toxic", "weight").distinct()


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 24_000) -> ToxicityModel | None:
    """A model from the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1) covers.

    At most ``most_rows`` texts are learned from. The calibration weighs them by how common their
    class is among all labelled texts, so scores mean the same however many there are. Rows with a null in any of these columns teach
    nothing. None where no toxic or no other text is left to learn from.
    """
    sample = labelled_sample(docs, labels, most_rows)
    sample = written(sample.withColumn("part", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(10))), "toxicity-sample")
    terms, strengths = learn_lexicon(sample.where("part < 5"))
    rows = written(sample.where("part >= 5").select("toxic", "weight", "part", features(terms, strengths)("text").alias("values")), "toxicity-features")
    rows = rows.withColumn("features", array_to_vector("values"))
    taught = rows.select((F.col("part") < 8).alias("taught"), "toxic").distinct()
    seen = {(r.taught, r.toxic) for r in taught.collect()}
    if len(seen) < 4:
        return None
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, maxBins=32, seed=1).fit(rows.where("part < 8").select("features", "toxic"))
    judged = trees.transform(rows.where("part >= 8")).select(vector_to_array("probability")[1].alias("raw"), F.col("toxic").cast("double").alias("toxic"), "weight")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight", predictionCol="score").fit(judged)
    return ToxicityModel(terms, strengths, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score``, the calibrated probability of being toxic.

    Null and empty texts are scored like any other, from features that are all 0. Without a
    model every score is 0. A column named score is replaced, all others are kept. Repeated
    rows give repeated rows, an empty table none.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    rows = docs.select(F.struct("*").alias("row"), array_to_vector(features(model.terms, model.strengths)("text")).alias("features"))
    raw = model.trees.transform(rows).select("row", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select("row.*", "score")
