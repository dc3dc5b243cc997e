"""SimHash fingerprints of documents, and the search for close ones.

Each pair of neighbouring words in a text has a hash whose bits vote for or against the bits of
the fingerprint, once for each occurrence and with a weight that grows with the words' length,
since short words say little about a text. The only word of a text votes alone. Texts
that share most terms get fingerprints that differ in few bits.

The search finds every fingerprint within a Hamming radius. Fingerprints are cut into
``radius + 2`` blocks. Of two within the radius at least two blocks agree, so each choice of
two blocks gets a table with those blocks in front, and rows that agree there are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import mix, words

BITS = 128
TERMS_AT_ONCE = 1 << 13
MOST_WEIGHT = 24


def _fingerprints(texts: pa.Array) -> list[str]:
    out = []
    for found in words(texts, lower=True):
        text, at, terms = found.windows(2)
        size = found.ends - found.starts
        weight = size[at] + size[at + 1]
        single = np.flatnonzero(found.counts() == 1)
        if len(single):
            text = np.concatenate([text, single])
            terms = np.concatenate([terms, found.hashes[found.first[single]]])
            weight = np.concatenate([weight, size[found.first[single]]])
            order = np.argsort(text, kind="stable")
            text, terms, weight = text[order], terms[order], weight[order]
        weight = np.minimum(weight, MOST_WEIGHT).astype(np.float32)  # whole numbers, whose sums are exact
        votes = np.zeros((len(found), BITS))
        for at in range(0, len(terms), TERMS_AT_ONCE):
            part = slice(at, at + TERMS_AT_ONCE)
            raw = np.stack([mix(terms[part], seed=20 + k) for k in range(BITS // 64)], axis=1)
            bits = np.unpackbits(raw.view(np.uint8), axis=1).astype(np.float32)
            own, heft = text[part], weight[part]
            edges = np.append(np.flatnonzero(np.diff(own, prepend=-1)), len(own))
            for low, high in zip(edges, edges[1:]):
                votes[own[low]] += 2 * (heft[low:high] @ bits[low:high]) - heft[low:high].sum()
        out += [row.tobytes().hex() for row in np.packbits(votes > 0, axis=1)]
    return out


def add_fingerprints(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of one text column, as 32 hexadecimal digits.

    It depends on the words without the case of A-Z, not on white space. Null and empty texts
    have all bits 0. A column named like the new one is replaced; all others are kept.
    Repeated rows give repeated rows, an empty table none.
    """
    made = F.arrow_udf(lambda texts: pa.array(_fingerprints(texts), pa.string()), "string", F.ArrowUDFType.SCALAR)
    return docs.drop(fingerprint).withColumn(fingerprint, made(text))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, stretched so that unrelated texts are near 0 and equal ones 1."""
    return F.greatest(F.lit(0.0), 1 - 2 * distance(a, b) / BITS)


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    parts = [F.bit_count(_part(a, k).bitwiseXOR(_part(b, k))) for k in range(BITS // 32)]
    return sum(parts[1:], parts[0])


def _part(fingerprint: Column, k: int) -> Column:
    return F.conv(F.substring(fingerprint, 8 * k + 1, 8), 16, 10).cast("long")


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 6) -> DataFrame:
    """(query, match, distance): every pair of different or equal fingerprints within ``radius``.

    Both tables have a column fingerprint. Each value counts once, however many documents have
    it; join the result to the documents to name them. Nulls match nothing.
    """
    blocks = radius + 2
    edges = [round(4 * BITS / 16 * k / blocks) for k in range(blocks + 1)]  # in hexadecimal digits

    def tables(rows: DataFrame, name: str) -> DataFrame:
        cut = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(edges, edges[1:])]
        keys = F.array(*[F.concat(F.lit(f"{i}.{j}."), cut[i], cut[j]) for i, j in combinations(range(blocks), 2)])
        return rows.select("fingerprint").where("fingerprint is not null").distinct().select(F.col("fingerprint").alias(name), F.explode(keys).alias("key"))

    apart = distance(F.col("query"), F.col("match"))
    pairs = tables(queries, "query").join(tables(fingerprints, "match"), "key").where(apart <= radius)
    return pairs.select("query", "match", apart.alias("distance")).distinct()
