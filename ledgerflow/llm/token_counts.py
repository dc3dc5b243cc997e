"""Token counts that follow edits without encoding the whole text again.

A document keeps a segment tree. Its leaves are runs of consecutive pre-tokens, and every node
holds the characters and tokens below it. An edit re-encodes the leaves that it touches, a few
characters before them that can change how the text is split, and what follows until the split
falls back on an old leaf bound. From there on the old split holds, since it depends only on
what comes after. Then the sums above the changed leaves are updated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.arrow import Batch, map_batches
from ledgerflow.llm.pretokens import SPLIT, Ranks, WordEncoder

LEAF = 64
CONTEXT = 3  # characters after a split point that the pattern may have read
MOST_KNOWN = 1 << 20

TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,removed:int,inserted:string>>"


class _Counter:
    """Tokens of pre-tokens, remembered up to a fixed number of words."""

    def __init__(self, ranks: Ranks) -> None:
        self._encode, self._known = WordEncoder(ranks), {}

    def __call__(self, words: list[str]) -> list[int]:
        known, out = self._known, []
        if len(known) > MOST_KNOWN:
            known.clear()
        for word in words:
            n = known.get(word)
            if n is None:
                n = known[word] = len(self._encode(word))
            out.append(n)
        return out


class Tree:
    """Sums of characters and tokens in heap order: node k has the children 2k and 2k + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.sums = np.stack([chars, tokens])
        self.leaves = self.sums.shape[1] // 2

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> Tree:
        leaves = 1 << max(0, len(chars) - 1).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int32), np.zeros(2 * leaves, np.int32))
        tree.put(0, chars, tokens)
        return tree

    def put(self, first: int, chars: list[int], tokens: list[int]) -> None:
        """Set consecutive leaves and the sums above them."""
        if not chars:
            return
        low, high = self.leaves + first, self.leaves + first + len(chars) - 1
        self.sums[0, low:high + 1], self.sums[1, low:high + 1] = chars, tokens
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[:, low:high + 1] = self.sums[:, 2 * low:2 * high + 2:2] + self.sums[:, 2 * low + 1:2 * high + 2:2]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if char - start >= self.sums[0, node]:
                start += int(self.sums[0, node])
                node += 1
        return node - self.leaves, start


def build(text: str, count: _Counter) -> Tree:
    words = SPLIT.findall(text)
    chars, tokens = np.fromiter(map(len, words), np.int64, len(words)), np.array(count(words), dtype=np.int64)
    at = np.arange(0, len(words), LEAF)
    return Tree.over(*(np.add.reduceat(x, at).tolist() if len(words) else [0] for x in (chars, tokens)))


def edit(text: str, tree: Tree, start: int, removed: int, inserted: str, count: _Counter) -> tuple[str, Tree, int]:
    """The new text and tree, and how many characters were encoded again."""
    start = min(max(start, 0), len(text))
    removed = min(max(removed, 0), len(text) - start)
    new = text[:start] + inserted + text[start + removed:]
    if not text:
        return new, build(new, count), len(new)
    first, begin = tree.leaf_at(max(start - CONTEXT, 0))
    shift = len(inserted) - removed
    leaf, bound = tree.leaf_at(min(start + removed, len(text) - 1))
    if leaf == first:  # this leaf is encoded in any case
        leaf, bound = leaf + 1, bound + int(tree.sums[0, tree.leaves + leaf])
    words, at = [], begin
    for match in SPLIT.finditer(new, begin):
        at = match.end()
        words.append(match[0])
        while bound + shift < at and leaf < tree.leaves:
            bound += int(tree.sums[0, tree.leaves + leaf])
            leaf += 1
        if at == bound + shift and bound >= start + removed:
            break
    else:
        leaf = tree.leaves
    room = max(1, leaf - first)
    if len(words) > 4 * LEAF * room:  # far more text than these leaves are for
        return new, build(new, count), len(new)
    per_leaf = -(-len(words) // room) or 1
    groups = [words[k * per_leaf:(k + 1) * per_leaf] for k in range(room)]
    tree.put(first, [sum(map(len, g)) for g in groups], [sum(count(g)) for g in groups])
    return new, tree, at - begin


def _trees(trees: list[Tree]) -> pa.Array:
    return pa.array([{"chars": t.sums[0], "tokens": t.sums[1]} for t in trees],
                    pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]))


def count_tokens(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``tree``, which later edits start from.

    Null and empty texts have no tokens. Repeated rows give repeated rows. Other columns are
    kept, but those named like an added one are replaced. An empty table gives no rows.
    """
    docs = docs.drop("n_tokens", "tree")
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    counters: list[_Counter] = []

    def run(batch: Batch) -> Batch:
        counters.extend([_Counter(sent.value)] if not counters else [])
        trees = [build(text or "", counters[0]) for text in batch.column("text").to_pylist()]
        return pa.record_batch([*batch.columns, pa.array([int(t.sums[1, 1]) for t in trees], pa.int64()), _trees(trees)],
                               names=[*batch.schema.names, "n_tokens", "tree"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, run, f"{kinds}, n_tokens long, tree {TREE}")


def apply_edits(counted: DataFrame, ranks: Ranks) -> DataFrame:
    """``counted`` after its ``edits``: new text, n_tokens and tree, and n_encoded.

    ``edits`` is an array of (start, removed, inserted), applied in order, each to the text
    that the ones before it left; positions are code points and are cut to the text. A null
    array or entry changes nothing, and a null insertion inserts nothing. n_encoded is the
    number of characters that had to be encoded again. The column edits is dropped.
    """
    sent = counted.sparkSession.sparkContext.broadcast(ranks)
    counters: list[_Counter] = []
    rest = [f for f in counted.schema if f.name not in ("text", "tree", "edits", "n_tokens", "n_encoded")]

    def run(batch: Batch) -> Batch:
        counters.extend([_Counter(sent.value)] if not counters else [])
        texts, trees, encoded = [], [], []
        for text, tree, edits in zip(*(batch.column(c).to_pylist() for c in ("text", "tree", "edits"))):
            tree, n = Tree(np.array(tree["chars"], np.int32), np.array(tree["tokens"], np.int32)), 0
            for e in filter(None, edits or []):
                text, tree, more = edit(text or "", tree, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", counters[0])
                n += more
            texts.append(text)
            trees.append(tree)
            encoded.append(n)
        return pa.record_batch([*(batch.column(f.name) for f in rest), pa.array(texts, pa.string()),
                                pa.array([int(t.sums[1, 1]) for t in trees], pa.int64()), _trees(trees), pa.array(encoded, pa.int64())],
                               names=[*(f.name for f in rest), "text", "n_tokens", "tree", "n_encoded"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest)
    return map_batches(counted, run, f"{kinds}text string, n_tokens long, tree {TREE}, n_encoded long")
