"""Near duplicates: documents whose sets of word shingles overlap almost completely.

Candidates come from b-bit MinHash signatures and a multi-index Hamming join. A signature has
50 symbols of 16 bits in 10 chunks of 5. If two signatures differ in at most 19 symbols, some
chunk differs in at most one (pigeonhole), so the two agree in one of the five ways to leave a
symbol of that chunk out. Every signature is listed under all 50 such keys, which finds all
pairs within that distance. Of texts with a similarity of 0.85, one pair in 100,000 lies
farther apart, and 99.9999% of pairs are found even so.

Documents that share keys, directly or through others, form a family, in which links are
confirmed on full shingle sets. Families of up to ``BLOCK`` different texts are compared in
full. Larger ones are cut into blocks. First a few texts of the family, its hubs, meet every
block, which joins most texts to one component. Then the texts outside the largest component
meet every block. Where they are many, the family hangs together by common phrases, and is
first split into parts by rare shingles. Two texts that never met are in one component already
or too different, so no link that could change the result is left out, and no task holds more
than two blocks.

Texts with equal shingle sets are one node from the start, and keys are combined in each task
before the shuffle, so a group of copies costs what one text costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import Batch, map_batches, with_row_key
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.hashing import Words, mix, rolling, words
from ledgerflow.session import written

CHUNKS, CHUNK = 10, 5
SYMBOLS = CHUNKS * CHUNK
BLOCK = 512
HUBS = 64
WIDE = 8  # sending a text to so many groups moves more than its shingles would
_FACTORS = mix(np.arange(SYMBOLS, dtype=np.uint64), seed=31) | np.uint64(1)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, kept, row_key and kept_key for every row.

    The set of a document holds its distinct sequences of ``width`` words without the case of
    A-Z, or the whole sequence where there are fewer words. Documents are linked when
    100 * intersection >= ``percent`` * union; component_id is the smallest doc_id that links
    lead to, and the document that has it is kept.

    Null and empty texts have an empty set and are linked to nothing. Rows that repeat a
    doc_id get a component each by their text, and are all kept where that id is. Null doc_ids
    count only where a component has no other. Other columns are ignored. An empty table gives
    no rows.

    row_key is a hash of doc_id and text, and kept_key that of the one row to keep of each
    component, also where ids repeat or are null. Only rows equal in both columns share a key.
    """
    docs = with_row_key(docs.select("doc_id", "text"))
    signed = written(_signatures(docs, width), "signatures")
    nodes = written(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("_row").alias("_row"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_docs"), F.min("signature").alias("signature"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("_row").alias("key"))).alias("best")), "shingle-sets")
    families = written(connected_components(_shared_keys(nodes)), "families")
    links = _confirmed(docs, nodes, families, width, percent)
    joined = connected_components(links)

    of_node = nodes.select("node", "first_id", "n_docs", "best").join(joined, "node", "left").where("component is not null or n_docs > 1")
    of_node = written(of_node.withColumn("component", F.coalesce("component", "node")), "nodes")
    smallest = of_node.groupBy("component").agg(F.min("first_id").alias("component_id"), F.min("best").alias("best"))
    named = written(of_node.select("node", "component").join(smallest, "component").select("node", "component_id", F.col("best.key").alias("kept_key")), "components")
    found = signed.join(named, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    kept_key = F.when(F.col("n_shingles") > 0, F.coalesce("kept_key", "_row")).otherwise(F.col("_row"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
                        F.col("_row").alias("row_key"), kept_key.alias("kept_key"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component of ``near_duplicates``, and all rows without words."""
    found = written(near_duplicates(docs, width, percent).select("n_shingles", "row_key", "kept_key"), "near-duplicates")
    gone = found.where("row_key <> kept_key").select(F.col("row_key").alias("_row")).distinct()
    left = with_row_key(docs).join(gone, "_row", "left_anti")
    repeated = found.where("row_key = kept_key and n_shingles > 0").groupBy(F.col("row_key").alias("_row")).count().where("count > 1").select("_row")
    repeated = written(repeated, "repeated-rows")
    if not repeated.isEmpty():
        left = left.join(repeated, "_row", "left_anti").unionByName(left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return left.select(docs.columns)


def _shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles, by text and hash."""
    text, _, hashes = found.windows(width)
    n = found.counts()
    for short in range(1, width):
        own = np.flatnonzero(n == short)
        if len(own):
            text = np.concatenate([text, own])
            hashes = np.concatenate([hashes, rolling(found.hashes, short)[found.first[own]]])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """n_shingles, node (a hash of the shingle set) and signature of every row."""

    def run(batch: Batch) -> Batch:
        n, nodes, signatures = [], [], []
        for found in words(batch.column("text"), lower=True):
            text, hashes = _shingles(found, width)
            count = np.bincount(text, minlength=len(found))
            some = np.flatnonzero(count)
            edges = np.concatenate(([0], np.cumsum(count[some])))[:-1]
            node, signature = np.zeros(len(found), np.uint64), np.zeros((len(found), SYMBOLS), np.uint16)
            if len(some):
                node[some] = mix(np.add.reduceat(mix(hashes, seed=5), edges) ^ mix(np.bitwise_xor.reduceat(hashes, edges)), seed=6)
                for k, factor in enumerate(_FACTORS):
                    signature[some, k] = np.minimum.reduceat(hashes * factor, edges) & np.uint64(0xFFFF)
            n.append(count)
            nodes.append(node)
            signatures.append(signature)
        raw = np.ascontiguousarray(np.concatenate(signatures)).tobytes()
        packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * SYMBOLS), len(batch), [None, pa.py_buffer(raw)]).cast(pa.binary())
        return pa.record_batch([batch.column("doc_id"), batch.column("_row"), np.concatenate(n).astype(np.int64), np.concatenate(nodes).view(np.int64), packed],
                               names=["doc_id", "_row", "n_shingles", "node", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, run, f"doc_id {kind}, _row long, n_shingles long, node long, signature binary")


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that join all nodes with a key in common."""

    def keys(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Keys and nodes in order, with each node under all its keys."""
        symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
        every = []
        for left_out in range(CHUNK):
            rest = np.delete(symbols, left_out, axis=2)
            packed = rest[:, :, 0] | rest[:, :, 1] << np.uint64(16) | rest[:, :, 2] << np.uint64(32) | rest[:, :, 3] << np.uint64(48)
            every += [mix(packed[:, c], seed=100 + c * CHUNK + left_out) for c in range(CHUNKS)]
        key, node = np.concatenate(every).view(np.int64), np.tile(batch.column("node").to_numpy(), SYMBOLS)
        order = np.lexsort((node, key))
        return key[order], node[order]

    def firsts(key: np.ndarray) -> np.ndarray:
        """The index of the first row of each row's run of equal keys."""
        at = np.arange(len(key))
        return np.maximum.accumulate(np.where(np.diff(key, prepend=~key[:1]) != 0, at, 0))

    def pairs(a: np.ndarray, b: np.ndarray) -> Batch:
        found = np.unique(np.stack([a[a != b], b[a != b]]), axis=1)
        return pa.record_batch([found[0], found[1]], names=["a", "b"])

    def within(batch: Batch) -> Batch:
        key, node = keys(batch)
        return pairs(node[firsts(key)], node)

    def first_of_each(batch: Batch) -> Batch:
        key, node = keys(batch)
        new = np.unique(firsts(key))
        return pa.record_batch([key[new], node[new]], names=["key", "node"])

    def across(batches: Iterator[Batch]) -> Iterator[Batch]:
        last = None
        for batch in batches:
            key, node = batch.column("key").to_numpy(), batch.column("node").to_numpy()
            if len(key):
                if last is not None:  # the run may go on from the batch before
                    key, node = np.append(last[0], key), np.append(last[1], node)
                first = firsts(key)
                last = key[-1], node[first[-1]]
                yield pairs(node[first], node)

    one_each = map_batches(nodes.select("node", "signature"), first_of_each, "key long, node long")
    by_key = one_each.repartition("key").sortWithinPartitions("key", "node").mapInArrow(across, "a long, b long")
    return map_batches(nodes.select("node", "signature"), within, "a long, b long").unionByName(by_key)


def _confirmed(docs: DataFrame, nodes: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes of one family that connect all those similar enough."""
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = families.join(sizes, "component").join(nodes.select("node", "_row"), "node").select("_row", "node", F.col("component").alias("family"), "size")

    members = written(members, "family-members")
    known = written(_marked(docs.select("_row", "text"), members).join(members, "_row"), "family-texts")
    known = known.withColumns({"blocks": F.ceil(F.col("size") / BLOCK), "dice": F.pmod(F.xxhash64("node"), F.lit(1 << 30))})
    in_block = known.withColumns({"block": F.pmod("dice", "blocks"), "chunk": F.lit(0).cast("long")})
    chance = F.xxhash64("node", F.lit(1)) / F.lit(2.0**64) + 0.5
    hub = (F.col("blocks") > 1) & (chance < HUBS / F.col("size"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["family", "block", "chunk", "node", "text", "label", "probe"]
    rows = in_block.withColumns({"label": F.col("node"), "probe": F.col("blocks") == 1}).select(columns).unionByName(
        known.where(hub).withColumns({"block": everywhere, "chunk": F.lit(0).cast("long"), "label": F.col("node"), "probe": F.lit(True)}).select(columns))
    first = written(_compare(rows, width, percent), "links")

    if known.where("blocks > 1").isEmpty():
        return first

    # What is left: texts of large families that are not yet in the family's largest component.
    labels = connected_components(first)
    large = known.where("blocks > 1").join(labels, "node", "left").select("node", "family", "text", "dice", F.coalesce("component", "node").alias("label"))
    large = written(_unfinished(large), "large-families")
    wide = large.where(F.col("chunks") > WIDE)
    if not wide.isEmpty():
        parts = _parts(wide, width, percent).withColumnRenamed("component", "family")
        parts = _unfinished(wide.select("node", "text", "dice", "label").join(parts, "node"))
        large = large.where(F.col("chunks") <= WIDE).unionByName(written(parts, "family-parts"))
    each_chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    rows = large.withColumns({"block": F.pmod("dice", "blocks"), "probe": F.lit(False)}).withColumn("chunk", each_chunk).select(columns).unionByName(
        large.where("label <> largest").withColumns({"chunk": F.pmod(F.shiftright("dice", 10), "chunks"), "probe": F.lit(True)}).withColumn("block", everywhere).select(columns))
    return labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(_compare(rows, width, percent))


def _unfinished(texts: DataFrame) -> DataFrame:
    """``texts`` of families that are not one component yet, with the label of the largest one.

    blocks and chunks are numbers of groups, of all texts of the family and of those outside that component.
    """
    counts = texts.groupBy("family", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most"))
    groups = lambda n: F.ceil(n / BLOCK)
    largest = largest.select("family", "largest", groups(F.col("all")).alias("blocks"), groups(F.col("all") - F.col("most")).alias("chunks"))
    return texts.join(largest.where("chunks > 0"), "family")


def _parts(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of smaller families, which keep together all texts that are similar enough.

    Shingles link the texts that have them, so some of the nodes are shingles.

    Such texts share at least ``percent`` of the shingles of either. If each leaves out its most
    frequent shingles, one fewer than that, the rarest that they share is left in both. Texts
    that have only common phrases in common share none of the rest and part.
    """

    def shingles(batch: Batch) -> Batch:
        family, node = batch.column("family").to_numpy().view(np.uint64), batch.column("node").to_numpy()
        keys, nodes, least = [], [], []
        for found in words(batch.column("text"), lower=True):
            text, hashes = _shingles(found, width)
            keys.append(mix(hashes ^ mix(family[found.row + text], seed=8)).view(np.int64))
            nodes.append(node[found.row + text])
            least.append((percent * np.bincount(text)[text] + 99) // 100)
        return pa.record_batch([np.concatenate(x) for x in (keys, nodes, least)], names=["key", "node", "least"])

    every = written(map_batches(texts.select("family", "node", "text"), shingles, "key long, node long, least long"), "family-shingles")
    shared = every.join(every.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "key")
    common_first = Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("key"))
    rare = shared.withColumn("place", F.row_number().over(common_first)).where("place >= least")
    return connected_components(rare.select(F.col("key").alias("a"), F.col("node").alias("b")))


def _marked(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most of those that are not among ``members``.

    It spares their texts the way to the join behind it, which decides.
    """
    marks, bits = _marks(members)
    sent = docs.sparkSession.sparkContext.broadcast(marks)

    def likely(rows: pa.Array) -> pa.Array:
        row = rows.to_numpy().view(np.uint64)
        found = np.ones(len(row), dtype=bool)
        for place in (row % np.uint64(bits), (row >> np.uint64(34)) % np.uint64(bits)):
            found &= (sent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return pa.array(found)

    return docs.where(F.arrow_udf(likely, "boolean", F.ArrowUDFType.SCALAR)("_row"))


def _marks(members: DataFrame) -> tuple[np.ndarray, int]:
    """Two bits for the hash of every member's row, from its low and its high end, and the number of bits.

    There are about 16 bits a member and at most 2**30.
    """
    bits = int(np.clip(1 << int(np.ceil(np.log2(16 * members.count() + 1))), 1 << 15, 1 << 30))
    ends = F.array("_row", F.shiftrightunsigned("_row", 34))
    place = F.pmod("end", F.lit(bits)).cast("long") + 1  # as for unsigned numbers, bits being a power of two
    slices = members.select(F.explode(ends).alias("end")).select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("slice")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    marks = np.zeros(bits // 8, dtype=np.uint8)
    for row in slices.collect():
        marks[(row["slice"] - 1) * 4096:row["slice"] * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return marks, bits


def _compare(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links of each probe to the rows that share its family, block and chunk.

    Rows of one label are known to be connected, so one link to a label is enough.
    """

    def run(table: pa.Table) -> pa.Table:
        probe = table.column("probe").to_numpy()
        node, label = table.column("node").to_numpy(), table.column("label").to_numpy()
        sets = [(len(found), *_shingles(found, width)) for found in words(table.column("text"), lower=True)]
        flat = np.concatenate([hashes for _, _, hashes in sets])
        sizes = np.concatenate([np.bincount(text, minlength=n) for n, text, _ in sets])
        edges = np.concatenate(([0], np.cumsum(sizes)))
        values, numbers = np.unique(flat, return_inverse=True)
        a, b = [], []
        for p in np.flatnonzero(probe):
            mark = np.zeros(len(values), dtype=np.int32)
            mark[numbers[edges[p]:edges[p + 1]]] = 1
            shared = np.add.reduceat(mark[numbers], edges[:-1])
            like = np.flatnonzero((100 * shared >= percent * (sizes + sizes[p] - shared)) & (label != label[p]))
            like = like[np.unique(label[like], return_index=True)[1]]
            a.append(np.full(len(like), node[p]))
            b.append(node[like])
        none = np.zeros(0, np.int64)
        return pa.table([np.concatenate([none, *a]), np.concatenate([none, *b])], names=["a", "b"])

    return rows.groupBy("family", "block", "chunk").applyInArrow(run, "a long, b long")
