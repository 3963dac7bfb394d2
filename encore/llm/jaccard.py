"""Join documents whose sets of word n-grams are alike, by exact Jaccard similarity.

Documents and n-grams form a sparse matrix with a one where a document has an
n-gram; its product with its own transpose holds all overlaps. It is worked out
in blocks, and most of it never:

1. Documents with equal sets are one row of the matrix.
2. A row's first n-grams, in the order of their hashes, are dealt out in blocks
   of n-grams: so many that two rows that are alike have several in common there.
   A block counts the rows of each n-gram and hands back those in two or more.
3. A row with fewer shared n-grams than its size demands of any partner is
   dropped. Of the others, only so many of the rarest n-grams are compared as
   a partner can't all lack.
4. Rows that meet there form small groups, and each group's block of the product
   is multiplied out over all n-grams. Pairs below the overlap that both sizes
   demand are discarded.

N-grams and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.graph import components
from encore.llm.shingles import packed, shingle_sets, unpacked
from encore.llm.tables import identified, written
from encore.llm.words import mix, slices

BLOCK_ENTRIES = 1 << 21  # of the matrix, in one block at once
LEAST_BLOCKS = 16  # so that small corpora are spread over tasks too


def _overlap(size, percent: int):
    """The least overlap of a set of this size with any that is alike."""
    return -(-percent * size // 100)


def _early(size, percent: int):
    """How many of the common n-grams are looked for among the first ones."""
    return np.maximum((100 - percent) * size // 100, 1)


def _dealt(size, percent: int):
    """How many first n-grams hold that many common ones: a partner lacks no more than the rest."""
    return size - _overlap(size, percent) + _early(size, percent)


def _measure(length: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, first = shingle_sets(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(first)), pa.array(_contents(values, first).view(np.int64)),
            ], ["doc_id", "n_shingles", "node"])

    return measure


def _contents(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(values)))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _deal(length: int, percent: int, blocks: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each set and block: those of the set's first n-grams that fall in the block."""
        for batch in slices(batches):
            values, first = shingle_sets(batch.column("text"), length)
            nodes, sizes = _contents(values, first), np.diff(first)
            once = np.zeros(len(nodes), bool)
            once[np.unique(nodes, return_index=True)[1]] = True
            of = np.repeat(np.arange(len(nodes)), sizes)
            keep = once[of] & (np.arange(len(of)) - first[of] < _dealt(sizes, percent)[of])
            values, of = values[keep], of[keep]
            key = of * blocks + (mix(values) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(key, kind="stable")
            values, of, key = values[order], of[order], key[order]
            begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
            at = of[begins]
            yield pa.RecordBatch.from_arrays([
                pa.array((key[begins] % blocks).astype(np.int32)), pa.array(nodes[at].view(np.int64)),
                pa.array(sizes[at]), packed(values, np.diff(np.append(begins, len(key)))),
            ], ["block", "node", "size", "shingles"])

    return deal


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Whole groups of rows that agree in the first ``keys`` columns, from rows sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        new = np.append(last is None or any(c[0] != x for c, x in zip(columns, last, strict=True)), np.any([c[1:] != c[:-1] for c in columns], axis=0))
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if new[a] and held and b > a:
                yield pa.concat_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
        last = [c[-1] for c in columns]
    if held:
        yield pa.concat_batches(held)


def _share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each block, the n-grams that several sets have, with the number of those sets."""
    for group in _groups(batches, 1):
        values, counts = unpacked(group.column("shingles"), np.uint64)
        nodes, size = group.column("node").to_numpy(), group.column("size").to_numpy()
        _, row = np.unique(nodes, return_index=True)  # equal sets come from several tasks
        keep = np.zeros(len(nodes), bool)
        keep[row] = True
        values, nodes, size, counts = values[np.repeat(keep, counts)], nodes[keep], size[keep], counts[keep]
        _, of, found = np.unique(values, return_inverse=True, return_counts=True)
        found = found[of].astype(np.uint32)
        shared = found > 1
        sizes = np.add.reduceat(shared, np.cumsum(counts) - counts) if len(counts) else counts
        some = sizes > 0
        yield pa.RecordBatch.from_arrays([
            pa.array(nodes[some]), pa.array(size[some]), packed(values[shared], sizes[some]), packed(found[shared], sizes[some]),
        ], ["node", "size", "shingles", "found"])


def _bounded(percent: int):
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sets with enough shared n-grams for any partner, rarest n-grams first."""
        for group in _many(batches):
            values, counts = unpacked(group.column("shingles"), np.uint64)
            found, _ = unpacked(group.column("found"), np.uint32)
            nodes, size = group.column("node").to_numpy(), group.column("size").to_numpy()
            begins = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
            shared = np.add.reduceat(counts, begins)
            size = size[begins]
            # A partner may be smaller, down to the least overlap, and then fewer common n-grams come early.
            needed = _early(_overlap(size, percent), percent)
            # Different sets of so few n-grams are never alike: one n-gram apart is too much.
            enough = (shared >= needed) & (100 * size >= percent * (size + 1))
            of = np.repeat(np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(nodes)))), counts)
            keep = enough[of]
            order = np.lexsort((values[keep], found[keep], of[keep]))
            yield pa.RecordBatch.from_arrays([
                pa.array(nodes[begins][enough]), pa.array(size[enough]), pa.array((shared - needed + 1)[enough]), packed(values[keep][order], shared[enough]),
            ], ["node", "size", "compared", "shingles"])

    return bounded


def _many(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Whole nodes again, but many at once."""
    held, count = [], 0
    for group in _groups(batches, 1):
        held.append(group)
        count += group.num_rows
        if count >= rows:
            yield pa.concat_batches(held)
            held, count = [], 0
    if held:
        yield pa.concat_batches(held)


def _rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each n-gram by which a set can meet its partners."""
    for batch in batches:
        values, counts = unpacked(batch.column("shingles"), np.uint64)
        nodes, compared = batch.column("node").to_numpy(), batch.column("compared").to_numpy()
        of = np.repeat(np.arange(len(nodes)), counts)
        chosen = np.arange(len(values)) - (np.cumsum(counts) - counts)[of] < compared[of]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[chosen].view(np.int64)), batch.column("size").take(pa.array(of[chosen])), pa.array(nodes[of[chosen]])], ["shingle", "size", "node"])


def _meet(percent: int):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link the sets that have an n-gram with the first of them; rows come sorted by n-gram, size and set.

        A gap between sizes that no two alike sets can have on either side starts anew.
        """
        last = centre = None
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle, size, node = (batch.column(i).to_numpy() for i in range(3))
            begins = last is None or shingle[0] != last[0] or 100 * last[1] < percent * size[0]
            new = np.append(begins, (shingle[1:] != shingle[:-1]) | (100 * size[:-1] < percent * size[1:]))
            at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            first = np.where(at < 0, centre if centre is not None else 0, node[at])
            last, centre = (shingle[-1], size[-1]), first[-1]
            pairs = np.unique(np.stack([node, first], 1)[node != first], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return meet


class _Product:
    """Rows of a block's product of the incidence matrix with its transpose."""

    def __init__(self, group: pa.RecordBatch):
        values, counts = unpacked(group.column("shingles"), np.uint64)
        _, self.columns = np.unique(values, return_inverse=True)
        self.begins, self.size = np.append(0, np.cumsum(counts)), group.column("size").to_numpy()
        self.having = np.repeat(np.arange(len(counts)), counts)[np.argsort(self.columns, kind="stable")]
        self.column_begins = np.append(0, np.cumsum(np.bincount(self.columns)))

    def overlaps(self, i: int) -> np.ndarray:
        """How many n-grams each row has in common with one of them."""
        columns = self.columns[self.begins[i] : self.begins[i + 1]]
        begins = self.column_begins[columns]
        counts = self.column_begins[columns + 1] - begins
        at = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.bincount(self.having[at], minlength=len(self.size))


def _parts(group: pa.RecordBatch, percent: int, asks: np.ndarray | None = None) -> np.ndarray:
    """Number the parts of a block whose sets are connected by links.

    With ``asks``, only links of the marked sets count. A link inside a part
    changes nothing, so many rows needn't be multiplied: those of the largest
    part, and those too near to a multiplied row to be alike to anything outside
    its part (one minus the similarity obeys the triangle inequality).
    """
    product = _Product(group)
    part, done = np.arange(group.num_rows), np.zeros(group.num_rows, bool)
    while True:
        left = np.flatnonzero(~done & (asks if asks is not None else part != np.bincount(part).argmax()))
        if not len(left):
            return part
        i = left[0]
        overlap = product.overlaps(i)
        union = product.size + product.size[i] - overlap
        alike = 100 * overlap >= percent * union
        joined = np.unique(part[alike])
        if len(joined) > 1:
            part[np.isin(part, joined)] = part[i]
        similar = overlap / union
        outside = similar[part != part[i]].max(initial=0)
        done |= (part == part[i]) & (similar + percent / 100 - 1 > outside + 1e-9)
        done[i] = True


def _multiply(percent: int):
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link each set of a block with the first that it is connected with there.

        ``apart`` marks sets not connected with the group's first one, where
        other blocks hold more of the group.
        """
        for group in _groups(batches, 2):
            nodes, part = group.column("node").to_numpy(), _parts(group, percent)
            home = part[nodes == group.column("part").to_numpy()]
            apart = (group.column("blocks").to_numpy() > 1) & ~np.isin(part, home)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(_firsts(nodes, part)), pa.array(apart)], ["a", "b", "apart"])

    return multiply


def _firsts(nodes: np.ndarray, part: np.ndarray) -> np.ndarray:
    first = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(first, part, nodes)
    return first[part]


def _multiply_apart(percent: int):
    def multiply_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link the sets marked ``asks`` with the first that they are connected with in the block."""
        for group in _groups(batches, 3):
            asks = group.column("asks").to_numpy(zero_copy_only=False)
            if asks.all() or not asks.any():
                continue
            nodes = group.column("node").to_numpy()
            first = _firsts(nodes, _parts(group, percent, asks))
            linked = first != nodes
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(first[linked])], ["a", "b"])

    return multiply_apart


def _full(length: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, first = shingle_sets(batch.column("text"), length)
            size = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("node"), pa.array(size), packed(values, size)], ["part", "node", "size", "shingles"])

    return full


def _links(rows: DataFrame, docs: DataFrame, classes: DataFrame, length: int, percent: int) -> DataFrame:
    """Edges between sets that connect all that are alike, directly or through others."""
    meetings = (
        rows.mapInArrow(_rarest, "shingle long, size long, node long")
        .repartition("shingle").sortWithinPartitions("shingle", "size", "node")
        .mapInArrow(_meet(percent), "a long, b long").distinct()
    )
    groups = components(meetings).withColumnRenamed("component", "part")
    chosen = groups.join(classes, "node").select(F.col("first_id").alias("doc_id"), "node", "part")
    members = written(
        docs.join(chosen, "doc_id").select("part", "node", "text")
        .mapInArrow(_full(length), "part long, node long, size long, shingles binary"), "jaccard")
    blocks = members.groupBy("part").agg(F.ceil(F.sum(F.length("shingles")) / (8 * BLOCK_ENTRIES)).cast("int").alias("blocks"))
    members = members.join(blocks, "part")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    order = ["part", "block", "node", "size", "blocks", "shingles"]
    first = written(
        members.withColumn("block", F.explode(F.when(F.col("node") == F.col("part"), every).otherwise(F.array(own)))).select(order)
        .repartition("part", "block").sortWithinPartitions("part", "block")
        .mapInArrow(_multiply(percent), "a long, b long, apart boolean"), "jaccard")
    # What a block could not connect with its group's first set is compared with all the group's other blocks.
    split = members.where("blocks > 1")
    asking = split.join(first.where("apart").select(F.col("a").alias("node")).distinct(), "node", "left_semi")
    rounds = asking.groupBy("part").agg(F.ceil(F.sum(F.length("shingles")) / (8 * BLOCK_ENTRIES)).cast("int").alias("rounds"))
    asking = asking.join(rounds, "part").withColumn("round", F.pmod(F.xxhash64("node", F.lit(1)), F.col("rounds")).cast("int"))
    answering = split.join(rounds, "part").withColumn("round", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
    order = ["part", "block", "round", "node", "size", "asks", "shingles"]
    second = (
        asking.withColumn("block", F.explode(every)).withColumn("asks", F.lit(True)).select(order)
        .union(answering.withColumn("block", own).withColumn("asks", F.lit(False)).select(order))
        .repartition("part", "block", "round").sortWithinPartitions("part", "block", "round")
        .mapInArrow(_multiply_apart(percent), "a long, b long")
    )
    return first.select("a", "b").union(second)


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the least ``doc_id`` reachable over links.

    Two documents are linked when the Jaccard similarity of their sets of
    lower-case shingles of ``length`` words is at least ``percent`` hundredths.
    A text of fewer words is one shingle. Null texts and texts without words
    have no shingle and no link. Rows that repeat an id are documents of their
    own that share it. Rows without an id are left out.
    """
    docs = identified(docs)
    sets = written(docs.mapInArrow(_measure(length), "doc_id long, n_shingles long, node long"), "jaccard")
    classes = written(
        sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size")), "jaccard")
    entries = classes.agg(F.sum("size")).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-_dealt(entries, percent) // BLOCK_ENTRIES))
    shared = (
        docs.mapInArrow(_deal(length, percent, int(blocks)), "block int, node long, size long, shingles binary")
        .repartition(int(blocks), "block").sortWithinPartitions("block")
        .mapInArrow(_share, "node long, size long, shingles binary, found binary")
    )
    rows = written(
        shared.repartition("node").sortWithinPartitions("node")
        .mapInArrow(_bounded(percent), "node long, size long, compared long, shingles binary"), "jaccard")
    linked = components(_links(rows, docs, classes, length, percent))
    least = linked.join(classes, "node").groupBy("component").agg(F.min("first_id").alias("least_id"))
    named = classes.join(linked.join(least, "component").select("node", "least_id"), "node", "left")
    named = written(named.select("node", F.coalesce("least_id", "first_id").alias("least_id")), "jaccard")
    return sets.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(F.col("doc_id")).alias("component_id"))
