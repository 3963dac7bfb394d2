"""Pack the tokens of documents into training sequences of one length.

A document's whole sequences need no partner. What is left of it is shorter than
a sequence, so a histogram over the possible lengths stands for all documents:
the longest rests are placed first, always into the emptiest sequences. Sequences
that are filled alike are one pattern with a count, and so are the documents in
them; a document finds its pattern by its rank among those of equal length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.bpe import SPLIT, Vocabulary
from encore.llm.tables import identified, written
from encore.llm.words import slices

LENGTH = 1024  # tokens of a sequence
END = 0  # the token that ends every document
SPARE = 0.005  # share of all sequences that may stay empty, so that fewer documents are cut
RUN = 40  # bits for the number of a whole sequence within the task that found it

_TOKENS = "doc_id long, tokens binary, n_tokens long, run long, nth long, whole_before long"
_PLAN = "rest long, low long, high long, start long, length long, first long, offset long"


def _encoding(definition: str) -> tiktoken.Encoding:
    vocabulary = Vocabulary(definition)
    if np.any(np.diff(vocabulary.merged) <= 0):
        raise ValueError("token ids must rise with the order of merges")
    special = vocabulary.special
    ranks = {token: i for i, token in vocabulary.bytes.items() if i not in special.values()}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _encode(definition: str, length: int, end: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, run = _encoding(definition), TaskContext.get().partitionId()
        seen, whole = np.zeros(length, np.int64), 0
        for batch in slices(batches):
            tokens, sizes, nth, before = [], [], [], []
            for text in batch.column("text").to_pylist():
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end).astype("<u4")
                tokens.append(ids.tobytes())
                sizes.append(len(ids))
                nth.append(seen[len(ids) % length])
                before.append(whole)
                seen[len(ids) % length] += 1
                whole += len(ids) // length
            long = (pa.array(c, pa.int64()) for c in (sizes, [run] * len(sizes), nth, before))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.binary()), *long], [c.split()[0] for c in _TOKENS.split(", ")])

    return encode


def shortest_first(histogram: dict[int, int], length: int = LENGTH, spare: float = SPARE) -> list[tuple[int, ...]]:
    """Places for ``histogram[n]`` rests of ``n`` tokens each, all shorter than ``length``.

    There are as many sequences as the tokens fill, and the share ``spare`` of
    them more. Where that is less than one, what is left after the full ones goes
    into shorter sequences, powers of two, which need no padding. The longest rest
    goes into the sequence with the most room; where even that is too little, it
    fills the room and what remains of it waits for its turn among the shorter ones.

    A row says that of the rests of ``rest`` tokens those ranked from ``low`` to
    before ``high`` put ``length`` tokens from ``start`` on into the sequences
    from ``first`` on, one each, at ``offset``.
    """
    full, left = divmod(sum(n * count for n, count in histogram.items()), length)
    if more := int(spare * full):
        full, left = full + more, 0
    room = [(-length, 0, full, length)] if full else []
    room += [(-(1 << bit), full + i, 1, 1 << bit) for i, bit in enumerate(b for b in range(left.bit_length()) if left >> b & 1)]
    heapq.heapify(room)
    waiting, plan = defaultdict(list), []
    for n, count in histogram.items():
        waiting[n].append((n, 0, count, 0))
    for n in range(length - 1, 0, -1):
        for rest, low, count, start in waiting.pop(n, ()):
            while count:
                space, first, alike, size = heapq.heappop(room)
                some, part = min(count, alike), min(n, -space)
                plan.append((rest, low, low + some, start, part, first, size + space))
                if alike > some:
                    heapq.heappush(room, (space, first + some, alike - some, size))
                if part < -space:
                    heapq.heappush(room, (space + part, first, some, size))
                if part < n:
                    waiting[n - part].append((rest, low, some, start + part))
                low, count = low + some, count - some
    return plan


def pack(docs: DataFrame, definition: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Every document's tokens in pieces, each with its place in a sequence of at most ``length`` tokens.

    Per piece: ``doc_id``, ``start`` and ``length`` in the document, its
    ``tokens`` as little-endian unsigned 32-bit integers, the document's
    ``doc_tokens``, ``sequence_id`` and ``offset`` there. Every document ends with
    the token ``end``, so null and empty texts have one token. Rows that repeat an
    id are packed each for itself; rows without an id are left out. Ids of
    sequences are unique but have gaps. ``definition`` is a ``tokenizers`` file's
    text. Only the histogram, ``length`` rows at most, reaches the driver.
    """
    spark = docs.sparkSession
    rows = written(identified(docs).mapInArrow(_encode(definition, length, end), _TOKENS), "packing").withColumn("rest", F.col("n_tokens") % length)
    runs = rows.where("rest > 0").groupBy("rest", "run").agg(F.count("*").alias("docs"))
    runs = written(runs, "packing")
    histogram = {r["rest"]: r["docs"] for r in runs.groupBy("rest").agg(F.sum("docs").alias("docs")).collect()}
    earlier = F.sum("docs").over(Window.partitionBy("rest").orderBy("run")) - F.col("docs")
    ranked = rows.join(runs.select("rest", "run", earlier.alias("earlier")), ["rest", "run"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    plan = spark.createDataFrame(shortest_first(histogram, length), _PLAN).withColumnRenamed("length", "part")

    def pieces(of: DataFrame, start, part, sequence, offset) -> DataFrame:
        tokens = F.substring("tokens", (4 * start + 1).cast("int"), (4 * part).cast("int"))
        return of.select("doc_id", start.alias("start"), part.alias("length"), tokens.alias("tokens"), F.col("n_tokens").alias("doc_tokens"),
                         sequence.alias("sequence_id"), offset.cast("long").alias("offset"))

    whole = F.col("n_tokens") - F.col("rest")
    rests = ranked.join(F.broadcast(plan), "rest").where("rank >= low and rank < high")
    wholes = rows.where(F.col("n_tokens") >= length).select("*", F.explode(F.sequence(F.lit(0), (whole / length).cast("long") - 1)).alias("i"))
    number = F.shiftleft(F.col("run") + 1, RUN) + F.col("whole_before") + F.col("i")
    return pieces(rests, whole + F.col("start"), F.col("part"), F.col("first") + F.col("rank") - F.col("low"), F.col("offset")).union(
        pieces(wholes, F.col("i") * length, F.lit(length).cast("long"), number, F.lit(0)))


def sequences(pieces: DataFrame, length: int = LENGTH, padding: int = END) -> DataFrame:
    """``sequence_id``, ``n_tokens`` and the ``tokens`` of whole sequences.

    Those whose length is no power of two are padded to ``length``.
    """
    whole = F.aggregate(F.array_sort(F.collect_list(F.struct("offset", "tokens"))), F.lit(b""), lambda out, p: F.concat(out, p["tokens"]))
    rows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), whole.alias("tokens"))
    padded = F.rpad("tokens", 4 * length, F.lit(padding.to_bytes(4, "little")))
    return rows.withColumn("tokens", F.when(F.bit_count("n_tokens") == 1, F.col("tokens")).otherwise(padded))
