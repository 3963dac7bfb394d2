"""Bottom-k fingerprints of documents: the k least hashes of their word shingles.

Fingerprints of parts merge into that of the whole, and two of them estimate how
much the documents resemble each other, how much of one the other contains, and
how many distinct shingles there are. Sets of at most k shingles are exact.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.shingles import shingle_sets
from encore.llm.tables import identified
from encore.llm.words import slices

SIZE = 128  # hashes in a fingerprint; the error of a resemblance is about 0.5 / sqrt(SIZE)
SHINGLE_WORDS = 5


def write_fingerprint(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").tobytes()).decode()


def read_fingerprint(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">u8").astype(np.uint64)


def merged(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The fingerprint of two texts' shingles together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated Jaccard similarity; two empty texts are alike."""
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    last = np.append(~twice, True)
    union = int(last.sum()) if len(both) else 0
    if max(len(a), len(b)) >= size:  # one of them is not the whole set
        union = min(size, union)
    if not union:
        return 1.0
    bound = both[last][union - 1]
    return float(np.count_nonzero(twice & (both[1:] <= bound))) / union


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2**64)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return min(1.0, common / distinct_shingles(a, size)) if len(a) else 1.0


def fingerprints(texts: pa.Array, size: int = SIZE) -> list[np.ndarray]:
    values, first = shingle_sets(texts, SHINGLE_WORDS)
    return [values[a : min(b, a + size)] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def merge_fingerprints(parts: DataFrame, key: str, size: int = SIZE) -> DataFrame:
    """``key`` and ``hashes``, the merged fingerprint of all rows of a key, from rows with ``hashes array<decimal(20,0)>``.

    Only each task's ``size`` least hashes of a key are shuffled.
    """
    least = parts.select(key, F.explode("hashes").alias("hash")).distinct()
    least = least.withColumn("n", F.row_number().over(Window.partitionBy(key).orderBy("hash"))).where(F.col("n") <= size)
    return least.groupBy(key).agg(F.array_sort(F.collect_list("hash")).alias("hashes"))


def _neighbours(docs: DataFrame) -> DataFrame:
    """Documents by descending id within ``part``, each part followed by the next part's first one (``guest``).

    After the last document comes the first again. Parts are ranges of ids of
    about equal size, as many as the session's shuffle partitions.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    part = F.size(F.filter(F.array(*(F.lit(int(b)) for b in bounds)), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    docs = docs.withColumn("part", part)
    firsts = sorted((r["part"], r["first"]) for r in docs.groupBy("part").agg(F.max("doc_id").alias("first")).collect())
    guests = [(firsts[i - 1][1], p) for i, (p, _) in enumerate(firsts)]  # at most one for each part
    guests = spark.createDataFrame(guests, "doc_id long, part int")
    rows = docs.select("part", F.lit(0).alias("guest"), "doc_id", "text").union(
        docs.select("doc_id", "text").join(F.broadcast(guests), "doc_id").select("part", F.lit(1), "doc_id", "text"))
    return rows.repartition(parts, "part").sortWithinPartitions("part", "guest", F.desc("doc_id"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.RecordBatch | None = None
    for batch in slices(batches):
        batch = pa.concat_batches([held, batch]) if held else batch
        held = batch.slice(batch.num_rows - 1)
        texts = [t or "" for t in batch.column("text").to_pylist()]
        own = np.flatnonzero(batch.column("guest").to_numpy()[:-1] == 0)
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
        prints, after = fingerprints(batch.column("text")), fingerprints(pa.array(edited, pa.string()))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(own)), pa.array([len(texts[i]) for i in own], pa.int64()), pa.array(edited, pa.string()),
            pa.array([write_fingerprint(prints[i]) for i in own], pa.string()), pa.array([write_fingerprint(p) for p in after], pa.string()),
            pa.array([resemblance(prints[i], p) for i, p in zip(own, after, strict=True)], pa.float64()),
            pa.array([resemblance(prints[i], prints[i + 1]) for i in own], pa.float64()),
        ], ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints answer to an edit: each document against itself with its later half replaced.

    The last half of the code points, rounded down, gives way to the first as
    many (or all) of the document with the next smaller id; after the smallest
    id comes the largest. ``near_edited`` and ``near_next`` are resemblances with
    the edited text and with that next document. Null texts count as empty.
    Rows that repeat an id follow each other. Rows without an id are left out.
    """
    return _neighbours(identified(docs)).mapInArrow(
        _compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
