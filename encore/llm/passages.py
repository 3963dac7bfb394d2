"""Remove passages that already stand elsewhere in the corpus.

Every window of consecutive words is hashed (Rabin-Karp) and Spark brings equal
windows together; each occurrence but the first is removed. To keep the shuffle
small, windows travel in runs: a window's anchor is the least hash among the
shorter windows inside it, neighbouring windows mostly share one, and equal
windows always do. So a run of neighbours is one row, sent to its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import identified
from encore.llm.words import mix, slices, split_words, window_hashes, within_text, word_hashes

ANCHOR_WORDS = 8
HASH_BYTES = 6  # of each window within its anchor's rows, beside the anchor's own 64 bits
LONGEST_RUN = 4096

_RUNS = "anchor long, doc_id long, start int, size int, windows binary"
_SPANS = "doc_id long, first int, last int"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out, have = np.minimum(out[:-step], out[step:]), have + step
    return out


def _runs(length: int):
    anchor_words = min(ANCHOR_WORDS, length)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            inside = within_text(words, length)
            if not inside.any():
                continue
            hashes = word_hashes(words)
            windows = window_hashes(hashes, length)
            anchors = _sliding_min(window_hashes(hashes, anchor_words), length - anchor_words + 1)
            at = np.flatnonzero(inside)
            text, windows, anchors = words.text[at], windows[at], anchors[at]
            start = at - words.first[text]
            new = np.ones(len(at), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (start[1:] % LONGEST_RUN == 0)
            begins = np.flatnonzero(new)
            sizes = np.diff(np.append(begins, len(at)))
            place = np.arange(len(at)) - np.repeat(begins, sizes)
            content = np.add.reduceat(windows * mix(place.astype(np.uint64) + np.uint64(1)), begins)
            doc_id = batch.column("doc_id").to_numpy()[text[begins]]
            # Copies of a run within this slice need no shuffle: all but the first are known to be repeats.
            order = np.lexsort((start[begins], doc_id, content))
            same = content[order][1:] == content[order][:-1]
            first = order[np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0))]
            repeat = np.zeros(len(begins), bool)
            repeat[order] = (doc_id[order] != doc_id[first]) | (start[begins][order] != start[begins][first])
            sent = np.where(repeat, 0, sizes)
            packed = windows[np.repeat(~repeat, sizes)].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
            offsets = np.append(0, np.cumsum(sent) * HASH_BYTES).astype(np.int32)
            key = np.where(repeat, mix(doc_id.astype(np.uint64) + start[begins].astype(np.uint64)), anchors[begins])
            yield pa.RecordBatch.from_arrays([
                pa.array(key.view(np.int64)), pa.array(doc_id), pa.array(start[begins].astype(np.int32)),
                pa.array(sizes.astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]),
            ], ["anchor", "doc_id", "start", "size", "windows"])

    return runs


def _repeats(length: int):
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor, document and start; yields the word spans of later copies."""
        seen_anchor, seen = None, (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, doc_id, start, size = (batch.column(i).to_numpy() for i in range(4))
            offsets = np.frombuffer(batch.column(4).buffers()[1], np.int32)[batch.column(4).offset :][: batch.num_rows + 1]
            sent = np.diff(offsets) // HASH_BYTES
            known = sent == 0
            spans = [(doc_id[known], start[known], start[known] + size[known] - 1 + length)]
            if sent.any():
                packed = np.frombuffer(batch.column(4).buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
                windows = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
                windows[:, :HASH_BYTES] = packed.reshape(-1, HASH_BYTES)
                row = np.repeat(np.arange(batch.num_rows), sent)
                place = np.arange(len(row)) - np.repeat(np.cumsum(sent) - sent, sent)
                key = mix(anchor.view(np.uint64))[row] + windows.view(np.uint64).ravel()
                doc, at = doc_id[row], start[row] + place
                if anchor[0] == seen_anchor:
                    key, doc, at = (np.concatenate(x) for x in zip(seen, (key, doc, at), strict=True))
                old = len(key) - len(row)
                _, first, of = np.unique(key, return_index=True, return_inverse=True)
                later = ((doc != doc[first][of]) | (at != at[first][of]))[old:]
                ends = np.ones(len(row) + 1, bool)
                ends[1:-1] = row[1:] != row[:-1]
                begins = np.flatnonzero(later & (ends[:-1] | ~np.append(False, later[:-1])))
                finishes = np.flatnonzero(later & (ends[1:] | ~np.append(later[1:], False)))
                spans.append((doc[old:][begins], at[old:][begins], at[old:][finishes] + length))
                if anchor[-1] != seen_anchor or anchor[0] != seen_anchor:
                    first = first[first >= old]
                    first = first[anchor[row[first - old]] == anchor[-1]]
                seen_anchor, seen = anchor[-1], (key[first], doc[first], at[first])
            doc, low, high = (np.concatenate(x) for x in zip(*spans, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], ["doc_id", "first", "last"])

    return repeats


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans into maximal ones and take their words out."""
    for batch in slices(batches):
        rows = []
        for text, found in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            words = (text.as_py() or "").encode().split()  # bytes are cut at exactly the characters between words
            merged: list[list[int]] = []
            for first, last in sorted((x["first"], x["last"]) for x in found or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(last, merged[-1][1])
                else:
                    merged.append([first, last])
            kept, at = [], 0
            for first, last in merged:
                kept += words[at:first]
                at = last
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), [{"first": a, "last": b} for a, b in merged], b" ".join(kept).decode()))
        n_words, n_removed, removed, kept = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
            pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), pa.array(kept, pa.string()),
        ], ["doc_id", "n_words", "n_removed", "removed", "kept"])


def repeated_spans(docs: DataFrame, length: int = 20) -> DataFrame:
    """Word spans ``[first, last)`` of each document that stand earlier in the corpus.

    A span covers windows of ``length`` words whose words also start earlier: in
    a document with a smaller ``doc_id``, or further up in the same one. Spans
    of a document can touch or overlap.
    """
    return (
        identified(docs)
        .mapInArrow(_runs(length), _RUNS)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_repeats(length), _SPANS)
    )


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, the maximal ``removed`` spans and the ``kept`` text.

    Windows are judged on the texts as given, not on what is left of them. Kept
    words are joined by one space. Texts that are null, empty or shorter than a
    window lose nothing. Rows that repeat an id and its text are one document
    given twice: neither stands earlier, so both keep the same words. Rows
    without an id are left out.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return (
        identified(docs).join(spans, "doc_id", "left")
        .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, removed array<struct<first:int,last:int>>, kept string")
    )
