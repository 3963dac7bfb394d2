"""The set of word shingles of each text, as hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from encore.llm.words import mix, split_words, window_hashes, within_text, word_hashes


def shingle_sets(texts: pa.Array, length: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's shingles of ``length`` words, sorted, and where each text's begin.

    A text of fewer words has one shingle, all its words; one without words has
    none. ``lower`` turns A-Z into a-z first. The second array has one entry
    more than there are texts.
    """
    words = split_words(texts, lower)
    hashes = word_hashes(words)
    inside = within_text(words, length)
    values, text = window_hashes(hashes, length)[inside], words.text[: len(inside)][inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):
        place = np.arange(len(hashes)) - words.first[words.text]
        sums = np.append(np.uint64(0), np.cumsum(hashes * mix(place.astype(np.uint64) + np.uint64(length))))
        values = np.concatenate([values, mix(sums[words.first[short + 1]] - sums[words.first[short]])])
        text = np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        values, text = values[order], text[order]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.append(0, np.cumsum(new))[first]


def packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary array of runs of ``values``, each of so many of them."""
    offsets = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary array made by ``packed``, and each entry's number of them."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind) if data and offsets[-1] > offsets[0] else np.zeros(0, kind)
    return values, np.diff(offsets) // np.dtype(kind).itemsize
