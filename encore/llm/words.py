"""Words of a text column as flat numpy arrays, hashed without a Python loop.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All of these are single bytes in
UTF-8, so texts are cut on their bytes. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20  # text worked on at once in a task; a longer single text is one slice

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    data: np.ndarray  # the bytes of all texts, one after another, and eight more
    offsets: np.ndarray  # where each text starts in data; one more entry than texts
    start: np.ndarray  # where each word starts in data
    end: np.ndarray  # and ends
    first: np.ndarray  # each text's first word; one more entry than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``SLICE_BYTES`` of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, padded by eight zero bytes, and the offset of each text."""
    flat = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = flat.buffers()
    offsets = np.frombuffer(offsets, np.int64)[flat.offset : flat.offset + len(flat) + 1]
    size = int(offsets[-1] - offsets[0]) if len(flat) else 0
    out = np.zeros(size + 8, np.uint8)
    if size:
        out[:size] = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return out, (offsets - offsets[0] if len(flat) else np.zeros(1, np.int64))


def split_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = _SPACES) -> Words:
    """Cut every text into words; ``lower`` turns A-Z into a-z first.

    ``separators`` says for each byte whether it stands between words.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    size = len(data) - 8
    inside = np.zeros(size + 2, bool)
    np.logical_not(separators[data[:size]], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]  # where one text ends and the next starts, words end and start too
    joined = edges[inside[edges] & inside[edges + 1]]
    begins[joined] = True
    finishes[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit moves half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    lanes = np.ndarray((len(words.data) - 7,), "<u8", words.data, strides=(1,))
    left = words.end - words.start
    at, out = words.start, left.astype(np.uint64) + np.uint64(seed)
    out = mix(out ^ mix(lanes[at] & _LANE_MASK[np.minimum(left, 8)]))
    longer = np.flatnonzero(left > 8)
    at, left = at[longer] + 8, left[longer] - 8
    while len(longer):
        out[longer] = mix(out[longer] * _BASE ^ lanes[at] & _LANE_MASK[np.minimum(left, 8)])
        keep = left > 8
        longer, at, left = longer[keep], at[keep] + 8, left[keep] - 8
    return out


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes of every window of ``length`` consecutive words.

    A window's hash is the difference of two prefix sums of ``hash * base**i``,
    shifted back to the window's start, so its cost doesn't depend on its length.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    powers = np.full(len(hashes), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    shifts = np.full(len(hashes) - length + 1, _BASE_INVERSE)
    shifts[0] = 1
    np.multiply.accumulate(shifts, out=shifts)
    return mix((sums[length:] - sums[:-length]) * shifts)


def within_text(words: Words, length: int) -> np.ndarray:
    """For each window of ``length`` words, whether one text holds all of it."""
    text = words.text
    return text[length - 1 :] == text[: max(0, len(text) - length + 1)] if len(text) >= length else np.zeros(0, bool)
