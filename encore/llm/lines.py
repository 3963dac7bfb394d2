"""Quality rules over the lines of a document.

A linear-chain conditional random field labels each line content or boilerplate;
the share of words in content lines decides whether a document is kept, unless
plain limits on its length and repetition reject it first. The chains of a batch
are worked on side by side, one line of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.models import labelled_sample
from encore.llm.shingles import packed, unpacked
from encore.llm.tables import identified
from encore.llm.words import mix, slices, split_words, window_hashes, within_text, word_hashes

SAMPLE = 2000  # labelled documents of either quality that the field is fitted on
CONTENT_SHARE = 0.3  # of a document's words, at least
FEATURES = 8

_BREAKS = np.arange(256) == ord("\n")


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


_SYMBOLS, _UPPER, _DIGITS, _STOPS = _table("#*$%&|<>"), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789"), _table(".?!:;")


def _counter(flags: np.ndarray):
    """Counts of flagged bytes between any two places."""
    sums = np.append(0, np.cumsum(flags, dtype=np.int64))
    return lambda start, end: sums[end] - sums[start]


def measures(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text; then each line's text, number of words, and features.

    Only lines with a word count as lines.
    """
    words, lines = split_words(texts), split_words(texts, separators=_BREAKS)
    n, data, offsets = len(texts), words.data[:-8], words.offsets
    ranks = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    filled = ranks[1] > ranks[0]
    start, end, text = lines.start[filled], lines.end[filled], lines.text[filled]
    n_words = (ranks[1] - ranks[0])[filled]
    key = mix(word_hashes(lines)[filled] + text.astype(np.uint64))
    _, first = np.unique(key, return_index=True)
    again = np.ones(len(key), bool)
    again[first] = False
    letters = _counter((data & 0xC0) != 0x80)
    inside = np.append(0, np.cumsum(letters(words.start, words.end)))
    symbols = _counter(_SYMBOLS[data])
    hashes = word_hashes(words)
    windows = np.flatnonzero(within_text(words, 3))
    _, of, found = np.unique(mix(window_hashes(hashes, 3)[windows] + words.text[windows].astype(np.uint64)), return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[windows[found[of] > 1] + i] = True
    counts = {
        "n_words": words.counts, "word_chars": inside[words.first[1:]] - inside[words.first[:-1]],
        "n_symbols": symbols(offsets[:-1], offsets[1:]), "n_dup_lines": np.bincount(text[again], minlength=n),
        "n_repeat_words": _counter(covered)(words.first[:-1], words.first[1:]),
    }
    size = np.maximum(letters(start, end), 1)
    features = np.column_stack([
        np.ones(len(start)), np.log1p(n_words) / 3, size / n_words / 10, symbols(start, end) / n_words,
        _counter(_UPPER[data])(start, end) / size, _counter(_DIGITS[data])(start, end) / size, again,
        _counter(covered)(*(r[filled] for r in ranks)) / n_words,
    ])
    features[:, 2:4] = np.minimum(features[:, 2:4], 3)
    return {k: v.astype(np.int64) for k, v in counts.items()}, text, n_words, features


def _chains(text: np.ndarray) -> list[np.ndarray]:
    """The lines that come first in their text, then those that come second, and so on; longest texts first."""
    begins = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(begins, len(text)))
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    return [begins[:k] + i for i, k in enumerate(alive)]


def _decode(scores: np.ndarray, moves: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Viterbi: the likeliest labels of each text's lines, 1 for content."""
    steps, best, back = _chains(text), scores.copy(), np.zeros(scores.shape, np.int8)
    for before, now in zip(steps[:-1], steps[1:], strict=True):
        reach = best[before[: len(now)], :, None] + moves
        back[now] = reach.argmax(1)
        best[now] += reach.max(1)
    labels = np.zeros(len(text), np.int8)
    after = np.zeros(0, np.int64)
    for now in reversed(steps):
        labels[now] = best[now].argmax(1)
        labels[now[: len(after)]] = back[after, labels[after]]
        after = now
    return labels


def _expected(scores: np.ndarray, moves: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each line's label probabilities, and the expected number of each change of label."""
    steps, ahead, behind = _chains(text), scores.copy(), np.zeros(scores.shape)
    for before, now in zip(steps[:-1], steps[1:], strict=True):
        ahead[now] += np.logaddexp.reduce(ahead[before[: len(now)], :, None] + moves, 1)
    for before, now in zip(steps[-2::-1], steps[:0:-1], strict=True):
        behind[before[: len(now)]] = np.logaddexp.reduce(moves + (scores + behind)[now][:, None, :], 2)
    total = np.logaddexp.reduce(ahead + behind, 1)
    changes = np.zeros((2, 2))
    for before, now in zip(steps[:-1], steps[1:], strict=True):
        before = before[: len(now)]
        changes += np.exp(ahead[before, :, None] + moves + (scores + behind)[now][:, None, :] - total[now][:, None, None]).sum(0)
    return np.exp(ahead + behind - total[:, None]), changes


def fit(docs: DataFrame, labels: DataFrame, each: int = SAMPLE, rounds: int = 150) -> tuple[list, list]:
    """Weights of the field and of changes between labels, from ``labels`` (``doc_id``, ``quality``).

    Lines carry no labels of their own: those of a bad document count as
    boilerplate, and so do repeated lines of a good one. At most ``each``
    documents of either quality are used; of their lines only numbers reach the
    caller.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, text, _, features = measures(batch.column("text"))
            sizes = np.bincount(text, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("label"), packed(features.astype(np.float32).ravel(), sizes * FEATURES)], ["label", "lines"])

    rows = labelled_sample(identified(docs), labels, "quality", each).select("label", "text").mapInArrow(lines, "label int, lines binary").toArrow()
    x, sizes = unpacked(rows.column("lines").combine_chunks(), np.float32) if rows.num_rows else (np.zeros(0), np.zeros(0, int))
    x, text = x.reshape(-1, FEATURES).astype(float), np.repeat(np.arange(len(sizes)), sizes // FEATURES)
    weights, moves = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    if not len(x):
        weights[0, 1] = 1  # nothing is known against any line
        return weights.tolist(), moves.tolist()
    truth = np.eye(2)[(rows.column("label").to_numpy()[text] == 1) & (x[:, 6] == 0) | 0]
    same = text[1:] == text[:-1]
    seen = truth[:-1][same].T @ truth[1:][same]
    speed = [np.full(weights.shape, 1e-8), np.full(moves.shape, 1e-8)]
    for _ in range(rounds):
        likely, changes = _expected(x @ weights, moves, text)
        for value, step, total in ((weights, x.T @ (truth - likely) / len(x) - 1e-4 * weights, speed[0]), (moves, (seen - changes) / len(x) - 1e-4 * moves, speed[1])):
            total += step**2
            value += 0.5 * step / np.sqrt(total)
    return weights.tolist(), moves.tolist()


def judge(docs: DataFrame, model: tuple[list, list], least_words: int = 50, repeated_percent: int = 50) -> DataFrame:
    """Per document its counts, ``base_failed``, ``content_share`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``least_words`` words, null and
    empty ones among them, and those where over ``repeated_percent`` percent of
    the words lie in three-word windows that the text has more than once.
    Every row gives one row; rows without an id are left out.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, moves = (np.array(x) for x in model)
        for batch in slices(batches):
            counts, text, n_words, features = measures(batch.column("text"))
            content = _decode(features @ weights, moves, text) == 1
            share = np.bincount(text[content], n_words[content], batch.num_rows) / np.maximum(counts["n_words"], 1)
            failed = (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > repeated_percent * counts["n_words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(counts[n]) for n in names), pa.array(failed), pa.array(share), pa.array(~failed & (share >= CONTENT_SHARE))],
                ["doc_id", *names, "base_failed", "content_share", "kept"])

    return identified(docs).mapInArrow(
        verdicts, "doc_id long, " + "".join(f"{n} long, " for n in names) + "base_failed boolean, content_share double, kept boolean")
