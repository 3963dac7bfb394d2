"""Byte-pair encoding and decoding with a public byte-level vocabulary.

A word's symbols are merged pair by pair, always the leftmost pair of the lowest
rank. A segment tree over the ranks of adjacent pairs holds that pair at its
root, so a merge costs three point updates of logarithmic depth. The trees of
many words are kept side by side in one array and take their merges together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from encore.llm.tables import identified
from encore.llm.words import slices

# How byte-level vocabularies of this family cut a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 400_000  # encoded words that a task keeps; it starts anew beyond that
TREE_CELLS = 1 << 21  # tree nodes worked on at once
_NONE = np.iinfo(np.int64).max


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks, token ids and token bytes of a ``tokenizers`` JSON file's text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        ids, symbols = parsed["model"]["vocab"], _byte_symbols()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = special
        self.around_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.split = regex.compile(SPLIT)
        self.bytes = {i: bytes(symbols[c] for c in token) for token, i in ids.items() if token not in special}
        self.bytes |= {i: token.encode() for token, i in special.items()}
        self.byte_ids = np.array([ids[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.width = max(self.bytes) + 2
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``_NONE`` where the two can't be merged."""
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.rank[at], _NONE)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit integers."""
        out = [b""] * len(words)
        sizes = np.array([len(w) for w in words])
        leaves = np.maximum(2, 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        for width in np.unique(leaves):
            chosen = np.flatnonzero(leaves == width)
            step = max(1, TREE_CELLS // (2 * int(width)))
            for at in range(0, len(chosen), step):
                part = chosen[at : at + step]
                for i, ids in zip(part, self._merge([words[i] for i in part], int(width)), strict=True):
                    out[i] = ids
        return out

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge words of at most ``width`` bytes, a row for each.

        Symbols sit in columns and are linked to their neighbours; the last
        column stands for the end. A leaf holds rank * width + column of the
        pair that starts in its column, so the least leaf is the leftmost of
        the lowest rank.
        """
        rows = len(words)
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(rows, width)
        sizes = np.array([len(w) for w in words])
        column = np.arange(width)
        symbols = np.full((rows, width + 1), -1, np.int64)
        symbols[:, :width] = np.where(column < sizes[:, None], self.byte_ids[data], -1)
        after = np.tile(np.append(np.minimum(column + 1, width), width), (rows, 1))
        before = np.tile(np.append(column - 1, width), (rows, 1))
        before[:, 0] = width
        tree = np.full((rows, 2 * width), _NONE, np.int64)
        ranks = self.ranks(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:] = np.where(ranks == _NONE, _NONE, ranks * width + column)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] != _NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            follows, precedes = after[row, gone], before[row, at]
            symbols[row, at] = self.merged[rank]
            symbols[row, gone] = -1
            after[row, at] = follows
            before[row, follows] = at
            left = np.concatenate([precedes, at])
            twice = np.concatenate([row, row])
            ranks = self.ranks(symbols[twice, left], symbols[twice, np.concatenate([at, follows])])
            inside = left < width
            tree[row, width + gone] = _NONE
            tree[twice[inside], width + left[inside]] = np.where(ranks == _NONE, _NONE, ranks * width + left)[inside]
            twice, node = np.concatenate([row, twice[inside]]), np.concatenate([gone, left[inside]]) + width
            while node[0] > 1:
                node = node >> 1
                tree[twice, node] = np.minimum(tree[twice, 2 * node], tree[twice, 2 * node + 1])
            row = row[tree[row, 1] != _NONE]
        kept = symbols >= 0
        packed, ends = symbols[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _encode(definition: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        special = {w: i.to_bytes(4, "little") for w, i in vocabulary.special.items()}
        known = dict(special)
        for batch in slices(batches):
            if len(known) > REMEMBERED_WORDS:
                known = dict(special)
            texts = []
            for text in batch.column("text").to_pylist():
                parts = vocabulary.around_special.split(text or "") if vocabulary.around_special else [text or ""]
                texts.append([w for i, part in enumerate(parts) for w in ([part] if i % 2 else vocabulary.split.findall(part))])
            new = [w for w in set().union(*texts) if w not in known]
            known.update(zip(new, vocabulary.encode_words([w.encode() for w in new]), strict=True))
            tokens = [b"".join(map(known.__getitem__, words)) for words in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary()),
            ], ["doc_id", "n_tokens", "tokens"])

    return encode


def _decode(definition: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _vocabulary(definition).bytes.__getitem__
        for batch in slices(batches, "tokens"):
            texts = [b"".join(map(token, np.frombuffer(t or b"", "<u4").tolist())).decode(errors="replace")
                     for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return decode


def read_definition(path: str) -> str:
    """A ``tokenizers`` JSON file's text; it goes to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Per document ``doc_id``, ``n_tokens`` and ``tokens``: the ids as little-endian unsigned 32-bit integers.

    The strings of special tokens become their ids wherever a text holds them.
    Null and empty texts have no tokens. Every row gives one row, repeated ids
    too; rows without an id are left out.
    """
    return identified(docs).mapInArrow(_encode(definition), "doc_id long, n_tokens long, tokens binary")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """The rows of ``encode`` with their ``text`` made from the ids, special tokens included.

    Bytes that are no valid UTF-8, as when ids were cut off, become U+FFFD.
    """
    return encoded.select("doc_id", "n_tokens", "tokens").mapInArrow(
        _decode(definition), "doc_id long, n_tokens long, tokens binary, text string")
