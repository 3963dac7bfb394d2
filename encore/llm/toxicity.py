"""Score documents for abusive language, misspelt terms included.

A lexicon of terms and word beginnings is learnt from labelled documents. Its
trie and the Levenshtein automata of its terms are multiplied into one automaton
over characters, which all words of a batch run through side by side. Where a
term is found, its surroundings tell abuse from quotation.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.models import fit_logistic, labelled_sample, sigmoid
from encore.llm.tables import identified
from encore.llm.words import slices

SAMPLE = 4000  # labelled documents of either kind that the lexicon and the weights are learnt from
TERMS = 300  # entries of the lexicon at most
FUZZY_LENGTH = 5  # from this length on, one edit after the first letter is forgiven
CONTEXT = 8  # words on either side of a hit
QUOTES = ("\"“”„‟", "'‘’‚‛`", "«»", "‹›")  # marks of one kind open and close a quotation together
MASKS = "0123456789*@$!|#%&+_.-"  # one of these between two letters can hide a letter or split a word
_FEATURES = 6


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower case, and whether it is a letter."""
    points = [chr(i) for i in range(0x110000)]
    lower = np.arange(0x110000, dtype=np.uint32)
    for i, c in enumerate(points):
        if c.isupper() and len(c.lower()) == 1:
            lower[i] = ord(c.lower())
    return lower, np.fromiter((c.isalpha() for c in points), bool, 0x110000)


class Letters(NamedTuple):
    points: np.ndarray  # lower-case code points of all texts, with a break after each
    start: np.ndarray  # of each run of letters
    end: np.ndarray
    text: np.ndarray
    ends: np.ndarray  # of each text, after its break


def letter_runs(texts: list[str | None]) -> Letters:
    lower, letter = _characters()
    texts = [t or "" for t in texts]
    points = lower[np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    inside = np.concatenate([[False], letter[points], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return Letters(points, edges[::2], edges[1::2], np.searchsorted(ends, edges[::2], "right"), ends)


class Automaton:
    """Accepts every term of a lexicon and, for long ones, what is one edit away.

    A term that ends in ``*`` accepts all words that begin so. A state is a set
    of trie nodes with the edits spent to reach them.
    """

    def __init__(self, terms: list[str]):
        children: list[dict[str, int]] = [{}]
        ends: dict[int, tuple[int, bool]] = {}
        longest = [0]
        for i, term in enumerate(terms):
            node, stem = 0, term.rstrip("*")
            for c in stem:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    longest.append(0)
                node = children[node][c]
                longest[node] = max(longest[node], len(stem))
            ends.setdefault(node, (i, term.endswith("*")))
        alphabet = sorted({c for term in terms for c in term if c != "*"})
        self.symbol = np.zeros(0x110000, np.uint8 if len(alphabet) < 255 else np.uint16)
        for i, c in enumerate(alphabet):
            self.symbol[ord(c)] = i + 1

        def closed(states: set[tuple[int, int]]) -> frozenset:
            """With what a left-out letter reaches."""
            return frozenset(states | {(child, 1) for node, spent in states if node and not spent
                                       for child in children[node].values() if longest[child] >= FUZZY_LENGTH})

        def accepted(states: frozenset) -> tuple[int, bool, bool]:
            found = [(spent, *ends[node]) for node, spent in states if node in ends and (not spent or len(terms[ends[node][0]].rstrip("*")) >= FUZZY_LENGTH)]
            return (lambda x: (x[1], x[2], x[0] > 0))(min(found)) if found else (-1, False, False)

        def step(states: frozenset, c: str) -> frozenset:
            out = set()
            for node, spent in states:
                if c in children[node]:
                    out.add((children[node][c], spent))
                if node and not spent and longest[node] >= FUZZY_LENGTH:
                    out.add((node, 1))
                    out |= {(child, 1) for child in children[node].values()}
            return closed({(node, spent) for node, spent in out if not spent or (node, 0) not in out})

        number, queue, moves, term, fuzzy = {frozenset(): 0, frozenset({(0, 0)}): 1}, [frozenset({(0, 0)})], [[0] * (len(alphabet) + 1)], [-1], [False]
        for states in queue:
            found, begins, edited = accepted(states)
            term.append(found)
            fuzzy.append(edited)
            if begins and not edited:  # the rest of the word no longer matters
                moves.append([number[states]] * (len(alphabet) + 1))
                continue
            row = []
            for c in ["", *alphabet]:
                after = step(states, c)
                if after not in number:
                    number[after] = len(number)
                    queue.append(after)
                row.append(number[after])
            moves.append(row)
        self.moves, self.term, self.fuzzy = np.array(moves, np.int32), np.array(term), np.array(fuzzy)

    def run(self, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
        """The term that each run of letters is, or -1, and whether it was misspelt."""
        state = np.zeros(len(letters.start), np.int32)
        alive, now, at = np.arange(len(state)), np.ones(len(state), np.int32), letters.start
        while len(alive):
            now = self.moves[now, self.symbol[letters.points[at]]]
            at = at + 1
            over = at == letters.end[alive]
            state[alive[over]] = now[over]
            going = ~over & (now > 0)
            alive, now, at = alive[going], now[going], at[going]
        return self.term[state], self.fuzzy[state]


def matches(automaton: Automaton, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
    """As ``Automaton.run``, and a masked word such as ``w*rd`` is found at its first run of letters.

    The mask is the one edit that a term allows, so each mask is tried with the
    runs beside it only. Runs that are terms themselves stay what they are. A
    masked term counts as spelt right: unlike a near miss, it is hardly ever
    another word.
    """
    term, fuzzy = automaton.run(letters)
    gap = letters.end[:-1]
    first = np.flatnonzero((gap + 1 == letters.start[1:]) & np.isin(letters.points[gap], [ord(c) for c in MASKS]))
    first = first[(term[first] < 0) & (term[first + 1] < 0)]
    masked, _ = automaton.run(letters._replace(start=letters.start[first], end=letters.end[first + 1]))
    first, masked = first[masked >= 0], masked[masked >= 0]
    term[first] = masked
    return term, fuzzy


class Model(NamedTuple):
    terms: list[str]
    strength: list[float]  # of each term: how much likelier it makes the label
    weights: list[float]


@lru_cache(maxsize=2)
def _automaton(terms: tuple[str, ...]) -> Automaton:
    return Automaton(list(terms))


@lru_cache(maxsize=1)
def _blanks() -> np.ndarray:
    """For every code point, whether it is white space."""
    return np.fromiter((chr(i).isspace() for i in range(0x110000)), bool, 0x110000)


def _quoted(letters: Letters, hit: np.ndarray) -> np.ndarray:
    """Whether the words at ``hit`` stand in a quotation that opens and closes close by.

    A mark between two letters is an apostrophe. Others open a quotation before a
    word and close it after one; where blanks or signs on both sides leave that
    open, a mark's own shape tells, and one without a direction can do both.
    """
    points, out = letters.points, np.zeros(len(hit), bool)
    for kind in QUOTES:
        at = np.flatnonzero(np.isin(points, [ord(c) for c in kind]))
        before, after = np.where(at > 0, points[at - 1], ord("\n")), points[at + 1]
        letter = _characters()[1]
        at, before, after = (x[~(letter[before] & letter[after])] for x in (at, before, after))
        if not len(at):
            continue
        opens, closes = ~letter[before] & ~_blanks()[after], ~letter[after] & ~_blanks()[before]
        unclear = opens == closes
        opens = np.where(unclear, ~np.isin(points[at], [ord(c) for c in "”’»›"]), opens)
        closes = np.where(unclear, ~np.isin(points[at], [ord(c) for c in "“„‟‘‚‛«‹"]), closes)
        text, word = np.searchsorted(letters.ends, at, "right"), np.searchsorted(letters.start, at)
        following = np.searchsorted(at, letters.start[hit])
        a, b = np.maximum(following - 1, 0), np.minimum(following, len(at) - 1)
        begun = (following > 0) & opens[a] & (text[a] == letters.text[hit]) & (hit - word[a] <= CONTEXT)
        out |= begun & (following < len(at)) & closes[b] & (text[b] == letters.text[hit]) & (word[b] - 1 - hit <= CONTEXT)
    return out


def _hits(model: Model, texts: list[str | None]) -> np.ndarray:
    """Of each text: strength of exact, misspelt and quoted hits, the strongest, the densest context, and the share of hits."""
    automaton = _automaton(tuple(model.terms))
    letters = letter_runs(texts)
    term, fuzzy = matches(automaton, letters)
    out = np.zeros((len(texts), _FEATURES))
    hit = np.flatnonzero(term >= 0)
    if len(hit):
        text, strength = letters.text[hit], np.array(model.strength)[term[hit]]
        low = np.maximum(hit - CONTEXT, np.searchsorted(letters.text, text))
        high = np.minimum(hit + CONTEXT, np.searchsorted(letters.text, text, "right") - 1)
        quoted = _quoted(letters, hit)
        sums = np.append(0, np.cumsum(np.bincount(hit, strength, len(term))))
        for i, mask in enumerate((~fuzzy[hit] & ~quoted, fuzzy[hit] & ~quoted, quoted)):
            out[:, i] = np.log1p(np.bincount(text[mask], strength[mask], len(texts)))
        np.maximum.at(out[:, 3], text, np.where(quoted | fuzzy[hit], 0, strength))
        np.maximum.at(out[:, 4], text, np.where(quoted, 0, sums[high + 1] - sums[low]))
        runs = np.maximum(np.bincount(letters.text, minlength=len(texts))[: len(texts)], 1)
        out[:, 5] = np.sqrt(np.bincount(text, minlength=len(texts)) / runs)
    return out


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each word and each beginning of a word is."""
    for batch in slices(batches):
        counts: dict[str, Counter] = defaultdict(Counter)
        letters = letter_runs(batch.column("text").to_pylist())
        spelled = letters.points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        words: list[set[str]] = [set() for _ in range(batch.num_rows)]
        for a, b, t in zip(letters.start.tolist(), letters.end.tolist(), letters.text.tolist(), strict=True):
            if 3 <= b - a <= 30:
                words[t].add(spelled[a:b])
        for found, label in zip(words, batch.column("label").to_pylist(), strict=True):
            found |= {w[:n] + "*" for w in found for n in range(4, min(len(w), 10) + 1)}
            counts[label].update(found)
        every = sorted(set(counts[0]) | set(counts[1]))
        yield pa.RecordBatch.from_arrays([
            pa.array(every, pa.string()), pa.array([counts[1][w] for w in every], pa.int64()), pa.array([counts[0][w] for w in every], pa.int64()),
        ], ["term", "toxic", "other"])


def _lexicon(sample: DataFrame) -> tuple[list[str], list[float]]:
    size = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = size.get(1, 0) + 1, size.get(0, 0) + 1
    lift = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("other") + 0.5) / other)
    found = (
        sample.select("text", "label").mapInArrow(_terms, "term string, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(F.col("toxic") >= max(3, toxic // 400)).withColumn("lift", lift).where(F.col("lift") > math.log(12))
        .orderBy(F.desc(F.col("toxic") * F.col("lift")), F.desc(F.length("term")), "term").limit(10 * TERMS).collect()
    )
    chosen: dict[str, float] = {}
    for r in found:  # a term that another one covers adds nothing
        stem = r["term"].rstrip("*")
        if len(chosen) < TERMS and not any(stem.startswith(c.rstrip("*")) or c.startswith(stem) for c in chosen):
            chosen[r["term"]] = float(r["lift"])
    return list(chosen), list(chosen.values())


def fit(docs: DataFrame, labels: DataFrame, each: int = SAMPLE) -> Model:
    """Learn lexicon and weights from ``labels`` (``doc_id``, ``toxic``), ``each`` documents of either kind at most."""
    sample = labelled_sample(identified(docs), labels, "toxic", each)
    terms, strength = _lexicon(sample)
    model = Model(terms or ["\0"], strength or [0.0], [0.0] * (_FEATURES + 1))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(_hits(model, batch.column("text").to_pylist())))], ["label", "features"])

    rows = sample.select("label", "text").mapInArrow(features, "label int, features array<double>").toArrow()
    x, y = np.array(rows.column("features").to_pylist()).reshape(-1, _FEATURES), rows.column("label").to_numpy()
    return model if len(set(y.tolist())) < 2 else model._replace(weights=fit_logistic(x, y).tolist())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document ``doc_id`` and ``score``, from 0 to 1: how likely it is toxic.

    Null and empty texts get the score of a text without any term. Every row
    gives one row; rows without an id are left out.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(model.weights)
        for batch in slices(batches):
            x = _hits(model, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(x @ weights[:-1] + weights[-1]))], ["doc_id", "score"])

    return identified(docs).mapInArrow(scores, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below ``limit``."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(model.weights)
        for batch in slices(batches):
            x = _hits(model, batch.column("text").to_pylist())
            yield batch.filter(pa.array(sigmoid(x @ weights[:-1] + weights[-1]) < limit))

    return docs.mapInArrow(kept, docs.schema)
