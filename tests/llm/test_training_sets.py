"""Infilling, packing and the filter audit against brute-force readings of the same rules, on small rows made up here."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from encore.llm import auditing, bpe, infilling, packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, tokens int"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def corpus() -> list[tuple]:
    """Random prose with copies, shouting, symbols, marks, odd white space and long texts; ids are not in order."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("ba", "cé", "di", "fo", "GU", "ha") for b in ("", "lm", "nt", "öp", "🎉")]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", " \t "]) for _ in range(rng.choice([0, 5, 90, 250, 400]))) for _ in range(60)]
    texts += texts[:9] + [f"{t} # %" for t in texts[9:14]] + [" ".join(str(i) for i in range(n)) for n in (199, 200, 201, 3000)]
    texts += [None, "", "", " \n\t", "one", "one ", "a <S> b c", "<P", "é" * 70_000, "x y " * 40_000, "word" + " " * 150_000, "<|endoftext|>a", "   x"]
    return [(7 * i % 997 - 50, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*corpus(), (None, "no id", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("frame", [64 << 10, 7])
def test_infilling(docs, nothing, frame):
    stored = infilling.store(docs) if frame > 100 else in_small_frames(docs.where("length(text) < 5000 or text is null"))
    arranged = infilling.rearrange(stored)
    texts = {r.doc_id: r for r in infilling.read_texts(arranged).collect()}
    found = {r.doc_id: r for r in infilling.digests(arranged).collect()}
    forms = collections.Counter()
    for d, t, *_ in corpus():
        t = t or ""
        if d not in found:
            assert frame < 100 <= len(t)
            continue
        units = UNIT.findall(t)
        h = [int(hashlib.sha256(f"42:{d}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not t or re.search("<[PSM]>", t) or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        new = {"plain": t, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        r = found[d]
        assert (r.n, r.form) == (len(units), form)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (len(prefix), len(middle)))
        assert (texts[d].text, texts[d].original) == (new, t)
        assert (r.output_sha256, r.restored_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (new, t))
        forms[form] += 1
    assert len(forms) == 3 and infilling.rearrange(infilling.store(nothing)).count() == 0


def in_small_frames(docs):
    """The same store with frames of a few bytes, so that short texts have many."""

    def store(batches):
        infilling.FRAME = 7
        try:
            yield from infilling._store(batches)
        finally:
            infilling.FRAME = 64 << 10

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(store, infilling._STORED)


def test_packing_keeps_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, definition = Tokenizer.from_file(path), bpe.read_definition(path)
    packed = packing.pack(docs, definition).persist()
    pieces, rows = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id].append(r)
        rows[r.sequence_id].append(r)
    assert set(pieces) == {d for d, *_ in corpus()}
    for d, t, *_ in corpus():
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[d], key=lambda r: r.start)
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own[:-1])]
        assert b"".join(bytes(r.tokens) for r in own) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert all(r.doc_tokens == len(ids) and 4 * r.length == len(r.tokens) for r in own)
    for own in rows.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *itertools.accumulate(r.length for r in own[:-1])]
    whole = packing.sequences(packed).collect()
    assert sum(r.n_tokens for r in whole) == sum(len(r.tokens) // 4 for r in whole)  # nothing is padded here
    assert {r.sequence_id for r in whole} == set(rows) and all(len(r.tokens) <= 4096 for r in whole)
    assert packing.pack(nothing, definition).count() == 0


def test_sequences_are_padded_unless_a_power_of_two(spark):
    pieces = spark.createDataFrame([(1, 0, 1, b"aaaa"), (1, 1, 2, b"bbbbcccc"), (2, 0, 2, b"ddddeeee")], "sequence_id long, offset long, length long, tokens binary")
    assert {r.sequence_id: bytes(r.tokens) for r in packing.sequences(pieces, 5).collect()} == {1: b"aaaabbbbcccc" + b"\0" * 8, 2: b"ddddeeee"}


@pytest.mark.parametrize("scale", [1, 1000, 10**9])
def test_plan_stays_small_and_pads_little(scale):
    rng = random.Random(2)
    for histogram in ({n: rng.randint(1, 9) * scale for n in range(1, 1024)}, {600: 1000 * scale}, {1023: scale, 1: 3}, {5: 1}, {}):
        plan = packing.shortest_first(histogram)
        total, sequences = sum(n * c for n, c in histogram.items()), collections.Counter()
        for _, low, high, _, part, first, _ in plan:
            sequences[first] += 0
            total -= part * (high - low)
        assert total == 0 and len(plan) < 12_000
        ends = max((first + high - low for _, low, high, _, _, first, _ in plan), default=0)
        needed = sum(n * c for n, c in histogram.items()) / 1024
        assert ends <= needed * 1.005 + 11


def test_filter_audit(spark, docs, nothing):
    rng = random.Random(4)
    rows = corpus()
    labels = {d: (rng.randint(0, 1), rng.randint(0, 1)) for d, *_ in rows if rng.random() < 0.7}
    known = spark.createDataFrame([(d, q, x) for d, (q, x) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in auditing.interactions(auditing.cells(docs, known, "source")).collect()}
    first = {}
    for d, t, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(t or "", d)

    def fails(d, t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        return {k for k, bad in {"A": len(w) < 200, "B": 2 * len(set(w)) < len(w), "C": 50 * len(re.findall("[A-Z]", t)) > len(t),
                                 "D": bool(re.search(r"[#$%&*|]", t)), "E": first[t] != d}.items() if bad}

    expected, removed_by = {}, collections.Counter()
    for part in {r[3] or "" for r in rows}:
        own = [(d, fails(d, t or "")) for d, t, _, s, *_ in rows if (s or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d, f in left if letter in f]
                earlier = sum(letter in f for _, f in own) - len(gone)
                left = [(d, f) for d, f in left if letter not in f]
                removed_by[part, letter] += len(gone)
                expected[part, order, step] = (len(left), len(gone), earlier, sum(f == {letter} for _, f in own),
                                               sum(labels.get(d, (0, 0))[0] for d in gone), sum(labels.get(d, (0, 0))[1] for d in gone))
    assert found == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert all(removed_by[p, letter] for p in ("", "s1") for letter in "ABCDE")
    assert auditing.interactions(auditing.cells(nothing, known, "source")).count() == 0


def test_audit_of_an_id_given_twice(spark):
    rows = spark.createDataFrame([(1, "same", "x"), (1, "same", "x"), (2, "same", None)], "doc_id long, text string, source string")
    counted = auditing.cells(rows, spark.createDataFrame([], "doc_id long, quality int, toxic int"), "source")
    assert sorted((r.part, r.failed, r.docs) for r in counted.collect()) == [("", 17, 1), ("x", 1, 1), ("x", 17, 1)]
    assert counted.agg(F.sum("docs")).first()[0] == 3
