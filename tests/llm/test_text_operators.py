"""The text operators against brute-force readings of the same rules, on small rows made up here."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from encore.llm import bpe, fingerprints, graph, jaccard, lines, mixing, passages, privacy, quality, queries, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string"


def corpus() -> list[tuple]:
    """Random prose with copies, edited copies, shared passages, and odd texts; personal data is made up."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("", "lm", "nt", "rst", "éx", "öp")]
    passage = " ".join(rng.choices(words, k=40))
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(40)]
    texts += texts[:6] + [f"{t} {passage} {t[:50]}" for t in texts[6:14]]
    for t in texts[14:24]:
        w = t.split()
        w[len(w) // 2] = "edited"
        texts.append(" ".join(w))
    texts += [None, "", " \n\t", "one", "ONE", "two words", "a" * 5000, "x y " * 400, "Mail jo@ex.org, 10.0.0.1, 4111 1111 1111 1111 or +1 (017) 555-7713."]
    return [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*corpus(), (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def cut(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, nothing):
    first, rows = {}, corpus()
    for d, t, *_ in rows:
        w = cut(t)
        for i in range(len(w) - 19):
            first.setdefault(tuple(w[i : i + 20]), (d, i))
    found = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert len(found) == len(rows)
    for d, t, *_ in rows:
        w, gone = cut(t), set()
        for i in range(len(w) - 19):
            if first[tuple(w[i : i + 20])] != (d, i):
                gone.update(range(i, i + 20))
        assert (found[d].n_words, found[d].n_removed) == (len(w), len(gone))
        assert found[d].kept == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_document_given_twice_keeps_its_words(spark):
    text = " ".join(str(i) for i in range(30))
    rows = passages.remove_repeated_passages(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).collect()
    assert [r.n_removed for r in rows] == [0, 0]


@pytest.mark.parametrize("length, percent, entries", [(3, 90, 1 << 21), (5, 80, 300)])
def test_similar_documents(docs, nothing, monkeypatch, length, percent, entries):
    monkeypatch.setattr(jaccard, "BLOCK_ENTRIES", entries)  # small blocks split groups over several tasks
    sets = {}
    for d, t, *_ in corpus():
        w = cut(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if b < a and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, length, percent).collect()}
    assert found == {d: (len(sets[d]), group[d]) for d in sets}
    if entries > 300:
        assert jaccard.similar_documents(nothing).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 61)], "a long, b long")
    found = {r.node: r.component for r in graph.components(edges).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {60: 60, 61: 60}


def test_fingerprints(docs, nothing):
    rows = sorted(((d, t or "") for d, t, *_ in corpus()), reverse=True)
    found = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs).collect()}
    for i, (d, t) in enumerate(rows):
        following, half = rows[(i + 1) % len(rows)][1], len(t) // 2
        assert found[d].edited == t[: len(t) - half] + following[:half]
        own, edited = (fingerprints.read_fingerprint(x) for x in (found[d].fingerprint, found[d].edited_fingerprint))
        if max(len(own), len(edited)) < fingerprints.SIZE:  # small sets are exact
            union = len(set(own) | set(edited))
            assert found[d].near_edited == pytest.approx(len(set(own) & set(edited)) / union if union else 1.0)
    assert fingerprints.edit_sensitivity(nothing).count() == 0


def test_tokens_equal_the_library(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, definition = Tokenizer.from_file(path), bpe.read_definition(path)
    extra = ["<|endoftext|>a <|endoftext|>", "I'll   \n go 123 漢字🎉 ", "mississippi" * 20]
    texts = {d: t or "" for d, t, *_ in corpus()} | {1000 + i: t for i, t in enumerate(extra)}
    frame = docs.sparkSession.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in bpe.decode(bpe.encode(frame, definition), definition).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.tokens == b"".join(i.to_bytes(4, "little") for i in ids) and r.n_tokens == len(ids)
        assert r.text == texts[r.doc_id]
    assert bpe.encode(nothing, definition).count() == 0


def test_line_counts(docs, nothing):
    model = lines.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    texts = {d: t or "" for d, t, *_ in corpus()}
    for r in lines.judge(docs, model).collect():
        w, seen, again = cut(texts[r.doc_id]), set(), 0
        for line in texts[r.doc_id].split("\n"):
            again += bool(cut(line)) and line in seen
            seen.add(line)
        windows = collections.Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), again, len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r.base_failed and r.kept)
    assert lines.judge(nothing, model).count() == 0


def test_personal_data(spark, docs, nothing):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in match.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    odd = ["a@b.c_x@y.z a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "5 -4111111111111111", "1" * 9000, "+1" + " " * 9000, "é🎉 x@y.com."]
    rows = [(d, t) for d, t, *_ in corpus()] + [(1000 + i, t) for i, t in enumerate(odd)]
    found = {r[0]: r[1] for r in privacy.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", privacy.listed(F.col("base"))).collect()}
    for d, t in rows:
        spans = sorted((m.start(), i, m.end()) for i, (k, p) in enumerate(patterns.items()) for m in re.finditer(p, t or "") if valid(k, m[0]))
        assert found[d] == ",".join(f"{list(patterns)[k]}:{a}:{b}" for a, k, b in spans)
    assert privacy.personal_spans(nothing).count() == 0


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    """Made-up addresses and numbers: each kind a different number of times, in the order of the text."""
    text = "4111 1111 1111 1111, jo@ex.org, +1 (017) 555-7713, 10.0.0.1, al@ex.org, 10.0.0.2, io@ex.org"
    spark.createDataFrame([(1, text), (2, "10.0.0.1"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, found)) == [(1, 3, 2, 1, 1), (2, 0, 1, 0, 0), (3, 0, 0, 0, 0)]


def test_word_that_reveals_an_address_is_found_and_sanitised(spark):
    """Made-up people: the nickname stands by one address only, in different surroundings."""
    rows = [(i, f"note {chr(97 + i) * 4} by zorro of jo@ex.org on {chr(98 + i) * 5}") for i in range(6)] + [(9, "then zorro left"), *((20 + i, "note by of on then") for i in range(60))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    clean = frame.join(privacy.personal_spans(frame), "doc_id").select("doc_id", privacy.sanitised(F.col("text"), F.col("spans")).alias("t"))
    texts = {r.doc_id: r.t for r in clean.collect()}
    assert texts[9] == "then [term] left" and "jo@ex.org" not in texts[0] and texts[20] == "note by of on then"


def revealing(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.term for r in privacy.revealing_terms(frame, privacy.entities(frame)).collect()}


def test_word_far_from_the_address_reveals_it(spark):
    """Made-up people: the nickname opens a text that the address ends."""
    common = "note then " * 40
    texts = [f"{chr(97 + i) * 4} zorro {common} {chr(107 + i) * 4} jo@ex.org" for i in range(6)] + [common] * 60
    assert revealing(spark, texts) == {"zorro"}


def test_size_of_the_corpus_does_not_change_what_reveals(spark):
    """Made-up people: four fifths of the texts with ``garden`` lack the address, a third of those with ``zorro``."""
    texts = [f"{chr(97 + i) * 4} garden zorro jo@ex.org {chr(107 + i) * 4} note" for i in range(4)]
    texts += ["zorro note"] * 2 + ["garden note"] * 16
    for more in (10, 2000):
        assert revealing(spark, texts + ["note"] * more) == {"zorro"}


def test_address_in_most_documents_takes_no_word_with_it(spark):
    """Made-up people: a footer's address stands in seven of ten texts, a nickname by another address only."""
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in ("ba", "ce", "di", "fo") for b in ("lm", "nt", "rs", "gu", "ha") for c in ("a", "o")]
    texts = [" ".join(rng.choices(words, k=30)) + (" contact desk@ex.org" if i % 10 < 7 else "") for i in range(300)]
    texts += [f"{chr(97 + i) * 4} zorro jo@ex.org {chr(107 + i) * 4}" for i in range(6)]
    assert revealing(spark, texts) == {"zorro"}


def test_source_mix(docs, nothing):
    sources = {d: (source, len(cut(t))) for d, t, _, source, *_ in corpus()}
    rows, by = mixing.mix(docs, F.array("source")).collect(), collections.defaultdict(list)
    assert {r["doc_id"]: r["size"] for r in rows} == {d: n for d, (_, n) in sources.items()}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        by[sources[r["doc_id"]][0]].append(r)
    sizes = {s: sum(r["size"] for r in v) for s, v in by.items()}
    unit = sum(sizes.values()) / 7  # four sources weigh 1, 2, 3 and 1, and none is too small for its share
    for (source, own), weight in zip(sorted(by.items(), key=lambda x: (x[0] is None, x[0])), (1, 2, 3, 1), strict=True):
        assert {(r["source_size"], round(r["target"], 3)) for r in own} == {(sizes[source], round(weight * unit, 3))}
        assert abs(sum(r["taken"] for r in own) - weight * unit) < 30
    again = {r["doc_id"]: r["taken"] for r in mixing.mix(docs.repartition(5), F.array("source")).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    copies = collections.Counter(r["doc_id"] for r in mixing.mixed(docs.where("doc_id is not null"), F.array("source")).collect())
    assert copies == {r["doc_id"]: r["taken"] // r["size"] for r in rows if r["taken"]}
    assert mixing.mix(nothing, F.array("source")).count() == 0 == mixing.mixed(nothing, F.array("source")).count()


def test_long_document_leaves_no_gap():
    """A cell longer than all that is missing is passed over, and shorter ones fill the gap."""
    sizes = [10_000] * 3 + [7 + i % 5 for i in range(300)]
    cells = sorted(((64 - n.bit_length()) * mixing.CELLS + i * 37 % 303, n) for i, n in enumerate(sizes))
    taken = set(mixing.chosen_cells(cells, 2000))
    assert abs(sum(n for cell, n in cells if cell in taken) - 2000) <= 4


def test_overlapping_sources_share_without_needless_repeats():
    given = mixing.cheapest_flow({"both": 100, "left": 50}, {"both": ["l", "r"], "left": ["l"]}, {"l": 50, "r": 100})
    assert given == {"both": 100, "left": 50}


def test_archives(spark, tmp_path):
    pages = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 100_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(frame, f"file://{tmp_path}/warc")
    found = {r.page_id: r for r in warc.read_records(index, f"file://{tmp_path}/warc").collect()}
    assert {p: r.refers_to for p, r in found.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    for p, _, html in pages:
        data = (html or "").encode()
        assert (found[p].payload_bytes, found[p].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert found[p].html == (None if found[p].refers_to else html or "")
    assert warc.read_records(index.where("page_id = 5"), f"file://{tmp_path}/warc").first().html == "z" * 100_000


def labelled(spark):
    """Made-up abuse, partly misspelt: enough of it to learn from."""
    rng = random.Random(3)
    words = ["river", "stone", "cloud", "table", "green", "walks", "under", "light"]
    rows = [(i, " ".join(rng.choices(words, k=30) + (["blockhead", "nitwit"] if i % 4 == 0 else [])), i % 4 == 0) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, bad boolean")


def test_toxicity_learns_terms_and_forgives_misspelling(spark, nothing):
    rows = labelled(spark)
    model = toxicity.fit(rows, rows.select("doc_id", F.col("bad").cast("int").alias("toxic")))
    tests = [(1, "river blockhead stone"), (2, "you blokhead nitwitt"), (3, "green light"), (4, None), (5, "")]
    found = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert found[1] > 0.5 and found[2] > found[3] and max(found[3], found[4], found[5]) < 0.5
    assert toxicity.score(nothing, model).count() == 0


def test_contractions_are_no_quotation(spark):
    """Made-up abuse: apostrophes, a plural's too, and a quotation that ended before leave the term as it is."""
    rows = labelled(spark)
    model = toxicity.fit(rows, rows.select("doc_id", F.col("bad").cast("int").alias("toxic")))
    abuse = ["you're a blockhead, don't come", "you’re a blockhead, don’t come", "the dogs' blockhead isn't", '"hello" you blockhead "bye"']
    quotes = ['they said "you blockhead"', "‘you’re a blockhead’ was the word", "« blockhead » is a word", "„blockhead“ is a word"]
    found = toxicity.score(spark.createDataFrame(list(enumerate(abuse + quotes)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert min(r.score for r in found[:4]) > 0.5 > max(r.score for r in found[4:])


def test_masked_letters_hide_no_term(spark):
    """Made-up abuse with a digit or sign for one letter, or between two."""
    rows = labelled(spark)
    model = toxicity.fit(rows, rows.select("doc_id", F.col("bad").cast("int").alias("toxic")))
    texts = ["you blockhead nitwit", "you bl0ckhead nitw*t", "you block-head n1twit", "you_bl@ckhead_nitw!t", "you river stone", "y0u r*ver st.one"]
    found = [r.score for r in toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert min(found[:4]) > 0.5 > max(found[4:])


def test_quality_borrows_from_the_site(spark, docs, nothing):
    weights = quality.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    rows = quality.assess(docs, weights, F.col("source"), F.col("lang")).collect()
    assert len(rows) == len(corpus()) and all(0 <= r.score <= 1 for r in rows)
    assert quality.assess(nothing, weights, F.col("source"), F.col("lang")).count() == 0
