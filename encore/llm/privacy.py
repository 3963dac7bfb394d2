"""Find and sanitise personal data, and the words that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. A word can reveal
such an entity too: when most documents that have the word also have the entity,
wherever in the text, whoever reads the word can guess the entity. What counts is
that the word makes the entity both likely and much likelier than it is anywhere: an
address in the footer of most documents is revealed by no word. Neither share
depends on the corpus's size. All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import identified, written

KINDS = ("email", "ip", "card", "phone", "term")

# Matches are the leftmost ones that don't overlap. Quantifiers are possessive and an address starts where its run of
# characters does (or right after the match before), so that long texts need neither much time nor a deep stack.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # a longest chain of digits, single blanks or hyphens between them, if it has 12 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

CONTEXT = 120  # characters on either side of an entity that tell copies of one text from different ones
AROUND = 10  # words on either side of a word that do the same for it
CONTEXTS = 3  # different surroundings that an entity and a word must have in common documents; copies of one text are one
DISCLOSURE = 0.5  # share of a word's documents that have the entity, from which on the word reveals it
GAIN = 3.0  # times the share of all documents that have the entity, which that share must reach too

_SPAN = "struct<start:int,kind:int,last:int,value:string,near:string>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _found(kind: str) -> Column:
    """The spans of one kind in ``text``, in code points.

    Splitting at the matches gives the texts between them; their lengths and the
    matches' add up to each match's place.
    """
    text, pattern = F.col("text"), F.lit(PATTERNS[kind])
    pairs = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begins = state["at"] + F.length(pair["gap"])
        last = begins + F.length(pair["value"])
        low = F.greatest(begins - CONTEXT, F.lit(0))
        near = F.concat_ws(" ", F.substring(text, low + 1, begins - low), F.substring(text, last + 1, F.lit(CONTEXT)))
        span = F.struct(begins.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), last.alias("last"), pair["value"].alias("value"), near.alias("near"))
        kept = F.when(_valid(kind, pair["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.when(pair["value"].isNull(), state).otherwise(F.struct(last.alias("at"), kept.alias("spans")))

    possible = text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else F.lit(True)
    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(possible & text.rlike(PATTERNS[kind]), F.aggregate(pairs, start, step)["spans"]).otherwise(none)


def entities(docs: DataFrame) -> DataFrame:
    """Per document the ``spans`` of its e-mail and IP addresses, card and phone numbers, by start and kind."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.select("doc_id", F.array_sort(F.concat(*(_found(kind) for kind in PATTERNS))).alias("spans"))


def _words(text: str) -> Column:
    """The words of a text in lower case, without those inside e-mail addresses."""
    bare = F.when(F.col(text).contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(F.col(text))
    return F.regexp_extract_all(F.lower(bare), F.lit(r"\p{L}{3,}+"), F.lit(0))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``term``s of which at least the share ``DISCLOSURE`` of all documents, and ``GAIN`` times the usual share, have the same entity.

    Only documents with an entity in several surroundings are searched for such
    words, and only words that mostly stand in these documents are paired with
    their entities: no other word can reach the share with a single entity.
    """
    spots = found.select("doc_id", F.explode("spans").alias("s")).select(
        "doc_id", F.xxhash64("s.kind", "s.value").alias("entity"), F.xxhash64("s.near").alias("context"), "s.near")
    recurring = spots.groupBy("entity").agg(F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= CONTEXTS).select("entity")
    spots = written(spots.join(recurring, "entity"), "privacy")
    having = docs.join(spots.select("doc_id").distinct(), "doc_id")
    held = having.select(F.explode(F.array_distinct(_words("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    every = docs.select(F.explode(F.array_distinct(_words("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("of_term"))
    likely = written(held.join(every, "term").where(F.col("held") >= DISCLOSURE * F.col("of_term")).select("term", "of_term"), "privacy")

    def placed(word: Column, i: Column) -> Column:
        around = F.slice("words", F.greatest(i + 1 - AROUND, F.lit(1)), 2 * AROUND + 1)
        return F.struct(word.alias("term"), F.xxhash64(around).alias("around"))

    told = having.select("doc_id", _words("text").alias("words")).select("doc_id", F.explode(F.transform("words", placed)).alias("w"))
    told = told.select("doc_id", "w.*").join(likely, "term").groupBy("doc_id", "term", "of_term").agg(F.min("around").alias("around"), F.lit(1).alias("both"))
    whole = told.join(spots.select("doc_id", "entity").distinct(), "doc_id").select("entity", "term", "of_term", "around", F.lit(None).cast("long").alias("context"), "both")
    near = spots.select("entity", "context", F.explode(F.array_distinct(_words("near"))).alias("term")).join(likely, "term").select(
        "entity", "term", "of_term", F.lit(None).cast("long").alias("around"), "context", F.lit(0).alias("both"))
    pairs = whole.unionByName(near).groupBy("entity", "term", "of_term").agg(
        F.count_distinct("around").alias("around"), F.count_distinct("context").alias("contexts"), F.sum("both").alias("both"))
    pairs = pairs.where((F.greatest("around", "contexts") >= CONTEXTS) & (F.col("both") >= DISCLOSURE * F.col("of_term")))
    usual = spots.select("doc_id", "entity").distinct().groupBy("entity").agg((F.count("*") / F.lit(float(max(1, docs.count())))).alias("usual"))
    return pairs.join(usual, "entity").where(F.col("both") >= GAIN * F.col("usual") * F.col("of_term")).select("term").distinct()


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per document ``base`` and all ``spans`` of personal data: ``start``, ``kind`` (a place in ``KINDS``) and ``last`` (exclusive).

    Places count code points. ``base`` has what the patterns find, ``spans``
    revealing terms too. Null and empty texts have none. Rows that repeat an id
    count as one document and give a row each. Rows without an id are left out.
    """
    docs = identified(docs)
    found = written(entities(docs), "privacy")
    terms = written(revealing_terms(docs, found), "privacy")
    # A word's place is the length of all before it; texts are cut so that words and the rest take turns.
    runs = F.split(F.lower("text"), r"(?<=\p{L})(?=\P{L})|(?<=\P{L})(?=\p{L})")
    told = docs.select("doc_id", "text", F.posexplode(runs).alias("place", "term")).join(terms, "term")
    begins = F.aggregate(F.slice(runs, 1, F.col("place")), F.lit(0), lambda n, run: n + F.length(run))
    told = told.select("doc_id", F.struct(begins.alias("start"), F.lit(KINDS.index("term")).alias("kind"), (begins + F.length("term")).alias("last")).alias("s"))
    told = told.groupBy("doc_id").agg(F.collect_set("s").alias("told"))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["last"].alias("last")))
    return found.select("doc_id", base.alias("base")).join(told, "doc_id", "left").select(
        "doc_id", "base", F.when(F.col("told").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "told"))).alias("spans"))


def counted(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["last"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each span generalised to its kind, as in ``[email]``; of overlapping spans the first names the kind."""
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))

    def step(state: Column, s: Column) -> Column:
        shown = F.concat(state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), names[s["kind"]])
        return F.struct(F.greatest(state["at"], s["last"]).alias("at"), F.when(s["start"] >= state["at"], shown).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(spans, start, step, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
