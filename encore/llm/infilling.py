"""Fill-in-the-middle training texts, cut from seekable compressed frames.

A text is stored as independent Zstandard frames, with the number of its units and
characters up to the end of each frame. To cut a text between two units, only the
frames that hold the cuts are unpacked; the others move as they are. Texts are read
again one frame after another, so a task never holds a whole long text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import identified
from encore.llm.words import slices, split_words

FRAME = 64 << 10  # bytes of text in a frame, at most
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
SEED = 42
RATE = 50  # percent of texts that are rearranged
SUFFIX_FIRST = 80  # percent of those that start with their suffix

_STORED = "doc_id long, marked boolean, frames array<binary>, units array<long>, chars array<long>"
_ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"


def _rows(columns: list, schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64())}
    names = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, types[t]) for c, (_, t) in zip(columns, names, strict=True)], [n for n, _ in names])


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor().compress
    for batch in slices(batches):
        texts = batch.column("text")
        words = split_words(texts)
        data, offsets = words.data, words.offsets.tolist()
        chars = np.append(0, np.cumsum((data[:-8] & 0xC0) != 0x80))  # bytes that start a character, before each byte
        frames, units, lengths = [], [], []
        for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
            ends = [a]
            while ends[-1] < b:
                end = min(ends[-1] + FRAME, b)
                while end < b and data[end] & 0xC0 == 0x80:  # never within a character
                    end -= 1
                ends.append(end)
            own = words.end[words.first[i] : words.first[i + 1]]
            count = np.searchsorted(own, ends[1:], "right")
            if b > (own[-1] if len(own) else a):  # white space at the end is a unit of its own
                count[-1] += 1
            frames.append([pack(data[x:y].tobytes()) for x, y in zip(ends, ends[1:])])
            units.append(count.tolist())
            lengths.append((chars[ends[1:]] - chars[a]).tolist())
        marked = pc.fill_null(pc.match_substring_regex(texts, "|".join(MARKS)), False)
        yield _rows([batch.column("doc_id"), marked, frames, units, lengths], _STORED)


def store(docs: DataFrame) -> DataFrame:
    """Each text as ``frames`` of at most 64 KiB, with its ``units`` and ``chars`` up to the end of each.

    A unit is a word with the ASCII white space before it; white space that ends
    a text is a unit too. ``marked`` tells texts that hold a mark themselves. Null
    and empty texts have no frames. Rows that repeat an id are stored each for
    itself; rows without an id are left out.
    """
    return identified(docs).mapInArrow(_store, _STORED)


def _sections(frames: list[bytes], units: list[int], chars: list[int], cuts: tuple[int, int], pack, unpack) -> tuple[list[list[bytes]], list[int]]:
    """The frames before, between and after two cuts, given in units, and the characters before each cut."""
    sections, places, done, rest = [], [], 0, None  # rest: what follows the last cut in its frame
    for cut in cuts:
        at = int(np.searchsorted(units, cut)) if cut else 0  # the frame where the unit before the cut ends
        if cut == 0:
            sections.append([])
            places.append(0)
            continue
        text = unpack(frames[at])
        ends = split_words(pa.array([text.decode()])).end
        ends = ends[ends < len(text)]  # a word may go on in the next frame
        nth = cut - (units[at - 1] if at else 0)
        edge = int(ends[nth - 1]) if nth <= len(ends) else len(text)
        if rest is not None and at == done - 1:
            start, section = rest, []
        else:
            start, section = 0, ([pack(unpack(frames[done - 1])[rest:])] if rest is not None else []) + frames[done:at]
        sections.append(section + ([pack(text[start:edge])] if edge > start else []))
        places.append((chars[at - 1] if at else 0) + len(text[:edge].decode()))
        done, rest = at + 1, edge
    last = [pack(tail)] if rest is not None and (tail := unpack(frames[done - 1])[rest:]) else []
    return [*sections, last + frames[done:]], places


def _arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack, unpack = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress
    marks = {m: pack(m.encode()) for m in MARKS}
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            if r["form"] == "plain":
                out.append((r["doc_id"], r["n"], "plain", None, None, r["frames"]))
                continue
            parts, (first, second) = _sections(r["frames"], r["units"], r["chars"], (r["first"], r["second"]), pack, unpack)
            named = dict(zip((PREFIX, MIDDLE, SUFFIX), parts, strict=True))
            output = [f for m in ORDERS[r["form"]] for f in (marks[m], *named[m])]
            out.append((r["doc_id"], r["n"], r["form"], first, second - first, output))
        yield _rows(list(zip(*out)) or [()] * 6, _ARRANGED)


def rearrange(stored: DataFrame, seed: int = SEED) -> DataFrame:
    """Move the middle of some texts to their end, as models that fill in gaps learn it.

    Per document its number of units ``n``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``, the frames of the new text in order. The seed
    and the id alone decide on the form and the cuts. ``plain`` texts stay as they
    are: half of all, and those that are empty or hold a mark.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)

    def drawn(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    n = F.coalesce(F.try_element_at("units", F.lit(-1)), F.lit(0))
    form = F.when((n == 0) | F.col("marked") | (drawn(2) % 100 >= RATE), "plain").when(drawn(3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    cuts = [drawn(0) % (n + 1), drawn(1) % (n + 1)]
    return stored.select("doc_id", "frames", "units", "chars", n.alias("n"), form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second")).mapInArrow(_arrange, _ARRANGED)


def _original(frames: list[bytes], form: str, unpack) -> Iterator[bytes]:
    """The frames of the text that an output was made from, unpacked in their order there."""
    if form == "plain":
        yield from map(unpack, frames)
        return
    codes, sections = [m.encode() for m in MARKS], {}
    for frame in frames:
        # a mark has a frame of its own, which is as small as itself and a header
        if len(frame) < 32 and (text := unpack(frame)) in codes:
            into = sections[text] = []
        else:
            into.append(frame)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from map(unpack, sections[mark.encode()])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        digests = ([], [])
        for frames, form in zip(batch.column("output").to_pylist(), batch.column("form").to_pylist(), strict=True):
            for texts, into in zip((map(unpack, frames), _original(frames, form, unpack)), digests, strict=True):
                sha = hashlib.sha256()
                for text in texts:
                    sha.update(text)
                into.append(sha.hexdigest())
        kept = [c for c in batch.schema.names if c != "output"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *(pa.array(d, pa.string()) for d in digests)], [*kept, "output_sha256", "restored_sha256"])


def digests(arranged: DataFrame) -> DataFrame:
    """The rows of ``rearrange`` with SHA-256 digests of the output and of the text restored from it, instead of the output."""
    return arranged.mapInArrow(_digest, _ARRANGED.replace("output array<binary>", "output_sha256 string, restored_sha256 string"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = zip(batch.column("output").to_pylist(), batch.column("form").to_pylist(), strict=True)
        texts = [(b"".join(map(unpack, frames)).decode(), b"".join(_original(frames, form, unpack)).decode()) for frames, form in rows]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([t[i] for t in texts], pa.string()) for i in (0, 1))], ["doc_id", "text", "original"])


def read_texts(arranged: DataFrame) -> DataFrame:
    """``doc_id``, the new ``text`` to train on, and the ``original`` restored from it."""
    return arranged.select("doc_id", "form", "output").mapInArrow(_read, "doc_id long, text string, original string")
