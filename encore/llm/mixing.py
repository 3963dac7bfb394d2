"""Mix overlapping sources to target weights.

Documents with the same set of sources are one pattern. Word capacity flows from
patterns to the quotas of their sources at least cost, where every further pass
over the same words costs more. Each pattern then repeats its documents as often
as its flow says. A seeded hash picks those taken once more than the others: it
deals documents of like length into cells, whose sums suffice to choose by.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import written

PASSES = 3  # over a document, at most
PATTERNS = 20_000  # different sets of several sources at most; they are planned on the driver
CELLS = 1024  # for the documents of one pattern whose numbers of words have equally many binary digits


def n_words(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    kept = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^\x20\x09-\x0D]++", "x")
    return F.length(F.regexp_replace(kept, r"[\x20\x09-\x0D]++", "")).cast("long")


def targets(sizes: dict[str | None, int], passes: int = PASSES) -> dict[str | None, float]:
    """Words wanted of each source: all words shared by weights 1, 2, 3 and again 1, in the order of names.

    A source stops at ``passes`` times its size; the others share the excess.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), set(order)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = [s for s in order if s in free and unit * weights[s] > passes * sizes[s]]
        for s in full or free:
            out[s] = float(passes * sizes[s]) if full else unit * weights[s]
        left -= sum(out[s] for s in full)
        free = free - set(full) if full else set()
    return out


def cheapest_flow(capacity: dict, members: dict, quota: dict, passes: int = PASSES) -> dict:
    """Words that each pattern gives, from the words it has, its sources, and each source's quota.

    Successive shortest paths: words go where the least repetition is asked for,
    and move on to another of a pattern's sources when that frees cheaper ones.
    """
    given, flow, want = defaultdict(int), defaultdict(int), dict(quota)
    users = defaultdict(list)
    for p, sources in members.items():
        for s in sources:
            users[s].append(p)
    for s in quota:
        while want[s] > 0:
            # Patterns reachable from this source: its own, and those that other sources could give up.
            via, queue, seen = {}, [s], {s}
            for source in queue:
                for p in users[source]:
                    if p not in via:
                        via[p] = source
                        for other in members[p]:
                            if other not in seen and flow[p, other] > 0:
                                seen.add(other)
                                via["from", other] = p
                                queue.append(other)
            open_ = [p for p in via if p in capacity and given[p] < passes * capacity[p]]
            if not open_:
                break
            best = min(open_, key=lambda p: (given[p] // capacity[p], str(p)))
            room, path, at = min(want[s], capacity[best] - given[best] % capacity[best]), [], best
            while (source := via[at]) != s:
                before = via["from", source]
                path.append((at, source, before))
                room = min(room, flow[before, source])
                at = before
            for p, source, before in path:
                flow[p, source] += room
                flow[before, source] -= room
            flow[at, s] += room
            given[best] += room
            want[s] -= room
    return dict(given)


def chosen_cells(cells: list[tuple[int, int]], extra: int) -> list[int]:
    """The cells whose words come to about ``extra``, from pairs of a cell and its words in order.

    Lengths come in turn, the longest first. Each gives the same share of its words;
    what its cells can't meet is asked of the next shorter ones. At the end one
    more cell may come nearer to ``extra`` than none.
    """
    share, missing, taken, left = extra / sum(size for _, size in cells), 0.0, [], []
    for _, alike in groupby(cells, lambda c: c[0] // CELLS):
        alike = list(alike)
        missing += share * sum(size for _, size in alike)
        for cell, size in alike:
            if size <= missing:
                taken.append(cell)
                missing -= size
            else:
                left.append((abs(size - missing), cell, size))
    nearest = min(((abs(size - missing), cell) for _, cell, size in left), default=(missing, None))
    return taken + [nearest[1]] if nearest[0] < missing else taken


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            cells = chosen_cells([(c["cell"], c["size"]) for c in r["cells"]], r["extra"])
            yield pa.RecordBatch.from_arrays([pa.array([r["pattern"]] * len(cells), pa.string()), pa.array(cells, pa.int64())], ["pattern", "cell"])


def _celled(docs: DataFrame, sources: Column, seed: int, *kept: str | Column) -> DataFrame:
    """``kept`` columns beside the ``size``, ``pattern`` of sources and ``cell`` of each document."""
    rows = docs.select(*kept, n_words().alias("size"), sources.alias("sources"), F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(CELLS)).alias("nth"))
    digits = F.length(F.bin("size"))  # documents with more of them come first
    return rows.withColumn("cell", (64 - digits) * CELLS + F.col("nth")).withColumn(
        "pattern", F.to_json(F.struct(F.col("sources").alias("s")), {"ignoreNullFields": "false"})).drop("nth")


def _taken(rows: DataFrame, narrow: DataFrame) -> DataFrame:
    """``rows`` of ``_celled`` with their ``source_size``, ``target`` and ``copies``, planned from the same rows, ``narrow`` ones."""
    spark = rows.sparkSession
    sums = written(narrow.groupBy("pattern", "cell").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")), "mixing")
    patterns = sums.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size"))
    if patterns.where(F.size(F.array_distinct("sources")) > 1).limit(PATTERNS + 1).count() > PATTERNS:
        raise ValueError(f"more than {PATTERNS} different sets of sources; name broader sources")
    patterns = patterns.collect()
    members = {r["pattern"]: list(dict.fromkeys(r["sources"] or [None])) for r in patterns}
    capacity, sizes = {r["pattern"]: r["size"] for r in patterns if r["size"]}, defaultdict(int)
    for r in patterns:
        for s in members[r["pattern"]]:
            sizes[s] += r["size"]
    wanted = targets(sizes)
    scale = sum(capacity.values()) / max(1, sum(sizes.values()))  # words of several sources are there only once
    given = cheapest_flow(capacity, {p: members[p] for p in capacity}, {s: round(t * scale) for s, t in wanted.items()})
    plan = spark.createDataFrame(
        [(p, sizes[m[0]], wanted[m[0]], *divmod(given.get(p, 0), capacity.get(p, 1))) for p, m in members.items()],
        "pattern string, source_size long, target double, passes long, extra long")
    cells = sums.where("size > 0").groupBy("pattern").agg(F.array_sort(F.collect_list(F.struct("cell", "size"))).alias("cells"))
    further = written(cells.join(plan.where("extra > 0").select("pattern", "extra"), "pattern").mapInArrow(_choose, "pattern string, cell long"), "mixing")
    return rows.join(plan, "pattern").join(further.withColumn("more", F.lit(1)), ["pattern", "cell"], "left").withColumn(
        "copies", F.when(F.col("size") > 0, F.col("passes") + F.coalesce("more", F.lit(0))).otherwise(0))


def mix(docs: DataFrame, sources: Column, seed: int = 7) -> DataFrame:
    """Per document its ``size`` in words, its first source's ``source_size`` and ``target``, and the ``taken`` words.

    ``sources`` is an array with the names of a document's sources; null is a
    source of its own, the last. ``taken`` is a multiple of ``size``, three times
    at most. Null and empty texts have no words and none are taken. Rows that
    repeat an id are documents of their own. Rows without an id are left out.
    """
    rows = written(_celled(docs.where("doc_id is not null"), sources, seed, F.col("doc_id").cast("long").alias("doc_id")), "mixing")
    return _taken(rows, rows).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame, sources: Column, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as ``mix`` takes them; rows without an id too."""
    rows = _celled(docs, sources, seed, F.struct("*").alias("row"))
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return _taken(rows, rows).select("row", copies).select("row.*")
