"""One scheduled load run, as a sequence of Spark jobs over landed tables.

1. Landed pages are flattened and tagged with the contract rules they break.
   The tagged batch is written to a staging table, which lets a retry after a
   lost executor read it back instead of recomputing.
2. The cursor of every listener is taken once, from the warehouse's cursor
   table (the latest stored play per listener, kept with every fact append).
3. Rejected plays go to the quarantine table, each ``(page_id, item_pos)`` once.
4. New tracks are the uncached ids with a usable landed document, new facts the
   plays after the cursor, one per key, unseen keys only.
5. Tracks are appended first, facts last, and a claim then shows all of them at
   once. A run that dies before leaves every table and cursor as it was, and
   running again loads exactly what is missing. If another load was faster,
   this one starts over from step 2 with the tables it left.

With ``use_cursor=False`` the run ignores the cursor and relies on the key
anti-join alone, which also loads late plays that arrived behind the cursor.
``cap`` keeps only the newest ``cap`` new plays of each listener, as a single
page limited to that many items would.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.operators import contract, loading, pages as page_ops, tracks as track_ops
from encore.session import use_utc
from encore.sources import fs
from encore.sources.tables import FACTS, REJECTED, TRACKS, Warehouse, stage

REJECTED_SCHEMA = T.StructType(
    schemas.PLAY_BATCH.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))]
)

# What a load counts while it writes, and what ``with_totals`` adds.
COUNT_COLUMNS = [
    "pages",
    "bad_pages",
    "items",
    "plays",
    "valid",
    "rejected",
    "new_plays",
    "facts_appended",
    "uncached",
    "tracks_appended",
    "unresolved",
    "docs_skipped",
    "facts_total",
    "tracks_total",
]


@dataclass
class LoadRun:
    """What one run staged and appended; ``counts`` follows ``COUNT_COLUMNS``."""

    run_id: str
    staging: str
    counts: dict = field(default_factory=dict)


def run_load(
    spark: SparkSession,
    pages: DataFrame,
    documents: DataFrame,
    warehouse: Warehouse,
    use_cursor: bool = True,
    cap: int | None = None,
    append_facts: bool = True,
    default_listener_id: int = 0,
    gate: str = "plays",
) -> LoadRun:
    """Run one load of ``pages`` and ``documents`` into ``warehouse``.

    ``append_facts=False`` stops after the dimension append, as a run stopped
    between its two appends would.

    ``gate`` says what a play that breaks the contract keeps out: itself
    (``"plays"``), its whole page (``"pages"``, each reported with the rules it
    breaks under ``rejected_pages``), or everything (``"batch"``, which raises
    ``ContractViolation`` before any play or track is stored).
    """
    use_utc(spark)
    staging = f"{warehouse.root}/_staging/{uuid.uuid4().hex}"
    seen = Observation()
    rows = stage(tagged_rows(pages, default_listener_id).observe(seen, *_page_counts()), f"{staging}/pages")
    if gate == "batch":
        contract.enforce_strict(rows.where("has_track"))
    run = load_rows(rows, documents, warehouse, use_cursor, cap, append_facts, gate == "pages")
    run.counts |= seen.get
    fs.remove(spark, staging)
    return run


def tagged_rows(pages: DataFrame, default_listener_id: int = 0) -> DataFrame:
    """The pages' items with the rules they break, and a row for each page without items."""
    return contract.with_reasons(page_ops.page_rows(pages, default_listener_id))


def _page_counts() -> list[Column]:
    first_of_page = F.coalesce("item_pos", F.lit(0)) == 0
    return [
        F.count_if(first_of_page).alias("pages"),
        F.count_if(first_of_page & (F.col("status") != page_ops.OK)).alias("bad_pages"),
        F.coalesce(F.sum(F.when(first_of_page, F.col("n_items"))), F.lit(0)).cast("long").alias("items"),
        F.count_if("has_track").alias("plays"),
        F.count_if(F.col("has_track") & (F.size("reasons") == 0)).alias("valid"),
        F.count_if(F.col("has_track") & (F.size("reasons") > 0)).alias("rejected"),
    ]


def load_rows(
    rows: DataFrame,
    documents: DataFrame,
    warehouse: Warehouse,
    use_cursor: bool = True,
    cap: int | None = None,
    append_facts: bool = True,
    whole_pages: bool = False,
) -> LoadRun:
    """Load the written rows of ``tagged_rows`` as often as it takes to be first among loads that overlap."""
    warehouse.init()
    tagged = rows.where("has_track").select(*[f.name for f in schemas.PLAY_BATCH.fields], "reasons")
    while True:
        load = uuid.uuid4().hex
        run = LoadRun(run_id=load, staging=f"{warehouse.root}/_staging/{load}")
        stored = _append(documents, warehouse, run, tagged, use_cursor, cap, append_facts, whole_pages)
        fs.remove(warehouse.spark, run.staging)
        if stored:
            return run


def _counted(rows: DataFrame, path: str, schema: T.StructType | None = None) -> tuple[DataFrame, int]:
    """Rows staged, and their number as counted while they were written."""
    seen = Observation()
    staged = stage(rows.observe(seen, F.count(F.lit(1)).alias("n")), path, schema)
    return staged, seen.get["n"]


def _append(
    documents: DataFrame,
    warehouse: Warehouse,
    run: LoadRun,
    tagged: DataFrame,
    use_cursor: bool,
    cap: int | None,
    append_facts: bool,
    whole_pages: bool,
) -> bool:
    """Load the tagged plays into the tables as they stand; False if another load came first, which undoes it."""
    claim = warehouse.claim()
    stored_facts, stored_tracks = warehouse.facts(), warehouse.tracks()
    valid, rejected = contract.valid_plays(tagged), contract.rejected_plays(tagged)
    if whole_pages:
        bad_pages = stage(contract.page_violations(tagged), f"{warehouse.root}/rejected_pages/run={run.run_id}")
        valid = valid.join(bad_pages.select("page_id").distinct(), "page_id", "left_anti")
    candidates = loading.plays_after_cursor(valid, warehouse.cursors()) if use_cursor else valid
    candidates, new_plays = _counted(candidates, f"{run.staging}/plays", schemas.PLAY_BATCH)
    uncached, n_uncached = _counted(loading.uncached_track_ids(candidates, stored_tracks), f"{run.staging}/uncached")

    known = warehouse.rejected(REJECTED_SCHEMA).select("page_id", "item_pos")
    tables = {
        REJECTED: (rejected.join(known, ["page_id", "item_pos"], "left_anti"), REJECTED_SCHEMA),
        TRACKS: (loading.new_tracks(loading.lookup_track_metadata(uncached, documents)), schemas.TRACKS),
    }
    if append_facts:
        new_facts = loading.new_facts(candidates, stored_facts)
        tables[FACTS] = new_facts if cap is None else loading.cap_per_listener(new_facts, cap), schemas.FACTS
    written = {name: warehouse.append_for_load(name, *table, run.run_id) for name, table in tables.items()}
    runs = {name: made for name, (made, _) in written.items() if made}
    if runs and not warehouse.show(claim, runs):
        warehouse.withdraw(runs)
        return False
    run.counts |= {
        "new_plays": new_plays,
        "facts_appended": written[FACTS][1] if append_facts else 0,
        "uncached": n_uncached,
        "tracks_appended": written[TRACKS][1],
        "unresolved": n_uncached - written[TRACKS][1],
    }
    return True


def with_totals(run: LoadRun, warehouse: Warehouse, documents: DataFrame) -> LoadRun:
    """Add what only a report needs: documents that give no track, and the sizes of the tables."""
    run.counts |= {
        "docs_skipped": track_ops.skipped_track_documents(documents).count(),
        "facts_total": warehouse.facts().count(),
        "tracks_total": warehouse.tracks().count(),
    }
    return run


def counts_frame(spark: SparkSession, run: LoadRun) -> DataFrame:
    """The run's counts as one row."""
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return spark.createDataFrame([tuple(int(run.counts[c]) for c in COUNT_COLUMNS)], schema)
