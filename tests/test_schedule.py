"""Overlapping loads, scheduled loads with their documents, and merged runs, against a plain loop over the same rules."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import charts, loading
from encore.plans import jobs, load, schedule
from encore.sources import claims, fs, merging
from encore.sources.tables import FACTS, TRACKS, Warehouse, read_documents, read_pages
from tests import oracle
from tests.compare import assert_same_rows, spark_rows

FACT_FIELDS = [f.name for f in schemas.FACTS.fields]
TRACK_FIELDS = [f.name for f in schemas.TRACKS.fields]
CHARTS = [("artist_name",), ("track_name", "artist_name"), ("album_name", "artist_name")]


def document(run_at, facts, tracks):
    """The stats document by counting every play one by one."""
    known, total = {t["track_id"]: t for t in tracks}, sum(f["duration_ms"] for f in facts)
    recent = [known[f["track_id"]] for f in facts if oracle.naive(f["played_ts"]) >= run_at - dt.timedelta(days=7) and f["track_id"] in known]
    out = [run_at, run_at.strftime("%Y-%m-%dT%H:%M:%S.%f"), f"{total // 3_600_000}h {total // 60_000 % 60}m"]
    for keys in CHARTS:
        counts = collections.Counter(tuple(t[k] for k in keys) for t in recent)
        best = sorted(counts.items(), key=lambda c: (-c[1], [(n is None, n or "") for n in c[0]]))[:5]
        out.append(tuple((*names, plays) for names, plays in best))
    return tuple(out)


def loop(folder):
    """Every load in turn: the documents, and the tables after the last."""
    pages, facts, tracks = (oracle.table(folder, t) for t in ("play_pages", "fact_listening_history", "dim_tracks"))
    lookups, batches, documents = oracle.table(folder, "track_documents"), collections.defaultdict(list), []
    for p in pages:
        at = oracle.naive(p["fetched_at"])
        batches[at.replace(hour=at.hour // 12 * 12, minute=0, second=0, microsecond=0) + dt.timedelta(hours=12)].append(p)
    for run_at in sorted(batches):
        new = oracle.new_facts(batches[run_at], facts), oracle.new_tracks(batches[run_at], facts, tracks, lookups)
        facts = facts + [dict(zip(FACT_FIELDS, f, strict=True)) for f in new[0]]
        tracks = tracks + [dict(zip(TRACK_FIELDS, t, strict=True)) for t in new[1]]
        documents.append(document(run_at, facts, tracks))
    return documents, facts, tracks


@pytest.fixture(scope="module")
def scheduled(spark, sf0001, tmp_path_factory):
    """A schedule that was stopped after a load, before its document was published, and started again."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("schedule")), snapshot=sf0001)
    pages, documents = read_pages(spark, sf0001), read_documents(spark, sf0001)
    first = pages.agg(F.min("fetched_at")).first()[0]
    noon = first.replace(hour=first.hour // 12 * 12, minute=0, second=0, microsecond=0) + dt.timedelta(hours=12)
    load.run_load(spark, pages.where(F.col("fetched_at") < F.lit(noon)), documents, warehouse)
    return warehouse, schedule.run_schedule(pages, documents, warehouse), loop(sf0001)


def test_every_load_leaves_its_document(scheduled):
    _, published, (documents, _, _) = scheduled
    assert len(documents) > 10
    assert_same_rows(spark_rows(published), documents, "documents")


def test_tables_and_counts_follow_the_loads(scheduled):
    warehouse, _, (_, facts, tracks) = scheduled
    assert_same_rows(spark_rows(warehouse.facts()), oracle.stored_tuples(facts), "facts")
    assert_same_rows(spark_rows(warehouse.tracks()), oracle.track_tuples(tracks), "tracks")
    counts = collections.defaultdict(lambda: [0, 0])
    for f in facts:
        counts[oracle.naive(f["played_ts"]).date(), f["track_id"]][0] += 1
        counts[oracle.naive(f["played_ts"]).date(), f["track_id"]][1] += f["duration_ms"]
    assert_same_rows(spark_rows(warehouse.daily_track_counts()), [(*k, *v) for k, v in counts.items()], "counts")


def test_document_from_counts_within_a_day(spark, sf0001, work):
    """A window that starts in the middle of a day counts that day's later plays only."""
    warehouse = Warehouse(spark, work, snapshot=sf0001)
    facts, tracks = warehouse.facts(), warehouse.tracks()
    for as_of in ("2025-01-01T15:37:00Z", "2024-12-01T00:00:00Z", "2026-01-01T00:00:00Z"):
        cheap = charts.publish_from_counts(warehouse.daily_track_counts(), facts, tracks, as_of)
        assert_same_rows(spark_rows(cheap), spark_rows(charts.publish_stats(facts, tracks, as_of)), as_of)


def files_per_date(spark, warehouse):
    paths = warehouse.facts().where(F.input_file_name().contains(warehouse.root)).select("play_date", F.input_file_name().alias("file"))
    return {r[0]: r[1] for r in paths.groupBy("play_date").agg(F.count_distinct("file")).collect()}


def test_merging_changes_no_row(spark, sf0001, scheduled, monkeypatch):
    warehouse, _, (_, facts, tracks) = scheduled
    before, cursors = files_per_date(spark, warehouse), spark_rows(warehouse.cursors())
    with monkeypatch.context() as stopped:  # a merge that ends before it is shown
        stopped.setattr(warehouse, "show", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merging.merge_runs(warehouse)
    assert files_per_date(spark, warehouse) == before
    old = warehouse.facts()
    replaced = merging.merge_runs(warehouse)
    assert len(replaced[FACTS]) > 5 and len(replaced[TRACKS]) > 1
    assert_same_rows(spark_rows(old), oracle.stored_tuples(facts), "a reader that began before")
    merging.remove_replaced(warehouse, replaced)
    assert not set(replaced[FACTS]) & set(fs.names(spark, f"{warehouse.root}/{FACTS}"))
    after = files_per_date(spark, warehouse)
    assert set(after) == set(before) and all(n < before[d] for d, n in after.items() if before[d] > 1) and max(before.values()) > 1
    for _ in range(2):
        assert_same_rows(spark_rows(warehouse.facts()), oracle.stored_tuples(facts), "facts")
        assert_same_rows(spark_rows(warehouse.tracks()), oracle.track_tuples(tracks), "tracks")
        assert_same_rows(spark_rows(warehouse.cursors()), cursors, "cursors")
        assert merging.merge_runs(warehouse) == {}
    again = load.run_load(spark, read_pages(spark, sf0001), read_documents(spark, sf0001), warehouse)
    expected = oracle.new_facts(oracle.table(sf0001, "play_pages"), facts)
    assert again.counts["facts_appended"] == len(expected)


def test_refreshed_warehouse_is_what_gets_published(spark, sf0001):
    pages, facts, tracks, lookups = (oracle.table(sf0001, t) for t in ("play_pages", "fact_listening_history", "dim_tracks", "track_documents"))
    new = oracle.new_facts(pages, facts), oracle.new_tracks(pages, facts, tracks, lookups)
    facts = facts + [dict(zip(FACT_FIELDS, f, strict=True)) for f in new[0]]
    tracks = tracks + [dict(zip(TRACK_FIELDS, t, strict=True)) for t in new[1]]
    expected = document(dt.datetime(2025, 1, 3), facts, tracks)[1:]
    assert_same_rows(spark_rows(jobs.refresh_and_publish(spark, sf0001)), [expected], "document")


def test_load_that_another_one_overtakes_starts_over(spark, sf0001, work, monkeypatch):
    """The second load runs whole just before the first would show what it wrote."""
    warehouse = Warehouse(spark, work, snapshot=sf0001)
    pages, documents = read_pages(spark, sf0001), read_documents(spark, sf0001)
    show, others = warehouse.show, []

    def late(*args):
        monkeypatch.setattr(warehouse, "show", show)
        others.append(load.run_load(spark, pages, documents, warehouse))
        assert not show(*args)
        return False

    monkeypatch.setattr(warehouse, "show", late)
    run = load.run_load(spark, pages, documents, warehouse)
    stored = oracle.table(sf0001, "fact_listening_history")
    new = oracle.new_facts(oracle.table(sf0001, "play_pages"), stored)
    assert (others[0].counts["facts_appended"], run.counts["facts_appended"]) == (len(new), 0)
    assert_same_rows(spark_rows(warehouse.facts()), oracle.stored_tuples(stored) + new, "facts")
    assert warehouse.tracks().count() == warehouse.tracks().select("track_id").distinct().count()
    assert_same_rows(spark_rows(loading.high_water_mark(warehouse.facts())), spark_rows(warehouse.cursors()), "cursors")


def test_only_one_can_claim_a_number(spark, work):
    empty = claims.latest(spark, work)
    assert claims.publish(spark, work, empty, {"t": ["a"]}) and not claims.publish(spark, work, empty, {"t": ["b"]})
    assert claims.latest(spark, work) == claims.Claim(0, {"t": ["a"]})
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in ("x", "y"):
        fs.write_text(spark, f"{work}/{name}", name)
    assert fs.rename_if_free(spark, path(f"file://{work}/x"), path(f"file://{work}/z"))
    assert not fs.rename_if_free(spark, path(f"file://{work}/y"), path(f"file://{work}/z"))
    assert fs.read_text(spark, f"{work}/z") == "x"


def test_documents_do_not_merge_all_counts(spark, sf0001, work, monkeypatch):
    """A document adds up the counts as the loads left them; only a reader of the summary merges them."""
    warehouse, pages = Warehouse(spark, work, snapshot=sf0001), read_pages(spark, sf0001)
    first = pages.agg(F.min("fetched_at")).first()[0]
    with monkeypatch.context() as unmerged:
        unmerged.setattr(warehouse, "daily_track_counts", lambda: 1 / 0)
        published = schedule.run_schedule(pages.where(F.col("fetched_at") < F.lit(first + dt.timedelta(hours=24))), read_documents(spark, sf0001), warehouse)
    last = max(spark_rows(published))
    direct = charts.publish_stats(warehouse.facts(), warehouse.tracks(), last[0])
    assert_same_rows([last[1:]], spark_rows(direct), "document")
