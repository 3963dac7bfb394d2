"""Load runs against the brute-force reading: cursor, keys, first write wins, reruns and recovery."""

from __future__ import annotations

import os

import pytest

from encore.operators import loading
from encore.plans import jobs, load
from encore.sources.tables import FACTS, Warehouse, read_documents, read_pages
from tests import oracle
from tests.compare import assert_same_rows, spark_rows

SCALES = ["sf0.01", "odd"]


def inputs(folder):
    return (
        oracle.table(folder, "play_pages"),
        oracle.table(folder, "fact_listening_history"),
        oracle.table(folder, "dim_tracks"),
        oracle.table(folder, "track_documents"),
    )


@pytest.mark.parametrize("scale", SCALES)
def test_step_by_step(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pages, facts, tracks, docs = inputs(folder)
    cur = oracle.cursors(facts)
    after = [
        oracle.batch_tuple(r)
        for r in oracle.flatten_plays(pages)
        if r["played_ts"] is None or cur.get(r["listener_id"]) is None or oracle.epoch_ms(r["played_ts"]) > cur[r["listener_id"]]
    ]
    assert_same_rows(spark_rows(jobs.plays_after_cursor(spark, folder)), after, "after cursor")
    assert_same_rows(spark_rows(jobs.new_facts(spark, folder)), oracle.new_facts(pages, facts), "new facts")
    new = oracle.new_plays(pages, facts)
    ids = {r["track_id"] for r in new}
    assert_same_rows(spark_rows(jobs.distinct_track_ids(spark, folder)), [(i,) for i in ids], "distinct")
    uncached = ids - {t["track_id"] for t in tracks}
    assert_same_rows(spark_rows(jobs.uncached_track_ids(spark, folder)), [(i,) for i in uncached], "uncached")
    looked = [r for r in oracle.flatten_tracks(docs) if r[1] in uncached]
    actual = spark_rows(jobs.lookup_track_metadata(spark, folder))
    assert_same_rows(actual, looked, "lookup")
    assert_same_rows(spark_rows(jobs.new_tracks(spark, folder)), oracle.new_tracks(pages, facts, tracks, docs), "tracks")


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_run_and_rerun(spark, data_root, scale, work):
    folder = os.path.join(data_root, scale)
    pages, facts, tracks, docs = inputs(folder)
    expected_facts = oracle.stored_tuples(facts) + oracle.new_facts(pages, facts)
    expected_tracks = oracle.track_tuples(tracks) + oracle.new_tracks(pages, facts, tracks, docs)
    warehouse, run = jobs.run_load(spark, folder, root=f"{work}/wh")
    assert_same_rows(spark_rows(warehouse.facts()), expected_facts, "facts")
    assert_same_rows(spark_rows(warehouse.tracks()), expected_tracks, "tracks")
    assert load.with_totals(run, warehouse, read_documents(spark, folder)).counts["facts_total"] == len(expected_facts)
    assert run.counts["valid"] + run.counts["rejected"] == run.counts["plays"]
    assert run.counts["unresolved"] == run.counts["uncached"] - run.counts["tracks_appended"]

    again = load.run_load(spark, read_pages(spark, folder), read_documents(spark, folder), warehouse)
    assert again.counts["facts_appended"] == 0 and again.counts["tracks_appended"] == 0
    assert_same_rows(spark_rows(warehouse.facts()), expected_facts, "facts after rerun")
    assert_same_rows(spark_rows(warehouse.tracks()), expected_tracks, "tracks after rerun")
    rejected = warehouse.rejected(load.REJECTED_SCHEMA).count()
    assert rejected == run.counts["rejected"]


def test_recovery_after_stop_between_appends(spark, sf001, work):
    pages, facts, tracks, docs = inputs(sf001)
    warehouse = Warehouse(spark, f"{work}/wh", snapshot=sf001)
    first = load.run_load(spark, read_pages(spark, sf001), read_documents(spark, sf001), warehouse, append_facts=False)
    assert first.counts["tracks_appended"] > 0
    assert warehouse.facts().count() == len(facts)
    # A fact append that died before its job commit leaves a run folder without _SUCCESS.
    partial = f"{work}/wh/{FACTS}/run=crashed"
    loading.new_facts(jobs.quarantine_valid_plays(spark, sf001), jobs._inputs(spark, sf001)[0]).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert warehouse.facts().count() == len(facts)
    load.run_load(spark, read_pages(spark, sf001), read_documents(spark, sf001), warehouse)
    expected_facts = oracle.stored_tuples(facts) + oracle.new_facts(pages, facts)
    assert_same_rows(spark_rows(warehouse.facts()), expected_facts, "facts")
    expected_tracks = oracle.track_tuples(tracks) + oracle.new_tracks(pages, facts, tracks, docs)
    assert_same_rows(spark_rows(warehouse.tracks()), expected_tracks, "tracks")


def test_rerun_ignoring_cursor(spark, sf001):
    pages, facts, _, _ = inputs(sf001)
    expected = oracle.stored_tuples(facts) + oracle.new_facts(pages, facts, use_cursor=False)
    assert_same_rows(spark_rows(jobs.rerun_ignoring_cursor(spark, sf001)), expected)


def test_capped_run(spark, sf001):
    pages, facts, _, _ = inputs(sf001)
    by_listener = {}
    for row in oracle.new_facts(pages, facts):
        by_listener.setdefault(row[0], []).append(row)
    kept = []
    for rows in by_listener.values():
        rows.sort(key=lambda r: (-oracle.epoch_ms(r[4]), r[1]))
        kept.extend(rows[:50])
    assert_same_rows(spark_rows(jobs.capped_incremental_run(spark, sf001)), oracle.stored_tuples(facts) + kept)


@pytest.mark.parametrize("scale", SCALES)
def test_replay_in_fetch_order_matches_a_loop_over_pages(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pages, facts, _, _ = inputs(folder)
    valid = oracle.valid_plays(pages)
    stored = {(f["listener_id"], f["played_at"]): f for f in facts}
    cur = oracle.cursors(facts)
    table = oracle.stored_tuples(facts)
    order = sorted(oracle.distinct_by(pages, "page_id"), key=lambda p: (oracle.naive(p["fetched_at"]), p["page_id"]))
    for p in order:
        best = {}
        for r in valid:
            if r["page_id"] != p["page_id"]:
                continue
            c = cur.get(r["listener_id"])
            if c is not None and oracle.epoch_ms(r["played_ts"]) <= c:
                continue
            k = (r["listener_id"], r["played_at"])
            cand = (r["track_id"], r["duration_ms"], r["played_ts"])
            if k not in best or cand[:2] < best[k][:2]:
                best[k] = cand
        for k, v in best.items():
            if k in stored:
                continue
            stored[k] = v
            table.append(oracle.fact_tuple(k[0], k[1], *v))
            ms = oracle.epoch_ms(v[2])
            cur[k[0]] = max(cur.get(k[0], ms), ms)
    assert_same_rows(spark_rows(jobs.replay_runs_in_fetch_order(spark, folder)), table, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_plays(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pages, facts, _, _ = inputs(folder)
    chosen = {(f["listener_id"], f["played_at"]): (f["track_id"], oracle.naive(f["played_ts"])) for f in facts}
    landed = {}
    for r in oracle.valid_plays(pages):
        k = (r["listener_id"], r["played_at"])
        order = (r["fetched_at"], r["page_id"], r["item_pos"])
        if k not in landed or order < landed[k][0]:
            landed[k] = (order, (r["track_id"], r["played_ts"]))
    for k, (_, v) in landed.items():
        chosen.setdefault(k, v)
    per = {}
    for (listener, played_at), (track_id, ts) in chosen.items():
        per.setdefault(listener, []).append((ts, played_at, track_id))
    expected = []
    for listener, rows in per.items():
        rows.sort(key=lambda r: (-oracle.epoch_ms(r[0]) * 1000 - r[0].microsecond % 1000, r[1]))
        for i, (ts, played_at, track_id) in enumerate(rows[:50]):
            expected.append((listener, i + 1, played_at, track_id, ts))
    assert_same_rows(spark_rows(jobs.latest_plays(spark, folder)), expected, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_replay_diagnostics(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pages, facts, _, _ = inputs(folder)
    valid = oracle.valid_plays(pages)
    stored = {(f["listener_id"], f["played_at"]): (f["track_id"], f["duration_ms"]) for f in facts}
    copies = {}
    for r in valid:
        copies.setdefault((r["listener_id"], r["played_at"]), []).append((r["track_id"], r["duration_ms"]))
    conflicts = []
    for k, vals in copies.items():
        allv = vals + ([stored[k]] if k in stored else [])
        if len(set(allv)) > 1:
            conflicts.append((*k, len(allv), len(set(allv)), k in stored))
    assert_same_rows(spark_rows(jobs.conflicting_replays(spark, folder)), conflicts, "conflicts")

    cur = oracle.cursors(facts)
    late = {}
    for r in valid:
        k = (r["listener_id"], r["played_at"])
        c = cur.get(r["listener_id"])
        if c is not None and oracle.epoch_ms(r["played_ts"]) <= c and k not in stored:
            late[k] = (c, c - oracle.epoch_ms(r["played_ts"]))
    assert_same_rows(spark_rows(jobs.late_plays_behind_cursor(spark, folder)), [(*k, *v) for k, v in late.items()], "late")

    future = [
        (r["page_id"], r["item_pos"], r["listener_id"], r["played_at"],
         (r["played_ts"] - r["fetched_at"]) // __import__("datetime").timedelta(milliseconds=1))
        for r in valid if r["played_ts"] > r["fetched_at"]
    ]
    assert_same_rows(spark_rows(jobs.future_dated_plays(spark, folder)), future, "future")


def test_cursor_table_follows_committed_fact_runs(spark, sf001, work):
    import datetime as dt

    from pyspark.sql import functions as F

    wh = Warehouse(spark, f"{work}/wh", snapshot=sf001)
    assert_same_rows(spark_rows(wh.cursors()), spark_rows(loading.high_water_mark(wh.facts())), "seed")
    load.run_load(spark, read_pages(spark, sf001), read_documents(spark, sf001), wh)
    assert_same_rows(spark_rows(wh.cursors()), spark_rows(loading.high_water_mark(wh.facts())), "after a run")
    # A cursor delta whose fact run never committed, as a run killed mid-append leaves it.
    lost = wh.facts().limit(5).select("listener_id", F.lit(dt.datetime(2030, 1, 1)).alias("latest_ts"))
    lost.write.parquet(f"{work}/wh/listener_cursors/run=lost-attempt")
    assert_same_rows(spark_rows(wh.cursors()), spark_rows(loading.high_water_mark(wh.facts())), "lost delta")
