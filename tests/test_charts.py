"""Charts, totals, weeks and the stats document on small tables built by the test."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import iso_week_label, listening_time_text
from encore.operators import charts, history, sketches

AS_OF = "2025-01-03T00:00:00Z"
T0 = dt.datetime(2025, 1, 3)


def facts_df(spark, rows):
    out = []
    for i, (listener, track, ts, ms) in enumerate(rows):
        out.append((listener, ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z", track, ms, ts, ts.date()))
    return spark.createDataFrame(out, schemas.FACTS)


def tracks_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TRACKS)


def test_listening_time_text(spark):
    df = spark.createDataFrame([(59_999,), (10_679_999,), (90_000_000,), (0,), (9_007_199_254_740_993_000,)], "ms long")
    got = [r[0] for r in df.select(listening_time_text(F.col("ms"))).collect()]
    assert got[:4] == ["0h 0m", "2h 57m", "25h 0m", "0h 0m"]
    assert got[4] == f"{9_007_199_254_740_993_000 // 3_600_000}h {(9_007_199_254_740_993_000 % 3_600_000) // 60_000}m"


def test_iso_week_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 29, 23, 59),), (dt.datetime(2024, 12, 30, 0, 0),)], "ts timestamp")
    assert [r[0] for r in df.select(iso_week_label(F.col("ts"))).collect()] == ["2024-W52", "2025-W01"]
    weeks = history.weekly_plays(
        facts_df(spark, [(1, "t", dt.datetime(2024, 12, 29, 23, 59), 1), (1, "t", dt.datetime(2024, 12, 30), 1)])
    )
    assert sorted(r.week_start for r in weeks.collect()) == [dt.datetime(2024, 12, 23), dt.datetime(2024, 12, 30)]


def test_window_bounds_unknown_tracks_and_future_plays(spark):
    edge = T0 - dt.timedelta(days=7)
    facts = facts_df(
        spark,
        [
            (1, "a", edge, 1000),
            (1, "b", edge - dt.timedelta(milliseconds=1), 1000),
            (1, "a", T0 + dt.timedelta(days=3), 1000),
            (1, "missing", T0, 5000),
        ],
    )
    tracks = tracks_df(spark, [("a", "A", "Artist A", "x", "Album", 1), ("b", "B", "Artist B", "y", "Album", 1)])
    top = charts.chart(facts, tracks, "artists", AS_OF).collect()
    assert [(r.rank, r.artist_name, r.plays) for r in top] == [(1, "Artist A", 2)]
    total = charts.listening_time(facts).first()
    assert total.total_ms == 8000


def test_ties_nulls_and_shared_names(spark):
    rows, tracks = [], []
    for i, name in enumerate(["f", "e", "d", "c", "b", "a"]):
        tracks.append((f"t{i}", "Song", name, "x", "Album", 1))
        rows.append((1, f"t{i}", T0, 1))
    tracks.append(("tn", "Song", None, "x", "Album", 1))
    rows += [(1, "tn", T0, 1), (1, "tn", T0, 1)]
    tracks.append(("tdup", "Song", "a", "x", "Album", 1))
    rows.append((1, "tdup", T0, 1))
    facts, dims = facts_df(spark, rows), tracks_df(spark, tracks)
    artists = [(r.rank, r.artist_name, r.plays) for r in charts.chart(facts, dims, "artists", AS_OF).orderBy("rank").collect()]
    assert artists == [(1, "a", 2), (2, None, 2), (3, "b", 1), (4, "c", 1), (5, "d", 1)]
    tracks_chart = charts.chart(facts, dims, "tracks", AS_OF).orderBy("rank").collect()
    assert (tracks_chart[0].track_name, tracks_chart[0].artist_name, tracks_chart[0].plays) == ("Song", "a", 2)


def test_empty_tables_publish_zero_and_empty_charts(spark, work):
    facts, dims = spark.createDataFrame([], schemas.FACTS), spark.createDataFrame([], schemas.TRACKS)
    doc = charts.publish_stats(facts, dims, AS_OF).collect()
    assert len(doc) == 1
    assert doc[0].last_updated == "2025-01-03T00:00:00.000000"
    assert doc[0].total_listening_time == "0h 0m"
    assert doc[0].top_artists_weekly == [] and doc[0].top_tracks_weekly == [] and doc[0].top_albums_weekly == []


def test_per_listener_chart_ranks_every_listener(spark):
    rows = [(1, "a", T0, 1)] * 3 + [(2, "b", T0, 1)]
    dims = tracks_df(spark, [("a", "A", "X", "x", "Al", 1), ("b", "B", "Y", "y", "Al", 1)])
    got = {(r.listener_id, r.rank, r.artist_name, r.plays) for r in charts.chart(facts_df(spark, rows), dims, "artists", AS_OF, by=["listener_id"]).collect()}
    assert got == {(1, 1, "X", 3), (2, 1, "Y", 1)}


def test_rolling_snapshots_windows(spark):
    ts = dt.datetime(2025, 1, 1, 13, 0)
    facts = facts_df(spark, [(1, "a", ts, 1)])
    dims = tracks_df(spark, [("a", "A", "X", "x", "Al", 1)])
    snaps = charts.rolling_chart_snapshots(facts, dims).collect()
    starts = sorted(r.window_start for r in snaps)
    assert len(starts) == 14
    assert starts[-1] == dt.datetime(2025, 1, 1, 12) and starts[0] == dt.datetime(2024, 12, 26, 0)
    assert all(r.window_end - r.window_start == dt.timedelta(days=7) for r in snaps)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_within_their_bounds(spark, data_root, scale):
    from encore.plans import jobs

    folder = os.path.join(data_root, scale)
    facts, dims = jobs._inputs(spark, folder)
    exact = {r.artist_name: r.n for r in charts.enrich_plays(facts, dims).groupBy("artist_name").agg(F.countDistinct("listener_id").alias("n")).collect()}
    est = {r.artist_name: r.listeners_est for r in sketches.approx_distinct_listeners_per_artist(facts, dims).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)

    quant = {r.listener_id: (r.p50_ms, r.p90_ms) for r in sketches.approx_listening_time_quantiles(facts).collect()}
    for listener, durations in facts.groupBy("listener_id").agg(F.sort_array(F.collect_list("duration_ms")).alias("d")).collect():
        n = len(durations)
        for q, got in zip((0.5, 0.9), quant[listener]):
            want = next(v for i, v in enumerate(durations) if i + 1 >= q * n)
            assert abs(got - want) <= 0.02 * want

    n = facts.count()
    counts = {r.track_id: r["count"] for r in facts.groupBy("track_id").count().collect()}
    heavy = {r.track_id: r.plays_est for r in sketches.approx_top_tracks(facts).collect()}
    assert {t for t, c in counts.items() if c >= 0.005 * n} <= set(heavy)
    assert all(counts[t] >= 0.0025 * n and abs(heavy[t] - counts[t]) <= 0.02 * counts[t] for t in heavy)

    approx = sketches.approx_weekly_top_artists(facts, dims, AS_OF).orderBy("rank").collect()
    exact_top = charts.chart(facts, dims, "artists", AS_OF).orderBy("rank").collect()
    assert [r.rank for r in approx] == [r.rank for r in exact_top]
    c5 = exact_top[-1].plays
    assert all(r.plays_est >= 0.98 * c5 for r in approx)
