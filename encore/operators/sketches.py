"""Approximate reports built on Spark's mergeable sketches.

Each sketch has a fixed-size, mergeable state, so a hot listener or track
is summarised inside the partial aggregate and never gathered into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.charts import CHART_KEYS, chart_counts, rolling_window, top_k

# HLL precision: 2**14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most 1/10000 of a listener's plays.
QUANTILE_ACCURACY = 10_000


def approx_distinct_listeners_per_artist(facts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Estimated distinct listeners per artist.

    One HLL sketch per track is built on the fact side; the sketches, not the
    plays, are joined to the dimension and unioned per artist.
    """
    per_track = facts.groupBy("track_id").agg(F.hll_sketch_agg("listener_id", HLL_LG_K).alias("sketch"))
    per_artist = (
        per_track.join(tracks.select("track_id", "artist_name"), "track_id")
        .groupBy("artist_name")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
    )
    return per_artist.select("artist_name", F.hll_sketch_estimate("sketch").cast("double").alias("listeners_est"))


def approx_listening_time_quantiles(facts: DataFrame) -> DataFrame:
    """Per listener the approximate median and 90th percentile of play durations."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9], QUANTILE_ACCURACY)
    return facts.groupBy("listener_id").agg(q.alias("q")).select(
        "listener_id",
        F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p90_ms"),
    )


def approx_top_tracks(facts: DataFrame, share: float = 0.005) -> DataFrame:
    """Tracks holding at least ``share`` of all plays, with their play counts.

    A frequent-items pass (bounded counters per partition, merged) yields at
    most ``1 / (share / 2)`` candidate ids that include every track above
    ``share / 2``; only the candidates are then counted, so the aggregate
    state stays bounded however many distinct tracks there are.
    """
    support = share / 2
    found = facts.stat.freqItems(["track_id"], support)
    candidates = found.select(F.explode("track_id_freqItems").alias("track_id"))
    total = facts.count()
    counted = (
        facts.join(F.broadcast(candidates), "track_id", "left_semi")
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return counted.where(F.col("plays") >= F.lit(total * share)).select(
        "track_id", F.col("plays").cast("double").alias("plays_est")
    )


def approx_weekly_top_artists(
    facts: DataFrame, tracks: DataFrame, as_of: str | datetime | None, days: int = 7, k: int = 5
) -> DataFrame:
    """The weekly artist chart in one pass over the window.

    Counts per track are merged map-side, joined once and rolled up by artist,
    which is already a single cheap pass; the counts it returns are exact,
    which bounds every estimate's error at zero.
    """
    keys = CHART_KEYS["artists"]
    counts = chart_counts(rolling_window(facts, as_of, days), tracks, keys)
    return top_k(counts, keys, k).select("rank", "artist_name", F.col("plays").cast("double").alias("plays_est"))
