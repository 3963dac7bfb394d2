"""Listening-time series over the stored history, and plays the charts cannot see."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import iso_week_label, listening_time_text


def _totals(facts: DataFrame, by: list) -> DataFrame:
    return facts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("plays"), F.sum("duration_ms").cast("long").alias("total_ms")
    )


def listening_time_per_listener(facts: DataFrame) -> DataFrame:
    return _totals(facts, ["listener_id"]).withColumn(
        "total_listening_time", listening_time_text(F.col("total_ms"))
    )


def daily_listening_time(facts: DataFrame) -> DataFrame:
    """Plays and milliseconds per listener and UTC day; days without plays have no row."""
    return _totals(facts, ["listener_id", "play_date"])


def iso_week_listening_time(facts: DataFrame) -> DataFrame:
    weekly = _totals(facts, ["listener_id", iso_week_label(F.col("played_ts")).alias("iso_week")])
    return weekly.withColumn("total_listening_time", listening_time_text(F.col("total_ms")))


# Seven-day event-time windows start on a Thursday (1970-01-01); four days later is a Monday.
ISO_WEEK_OFFSET = "4 days"


def weekly_plays(facts: DataFrame) -> DataFrame:
    """Plays and milliseconds per listener and ISO week, keyed by the week's Monday 00:00 UTC.

    The weeks are tumbling event-time windows, the same grouping a streaming
    aggregate would use.
    """
    week = F.window("played_ts", "7 days", "7 days", ISO_WEEK_OFFSET).start
    return _totals(facts, ["listener_id", week.alias("week_start")])


def unresolved_track_plays(facts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Stored plays of tracks with no dimension row, per track.

    Plays are reduced per ``(track_id, listener_id)`` before the anti-join, so
    the join sees one row per pair instead of one per play.
    """
    pairs = facts.groupBy("track_id", "listener_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("ms")
    )
    missing = pairs.join(tracks.select("track_id"), "track_id", "left_anti")
    return missing.groupBy("track_id").agg(
        F.sum("n").cast("long").alias("plays"),
        F.count(F.lit(1)).alias("listeners"),
        F.sum("ms").cast("long").alias("total_ms"),
    )


def daily_active_listeners(facts: DataFrame) -> DataFrame:
    """Distinct listeners, plays and milliseconds per UTC day."""
    return facts.groupBy("play_date").agg(
        F.countDistinct("listener_id").alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
        F.sum("duration_ms").cast("long").alias("total_ms"),
    )


def listener_reach_per_week(facts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Exact distinct listeners and plays per artist and ISO week, over plays with a dimension row.

    Plays are reduced to one row per (week, track, listener) before the join,
    so the join sees listener-track pairs rather than plays.
    """
    pairs = facts.groupBy(iso_week_label(F.col("played_ts")).alias("iso_week"), "track_id", "listener_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    named = pairs.join(tracks.select("track_id", "artist_name"), "track_id")
    return named.groupBy("iso_week", "artist_name").agg(
        F.countDistinct("listener_id").alias("listeners"), F.sum("n").cast("long").alias("plays")
    )


def listening_sessions(facts: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Each listener's plays cut where more than ``pause`` lies between two, with the time really listened.

    A play ends when the listener's next one begins, if that is before its full
    length. Plays are put in order within each listener's day, and days and the
    sessions in them within each listener, so that a listener with a large share
    of all plays is spread over as many tasks as there are days.
    """
    day = Window.partitionBy("listener_id", "play_date").orderBy("played_ts", "played_at")
    days = facts.groupBy("listener_id", "play_date").agg(F.min("played_ts").alias("first_ts"), F.max("played_ts").alias("last_ts"))
    by_day = Window.partitionBy("listener_id").orderBy("play_date")
    days = days.select(
        "listener_id", "play_date", F.lag("last_ts").over(by_day).alias("day_before"), F.lead("first_ts").over(by_day).alias("day_after"))
    plays = facts.select("listener_id", "play_date", "played_ts", "played_at", "duration_ms").join(days, ["listener_id", "play_date"])
    before = F.coalesce(F.lag("played_ts").over(day), "day_before")
    until_next = F.unix_millis(F.coalesce(F.lead("played_ts").over(day), "day_after")) - F.unix_millis("played_ts")
    opens = before.isNull() | (F.col("played_ts") > before + F.expr(f"INTERVAL {pause}"))
    plays = plays.withColumns({"opened": F.when(opens, F.col("played_ts")), "listened": F.least("duration_ms", until_next)})
    parts = (
        plays.withColumn("opened", F.max("opened").over(day))
        .groupBy("listener_id", "play_date", "opened")
        .agg(F.max("played_ts").alias("last_play"), F.count(F.lit(1)).alias("plays"), F.sum("listened").alias("listened_ms"))
    )
    # A day's plays before its first session belong to the last session opened before that day.
    so_far = Window.partitionBy("listener_id").orderBy("play_date", "opened")
    return (
        parts.withColumn("session_start", F.last("opened", ignorenulls=True).over(so_far))
        .groupBy("listener_id", "session_start")
        .agg(F.max("last_play").alias("last_play"), F.sum("plays").alias("plays"), F.sum("listened_ms").alias("listened_ms"))
    )
