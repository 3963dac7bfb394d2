"""Where landed plays and the stored table disagree: replays, late and future-dated plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import epoch_ms, utc_date
from encore.operators.loading import PLAY_KEY, high_water_mark, stored_on_dates_of


def conflicting_replays(valid: DataFrame, facts: DataFrame) -> DataFrame:
    """Play keys whose copies (stored row and landed rows) carry more than one value pair.

    Only stored rows whose key was also landed are read into the comparison:
    a key stored once and never replayed cannot conflict. The key's date is
    part of the semi-join, so only the landed plays' dates of the history
    are read.
    """
    landed = valid.select(
        *PLAY_KEY, "track_id", "duration_ms", utc_date(F.col("played_ts")).alias("play_date"),
        F.lit(False).alias("is_stored"),
    )
    stored = facts.select(*PLAY_KEY, "track_id", "duration_ms", "play_date", F.lit(True).alias("is_stored")).join(
        landed.select(*PLAY_KEY, "play_date").distinct(), [*PLAY_KEY, "play_date"], "left_semi"
    )
    copies = landed.unionByName(stored).groupBy(*PLAY_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("track_id", "duration_ms").alias("variants"),
        F.max("is_stored").alias("stored"),
    )
    return copies.where(F.col("variants") > 1)


def late_plays_behind_cursor(valid: DataFrame, facts: DataFrame) -> DataFrame:
    """Valid landed plays at or behind their listener's cursor whose key was never stored."""
    cursors = high_water_mark(facts)
    behind = (
        valid.select(*PLAY_KEY, "played_ts")
        .join(cursors, "listener_id")
        .where(epoch_ms(F.col("played_ts")) <= F.col("cursor_ms"))
        .select(
            *PLAY_KEY,
            "cursor_ms",
            (F.col("cursor_ms") - epoch_ms(F.col("played_ts"))).alias("lag_ms"),
            utc_date(F.col("played_ts")).alias("play_date"),
        )
        .dropDuplicates(PLAY_KEY)
    )
    stored = stored_on_dates_of(valid, facts).select(*PLAY_KEY, "play_date")
    return behind.join(stored, [*PLAY_KEY, "play_date"], "left_anti").drop("play_date")


def future_dated_plays(valid: DataFrame) -> DataFrame:
    """Valid plays dated after their page was fetched, by how many whole milliseconds."""
    ahead_us = F.unix_micros("played_ts") - F.unix_micros("fetched_at")
    return valid.where(F.col("played_ts") > F.col("fetched_at")).select(
        "page_id",
        "item_pos",
        "listener_id",
        "played_at",
        F.floor(ahead_us / F.lit(1000)).cast("long").alias("ahead_ms"),
    )
