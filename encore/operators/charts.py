"""Charts, totals and the stats document.

Every chart counts plays per track first (a partial aggregate on the fact
side), joins those counts to the dimension once, and rolls them up by names.
The join input is then the number of distinct tracks, not plays, and a hot
track or listener adds one row, not millions. Names are compared as exact
text; a null name is a group of its own. Ranks are dense row numbers: plays
descending, then the grouping names ascending by code point, nulls last.

``by`` adds grouping columns in front (``["listener_id"]`` gives every
listener's own chart in the same job). An overall chart is ranked with
``orderBy().limit(k)``, which Spark runs as a per-partition top-k.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import iso_week_label, listening_time_text

CHART_KEYS = {
    "artists": ["artist_name"],
    "tracks": ["track_name", "artist_name"],
    "albums": ["album_name", "artist_name"],
}

def as_instant(as_of: str | datetime | None) -> datetime:
    """``as_of`` as an aware UTC datetime; None means now."""
    if as_of is None:
        return datetime.now(timezone.utc)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def last_updated_text(as_of: datetime) -> str:
    """The document's stamp: UTC, microseconds, no zone suffix."""
    return as_of.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")


def rolling_window(facts: DataFrame, as_of: str | datetime | None, days: int = 7) -> DataFrame:
    """Plays at or after ``as_of`` minus ``days``, with no upper bound.

    The same bound is stated on ``play_date`` so date partitions before the
    window are never read.
    """
    start = as_instant(as_of) - timedelta(days=days)
    return facts.where((F.col("play_date") >= F.lit(start.date())) & (F.col("played_ts") >= F.lit(start)))


def enrich_plays(facts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Stored plays with their track's names; plays of unknown tracks drop out."""
    return facts.join(tracks.select("track_id", "track_name", "artist_name", "album_name"), "track_id")


def named_track_counts(
    plays: DataFrame, tracks: DataFrame, keys: list[str], by: list[str] | None = None
) -> DataFrame:
    """Plays per ``by + track_id``, joined once to the track's ``keys`` names.

    A row is one play, or as many as its column ``plays`` says.
    """
    by = by or []
    n = F.sum("plays") if "plays" in plays.columns else F.count(F.lit(1))
    per_track = plays.groupBy(*by, "track_id").agg(n.alias("n"))
    return per_track.join(tracks.select("track_id", *keys), "track_id")


def roll_up(named: DataFrame, keys: list[str], by: list[str] | None = None) -> DataFrame:
    """Per-track counts summed per ``by + keys``."""
    by = by or []
    return named.groupBy(*by, *keys).agg(F.sum("n").alias("plays"))


def chart_counts(plays: DataFrame, tracks: DataFrame, keys: list[str], by: list[str] | None = None) -> DataFrame:
    """Plays per ``by + keys`` over ``plays`` joined to ``tracks`` on ``track_id``."""
    return roll_up(named_track_counts(plays, tracks, keys, by), keys, by)


def _order(keys: list[str]) -> list[Column]:
    return [F.desc("plays")] + [F.asc_nulls_last(k) for k in keys]


def top_k(counts: DataFrame, keys: list[str], k: int = 5, by: list[str] | None = None) -> DataFrame:
    """The first ``k`` groups by plays, per ``by`` group, with an int ``rank``."""
    by = by or []
    if by:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*_order(keys)))
        ranked = counts.withColumn("rank", rank).where(F.col("rank") <= k)
    else:
        first = counts.orderBy(*_order(keys)).limit(k)
        ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(*_order(keys))))
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), *keys, "plays")


def chart(
    facts: DataFrame,
    tracks: DataFrame,
    kind: str,
    as_of: str | datetime | None,
    days: int = 7,
    k: int = 5,
    by: list[str] | None = None,
) -> DataFrame:
    """A trailing-window chart of ``kind`` (artists, tracks or albums)."""
    keys = CHART_KEYS[kind]
    windowed = rolling_window(facts, as_of, days)
    return top_k(chart_counts(windowed, tracks, keys, by), keys, k, by)


def listening_time(facts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Plays, summed ``duration_ms`` and its text, per ``by`` (one row overall; 0 when empty)."""
    by = by or []
    agg = facts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("long").alias("total_ms")
    )
    return agg.withColumn("total_listening_time", listening_time_text(F.col("total_ms")))


NAMES = ["track_name", "album_name", "artist_name"]


def three_charts(plays: DataFrame, tracks: DataFrame, k: int = 5, by: list[str] | None = None) -> DataFrame:
    """The artist, track and album top-``k`` charts of ``plays`` from one aggregate.

    Plays are counted per track once and joined to the dimension once; one
    ``GROUPING SETS`` aggregate then rolls the counts up by artist, by track
    and artist, and by album and artist (one shuffle for all three), and
    ``grouping()`` tells the charts apart, keeping a real null name distinct
    from a rolled-up one. Returns ``by..., kind, rank, track_name,
    album_name, artist_name, plays``; names a chart does not group by are null.
    """
    by = by or []
    named = named_track_counts(plays, tracks, NAMES, by)
    sets = [[*by, *CHART_KEYS[kind]] for kind in CHART_KEYS]
    rolled = named.groupingSets(sets, *by, *NAMES).agg(
        F.sum("n").alias("plays"),
        F.grouping("track_name").alias("no_track"),
        F.grouping("album_name").alias("no_album"),
    )
    kind = (
        F.when(F.col("no_track") == 0, F.lit("tracks"))
        .when(F.col("no_album") == 0, F.lit("albums"))
        .otherwise(F.lit("artists"))
    )
    tagged = rolled.withColumn("kind", kind)
    order = [F.desc("plays")] + [F.asc_nulls_last(c) for c in NAMES]
    rank = F.row_number().over(Window.partitionBy(*by, "kind").orderBy(*order))
    ranked = tagged.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(*by, "kind", F.col("rank").cast("int").alias("rank"), *NAMES, "plays")


def stats_document(
    totals_from: DataFrame,
    charts_from: DataFrame,
    tracks: DataFrame,
    by: list[str] | None = None,
    k: int = 5,
    stamp: str | None = None,
    prefix: str = "top_",
    suffix: str = "_weekly",
) -> DataFrame:
    """Total listening time over ``totals_from`` and three top-``k`` charts over ``charts_from``.

    The charts come from ``three_charts``. The totals and the ranked chart
    rows are unioned and folded by one aggregate per ``by`` group, so an
    empty chart becomes an empty array and no join between the parts is
    needed. A group appears when it has a total row.
    """
    by = by or []
    totals = totals_from.groupBy(*by).agg(F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("long").alias("total_ms"))
    rows = totals.select(*by, F.lit("total").alias("kind"), "total_ms").unionByName(
        three_charts(charts_from, tracks, k, by), allowMissingColumns=True
    )
    aggs = [F.max(F.when(F.col("kind") == "total", F.col("total_ms"))).alias("total_ms")]
    for kind, keys in CHART_KEYS.items():
        entry = F.when(F.col("kind") == kind, F.struct("rank", *keys, "plays"))
        aggs.append(F.sort_array(F.collect_list(entry)).alias(kind))
    folded = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    if by:
        folded = folded.where(F.col("total_ms").isNotNull())
    cols = list(by)
    if stamp is not None:
        cols.append(F.lit(stamp).alias("last_updated"))
    cols.append(listening_time_text(F.coalesce(F.col("total_ms"), F.lit(0))).alias("total_listening_time"))
    for kind, keys in CHART_KEYS.items():
        cols.append(F.transform(F.col(kind), _without_rank(keys)).alias(f"{prefix}{kind}{suffix}"))
    return folded.select(*cols)


def _without_rank(keys: list[str]):
    def entry(x: Column) -> Column:
        return F.struct(*[x[c].alias(c) for c in keys], x["plays"].alias("plays"))

    return entry


def publish_stats(
    facts: DataFrame,
    tracks: DataFrame,
    as_of: str | datetime | None,
    days: int = 7,
    k: int = 5,
    by: list[str] | None = None,
) -> DataFrame:
    """The stats document: total over all stored plays, charts over the trailing window."""
    instant = as_instant(as_of)
    return stats_document(
        facts, rolling_window(facts, instant, days), tracks, by=by, k=k, stamp=last_updated_text(instant)
    )


def publish_from_counts(
    counts: DataFrame, facts: DataFrame, tracks: DataFrame, as_of: str | datetime | None, days: int = 7, k: int = 5
) -> DataFrame:
    """The document of ``publish_stats`` from plays counted per day and track, in one row or several.

    Only the window's first day is read play by play, since the window may start
    within it. Everything else costs days times tracks, however long the history.
    """
    instant = as_instant(as_of)
    first = F.lit((instant - timedelta(days=days)).date())
    begun = rolling_window(facts, instant, days).where(F.col("play_date") == first).select("track_id", F.lit(1).cast("long").alias("plays"))
    charted = counts.where(F.col("play_date") > first).select("track_id", "plays").unionByName(begun)
    totals = counts.select(F.col("total_ms").alias("duration_ms"))
    return stats_document(totals, charted, tracks, k=k, stamp=last_updated_text(instant))


def with_iso_week(facts: DataFrame) -> DataFrame:
    return facts.withColumn("iso_week", iso_week_label(F.col("played_ts")))


def weekly_reset_stats(facts: DataFrame, tracks: DataFrame, k: int = 5) -> DataFrame:
    """The document per listener and ISO week: the weekly reset's reading of the report."""
    weekly = with_iso_week(facts)
    return stats_document(
        weekly, weekly, tracks, by=["listener_id", "iso_week"], k=k, prefix="top_", suffix=""
    )


def iso_week_top_artists(facts: DataFrame, tracks: DataFrame, k: int = 5) -> DataFrame:
    keys = CHART_KEYS["artists"]
    return top_k(chart_counts(with_iso_week(facts), tracks, keys, ["iso_week"]), keys, k, ["iso_week"])


def rolling_chart_snapshots(
    facts: DataFrame, tracks: DataFrame, k: int = 5, days: int = 7, step_hours: int = 12
) -> DataFrame:
    """Top-``k`` artists of every half-open ``days`` window starting each ``step_hours``.

    Plays are counted per artist and step-sized slot first; each slot count is
    then added to the ``days * 24 / step_hours`` windows that hold the slot.
    The expansion multiplies slots, not plays.
    """
    step = f"{step_hours} hours"
    per_window = days * 24 // step_hours
    slots = facts.withColumn("slot", F.window("played_ts", step).start)
    counts = chart_counts(slots, tracks, ["artist_name"], ["slot"])
    offsets = F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("i")
    expanded = counts.select("slot", "artist_name", "plays", offsets).select(
        (F.col("slot") - F.make_dt_interval(hours=F.col("i") * F.lit(step_hours))).alias("window_start"),
        "artist_name",
        "plays",
    )
    per = expanded.groupBy("window_start", "artist_name").agg(F.sum("plays").alias("plays"))
    ranked = top_k(per, ["artist_name"], k, ["window_start"])
    return ranked.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(days=F.lit(days))).alias("window_end"),
        "rank",
        "artist_name",
        "plays",
    )
