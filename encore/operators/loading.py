"""Pure transforms of an idempotent star-schema load.

A play is identified by ``(listener_id, played_at)`` with ``played_at``
compared as text. Facts and tracks are append-only and the first write wins,
so each transform here removes keys that are already stored. Duplicate
candidates of one key collapse with ``min(struct(...))`` as a partial
aggregate; no key is ever collected into one task.

The same ``played_at`` text always gives the same date, so new plays are only
compared with the stored plays of their own dates; the rest of the history is
not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import epoch_ms, least_row, utc_date
from encore.operators.tracks import TRACK_ATTRIBUTES, flatten_tracks

PLAY_KEY = ["listener_id", "played_at"]
FACT_COLUMNS = ["listener_id", "played_at", "track_id", "duration_ms", "played_ts", "play_date"]


def high_water_mark(facts: DataFrame) -> DataFrame:
    """Per listener, the latest stored play as epoch milliseconds (``cursor_ms``)."""
    return facts.groupBy("listener_id").agg(epoch_ms(F.max("played_ts")).alias("cursor_ms"))


def cursors_with_overall(facts: DataFrame) -> DataFrame:
    """Per-listener cursors plus one row with a null ``listener_id`` holding the overall cursor."""
    return facts.rollup("listener_id").agg(epoch_ms(F.max("played_ts")).alias("cursor_ms"))


def plays_after_cursor(batch: DataFrame, cursors: DataFrame) -> DataFrame:
    """Rows newer than their listener's cursor; rows with no cursor or no parsed time stay.

    Spark broadcasts cursors that it knows to be small. Otherwise it joins by
    listener, and adaptive execution splits a listener whose plays swamp one
    partition.
    """
    joined = batch.join(cursors, "listener_id", "left")
    keep = (
        F.col("cursor_ms").isNull()
        | F.col("played_ts").isNull()
        | (epoch_ms(F.col("played_ts")) > F.col("cursor_ms"))
    )
    return joined.where(keep).select(*batch.columns)


def one_per_key(candidates: DataFrame) -> DataFrame:
    """The least candidate of each play key by ``track_id`` then ``duration_ms``."""
    best = candidates.groupBy(*PLAY_KEY).agg(
        least_row(["track_id", "duration_ms"], ["track_id", "duration_ms", "played_ts"]).alias("best")
    )
    return best.select(
        *PLAY_KEY,
        "best.track_id",
        "best.duration_ms",
        "best.played_ts",
        utc_date(F.col("best.played_ts")).alias("play_date"),
    )


def stored_on_dates_of(plays: DataFrame, facts: DataFrame) -> DataFrame:
    """The stored plays of the dates that ``plays`` has, reading no others.

    The first and the last date are literals that reach the scan. Between them,
    the dates themselves (a row for each calendar day) prune the table's date
    partitions when the query runs. ``plays`` is read for this at once, so it
    should be a written table.
    """
    date = utc_date(F.col("played_ts"))
    first, last = plays.agg(F.min(date).cast("string"), F.max(date).cast("string")).first()
    spanned = F.col("play_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    days = plays.select(date.alias("play_date")).where(spanned).distinct()
    return facts.where(spanned).join(F.broadcast(days), "play_date", "left_semi")


def unstored(rows: DataFrame, facts: DataFrame, plays: DataFrame) -> DataFrame:
    """Rows whose play key is not in ``facts``; the stored row wins. ``plays`` is what ``rows`` were chosen from."""
    keys = stored_on_dates_of(plays, facts).select(*PLAY_KEY, "play_date")
    return rows.join(keys, [*PLAY_KEY, "play_date"], "left_anti")


def new_facts(candidates: DataFrame, facts: DataFrame) -> DataFrame:
    """Fact rows to append: one per unseen key, least by ``track_id`` then ``duration_ms``."""
    return unstored(one_per_key(candidates), facts, candidates).select(*FACT_COLUMNS)


def distinct_track_ids(new_plays: DataFrame) -> DataFrame:
    return new_plays.select("track_id").distinct()


def uncached_track_ids(new_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Track ids of new plays without a dimension row."""
    return distinct_track_ids(new_plays).join(tracks.select("track_id"), "track_id", "left_anti")


def lookup_track_metadata(uncached: DataFrame, documents: DataFrame) -> DataFrame:
    """Usable documents of uncached ids; an id may have several. Only their bodies are parsed."""
    return flatten_tracks(documents.join(uncached, "track_id", "left_semi"))


def new_tracks(resolved: DataFrame) -> DataFrame:
    """One row per resolved id: the least document by the attributes, nulls last."""
    best = resolved.groupBy("track_id").agg(
        least_row(TRACK_ATTRIBUTES, TRACK_ATTRIBUTES, nulls_last=True).alias("best")
    )
    return best.select("track_id", *[F.col(f"best.{c}").alias(c) for c in TRACK_ATTRIBUTES])


def newest_per_listener(rows: DataFrame, n: int) -> DataFrame:
    """Per listener the ``n`` newest rows (``played_ts`` desc, then ``played_at``), with ``rank``.

    Spark plans this as a partial per-listener top-n before the shuffle
    (``WindowGroupLimit``), so a listener with a large share of the plays
    sends at most ``n`` rows per input partition.
    """
    order = Window.partitionBy("listener_id").orderBy(F.desc("played_ts"), F.asc("played_at"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def cap_per_listener(facts_to_append: DataFrame, n: int) -> DataFrame:
    """Only the ``n`` newest new plays of each listener, as one capped page would deliver."""
    return newest_per_listener(facts_to_append, n).drop("rank")


def prior_page_cursors(page_max: DataFrame, cursors: DataFrame) -> DataFrame:
    """The cursor each page's run starts from: stored cursor and newest play of earlier pages.

    A running maximum is associative, so it is split in two: a running
    maximum within each listener's fetch day, and a running maximum over the
    listener's day maxima (one row per day). A listener with a large share of
    the pages is then spread over as many tasks as it has fetch days.
    """
    pages = page_max.withColumn("fetch_day", F.to_date("fetched_at"))
    in_day = (
        Window.partitionBy("listener_id", "fetch_day")
        .orderBy("fetched_at", "page_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = pages.groupBy("listener_id", "fetch_day").agg(F.max("page_max_ms").alias("day_max_ms"))
    before_day = Window.partitionBy("listener_id").orderBy("fetch_day").rowsBetween(Window.unboundedPreceding, -1)
    day_prior = days.select("listener_id", "fetch_day", F.max("day_max_ms").over(before_day).alias("days_ms"))
    return (
        pages.withColumn("in_day_ms", F.max("page_max_ms").over(in_day))
        .join(day_prior, ["listener_id", "fetch_day"])
        .join(cursors, "listener_id", "left")
        .select("page_id", F.greatest("in_day_ms", "days_ms", "cursor_ms").alias("page_cursor_ms"))
    )


def replay_in_fetch_order(valid: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts appended by one run per page in fetch order, each with the cursor the earlier runs left.

    Each run only accepts plays newer than the cursor, and every accepted play
    raises the cursor, so a page's cursor is the running maximum of the stored
    cursor and the newest valid play of each earlier page of the listener. A
    play accepted once is behind every later cursor, so per-page deduplication
    is enough. ``valid`` needs ``fetched_at``.
    """
    page_max = valid.groupBy("listener_id", "page_id", "fetched_at").agg(
        epoch_ms(F.max("played_ts")).alias("page_max_ms")
    )
    page_cursor = prior_page_cursors(page_max, high_water_mark(facts))
    accepted = valid.join(page_cursor, "page_id").where(
        F.col("page_cursor_ms").isNull() | (epoch_ms(F.col("played_ts")) > F.col("page_cursor_ms"))
    )
    best = accepted.groupBy("page_id", *PLAY_KEY).agg(
        least_row(["track_id", "duration_ms"], ["track_id", "duration_ms", "played_ts"]).alias("best")
    )
    rows = best.select(
        *PLAY_KEY,
        "best.track_id",
        "best.duration_ms",
        "best.played_ts",
        utc_date(F.col("best.played_ts")).alias("play_date"),
    )
    return unstored(rows, facts, valid).select(*FACT_COLUMNS)


def earliest_copies(valid: DataFrame) -> DataFrame:
    """Per play key, the copy from the earliest fetched page (then least page, then position)."""
    best = valid.groupBy(*PLAY_KEY).agg(
        F.min(
            F.struct("fetched_at", "page_id", "item_pos", "track_id", "duration_ms", "played_ts")
        ).alias("best")
    )
    return best.select(
        *PLAY_KEY,
        "best.track_id",
        "best.duration_ms",
        "best.played_ts",
        utc_date(F.col("best.played_ts")).alias("play_date"),
    )


def latest_plays(valid: DataFrame, facts: DataFrame, n: int = 50) -> DataFrame:
    """Per listener the ``n`` most recent distinct plays among stored and valid landed plays.

    A stored row wins over landed copies of its key, and among landed copies
    the earliest fetched one wins. Both sides are cut to their own newest
    ``n`` per listener first: a key outside either side's top ``n`` cannot
    reach the merged top ``n``, so the full history is never shuffled.
    """
    cols = [*PLAY_KEY, "track_id", "played_ts"]
    stored = newest_per_listener(facts.select(*cols), n).select(*cols, F.lit(0).alias("source"))
    landed = newest_per_listener(earliest_copies(valid), n).select(*cols, F.lit(1).alias("source"))
    merged = stored.unionByName(landed).groupBy(*PLAY_KEY).agg(
        F.min(F.struct("source", "track_id", "played_ts")).alias("best")
    )
    rows = merged.select(*PLAY_KEY, "best.track_id", "best.played_ts")
    return newest_per_listener(rows, n).select(
        "listener_id", F.col("rank").cast("int").alias("rank"), "played_at", "track_id", "played_ts"
    )
