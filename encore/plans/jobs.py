"""Job entry points: each takes a session and a data folder and returns a DataFrame.

A data folder holds the landed tables (``play_pages``, ``track_documents``)
and the warehouse as earlier runs left it (``fact_listening_history``,
``dim_tracks``), one Parquet table each. Jobs that load or publish never
write into that folder: they layer their appends, quarantine and documents
over it in a new folder under the session's shared checkpoint root.

Reports are computed as of ``as_of`` (one instant for a whole document);
``REPORT_AS_OF`` is the default cut-off of these entry points.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore import schemas
from encore.operators import (
    charts,
    contract,
    diagnostics,
    history,
    loading,
    pages as page_ops,
    sketches,
    tracks as track_ops,
)
from encore.plans import load, schedule
from encore.session import new_work_dir, use_utc
from encore.sources import landing, merging, sinks
from encore.sources.tables import (
    Warehouse,
    read_documents,
    read_facts,
    read_pages,
    read_tracks,
    stage,
)

REPORT_AS_OF = "2025-01-03T00:00:00Z"
DAYS = 7
TOP_K = 5
LATEST_N = 50


def _inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return read_facts(spark, data_dir), read_tracks(spark, data_dir)


# --- landed pages -------------------------------------------------------------


def read_play_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return page_ops.read_play_pages(read_pages(spark, data_dir))


def bad_pages(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Unreadable landed pages, written to a quarantine folder and returned from it."""
    use_utc(spark)
    folder = quarantine_dir or new_work_dir(spark, "bad-pages")
    return stage(page_ops.bad_pages(read_pages(spark, data_dir)), folder)


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return page_ops.explode_items(read_pages(spark, data_dir))


def flatten_plays(spark: SparkSession, data_dir: str, default_listener_id: int = 0) -> DataFrame:
    use_utc(spark)
    return page_ops.flatten_plays(read_pages(spark, data_dir), default_listener_id)


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.duplicate_landings(read_pages(spark, data_dir), read_documents(spark, data_dir))


def land_raw_pages(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land every distinct page as its own file, then read the landing folder back."""
    use_utc(spark)
    folder = landing_dir or new_work_dir(spark, "landing")
    landing.land_pages(read_pages(spark, data_dir), folder).count()
    return landing.read_landed(spark, folder).select("page_id", "body")


# --- the contract -------------------------------------------------------------


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return page_ops.flatten_plays(read_pages(spark, data_dir))


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_schema(spark, _batch(spark, data_dir).schema)


def contract_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.violation_report(_batch(spark, data_dir))


def enforce_contract_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-or-nothing gate: the batch if every play passes, else ``ContractViolation``."""
    return contract.enforce_strict(_batch(spark, data_dir))


def _tagged(spark: SparkSession, data_dir: str, with_fetch: bool = False) -> DataFrame:
    use_utc(spark)
    return contract.with_reasons(page_ops.flatten_plays(read_pages(spark, data_dir), with_fetch=with_fetch))


def quarantine_valid_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.valid_plays(_tagged(spark, data_dir))


def quarantine_rejected_plays(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected plays with their reasons, written to a quarantine table and returned from it."""
    folder = quarantine_dir or new_work_dir(spark, "rejected")
    rejected = contract.rejected_plays(_tagged(spark, data_dir))
    return stage(rejected, folder, load.REJECTED_SCHEMA)


def validate_landed_page(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    pages = read_pages(spark, data_dir)
    return contract.validate_pages(page_ops.read_play_pages(pages), page_ops.flatten_plays(pages))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.preview(quarantine_valid_plays(spark, data_dir))


# --- one load run, step by step -----------------------------------------------


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return loading.high_water_mark(facts)


def plays_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return loading.plays_after_cursor(_batch(spark, data_dir), loading.high_water_mark(facts))


def _new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return loading.plays_after_cursor(quarantine_valid_plays(spark, data_dir), loading.high_water_mark(facts))


def new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    plays = stage(_new_plays(spark, data_dir), new_work_dir(spark, "plays"))
    return loading.new_facts(plays, facts)


def distinct_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.distinct_track_ids(_new_plays(spark, data_dir))


def uncached_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tracks = _inputs(spark, data_dir)
    return loading.uncached_track_ids(_new_plays(spark, data_dir), tracks)


def lookup_track_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.lookup_track_metadata(uncached_track_ids(spark, data_dir), read_documents(spark, data_dir))


def new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.new_tracks(lookup_track_metadata(spark, data_dir))


def latest_plays(spark: SparkSession, data_dir: str, n: int = LATEST_N) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    valid = contract.valid_plays(_tagged(spark, data_dir, with_fetch=True))
    return loading.latest_plays(valid, facts, n)


# --- track lookups ------------------------------------------------------------


def flatten_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_ops.flatten_tracks(read_documents(spark, data_dir))


def skipped_track_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_ops.skipped_track_documents(read_documents(spark, data_dir))


def relinked_track_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_ops.relinked_track_documents(read_documents(spark, data_dir))


def failed_track_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_ops.failed_track_lookups(read_documents(spark, data_dir))


def stale_track_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tracks = _inputs(spark, data_dir)
    return track_ops.stale_track_attributes(tracks, read_documents(spark, data_dir))


def track_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tracks = _inputs(spark, data_dir)
    return track_ops.track_attribute_history(tracks, read_documents(spark, data_dir))


def shared_name_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tracks = _inputs(spark, data_dir)
    return track_ops.shared_name_tracks(tracks)


# --- whole load runs ----------------------------------------------------------


def _warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> Warehouse:
    return Warehouse(spark, root or new_work_dir(spark, "warehouse"), snapshot=data_dir)


def run_load(spark: SparkSession, data_dir: str, root: str | None = None, **options) -> tuple[Warehouse, load.LoadRun]:
    """One load of the folder's landed tables into a warehouse layered over its stored tables."""
    use_utc(spark)
    warehouse = _warehouse(spark, data_dir, root)
    run = load.run_load(spark, read_pages(spark, data_dir), read_documents(spark, data_dir), warehouse, **options)
    return warehouse, run


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, _ = run_load(spark, data_dir)
    return warehouse.facts()


def incremental_run_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, _ = run_load(spark, data_dir)
    return warehouse.tracks()


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, run = run_load(spark, data_dir)
    return load.counts_frame(spark, load.with_totals(run, warehouse, read_documents(spark, data_dir)))


def capped_incremental_run(spark: SparkSession, data_dir: str, n: int = LATEST_N) -> DataFrame:
    warehouse, _ = run_load(spark, data_dir, cap=n)
    return warehouse.facts()


def strict_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts after a load that takes a page whole or, if any of its plays is bad, not at all."""
    warehouse, _ = run_load(spark, data_dir, gate="pages")
    return warehouse.facts()


def rerun_ignoring_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, _ = run_load(spark, data_dir, use_cursor=False)
    return warehouse.facts()


def replay_runs_in_fetch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts after one cursor-based run per landed page, pages taken in fetch order."""
    facts, _ = _inputs(spark, data_dir)
    valid = stage(contract.valid_plays(_tagged(spark, data_dir, with_fetch=True)), new_work_dir(spark, "plays"))
    appended = loading.replay_in_fetch_order(valid, facts)
    return facts.unionByName(appended)


def concurrent_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts after two loads of the same pages that ran at the same time, as when a retry overlaps a slow run."""
    use_utc(spark)
    warehouse = _warehouse(spark, data_dir)
    pages, documents = read_pages(spark, data_dir), read_documents(spark, data_dir)
    with ThreadPoolExecutor(2) as both:
        for done in [both.submit(load.run_load, spark, pages, documents, warehouse) for _ in range(2)]:
            done.result()
    return warehouse.facts()


def _scheduled(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[Warehouse, DataFrame]:
    warehouse = _warehouse(spark, data_dir, root)
    published = schedule.run_schedule(read_pages(spark, data_dir), read_documents(spark, data_dir), warehouse, days=DAYS, k=TOP_K)
    return warehouse, published


def publish_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stats document after each of the twice-daily loads that the landed pages call for."""
    return _scheduled(spark, data_dir)[1]


def daily_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per day and track, as the scheduled loads keep them."""
    return _scheduled(spark, data_dir)[0].daily_track_counts()


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts after the scheduled loads, once the small files that these left are merged."""
    warehouse, _ = _scheduled(spark, data_dir)
    merging.remove_replaced(warehouse, merging.merge_runs(warehouse))
    return warehouse.facts()


def refresh_and_publish(
    spark: SparkSession, data_dir: str, as_of: str | datetime | None = REPORT_AS_OF, stats_path: str | None = None
) -> DataFrame:
    """Load, then publish the stats document from the refreshed warehouse."""
    warehouse, _ = run_load(spark, data_dir)
    path = stats_path or f"{warehouse.root}/stats"
    document = charts.publish_stats(warehouse.facts(), warehouse.tracks(), as_of, DAYS, TOP_K)
    sinks.write_stats_document(document, path)
    return spark.read.schema(schemas.STATS_DOCUMENT).json(path)


# --- reports ------------------------------------------------------------------


def rolling_window(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return charts.rolling_window(facts, as_of, DAYS)


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, tracks = _inputs(spark, data_dir)
    return charts.enrich_plays(facts, tracks).select(
        "listener_id", "played_at", "track_id", "duration_ms", "played_ts", "track_name", "artist_name", "album_name"
    )


def _chart(spark, data_dir, kind, by=None, as_of=REPORT_AS_OF):
    facts, tracks = _inputs(spark, data_dir)
    return charts.chart(facts, tracks, kind, as_of, DAYS, TOP_K, by)


def top_artists_weekly(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return _chart(spark, data_dir, "artists", as_of=as_of)


def top_tracks_weekly(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return _chart(spark, data_dir, "tracks", as_of=as_of)


def top_albums_weekly(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return _chart(spark, data_dir, "albums", as_of=as_of)


def top_artists_per_listener(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return _chart(spark, data_dir, "artists", ["listener_id"], as_of)


def top_tracks_per_listener(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return _chart(spark, data_dir, "tracks", ["listener_id"], as_of)


def top_albums_per_listener(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return _chart(spark, data_dir, "albums", ["listener_id"], as_of)


def total_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return charts.listening_time(facts).select("total_ms", "total_listening_time")


def listening_time_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return history.listening_time_per_listener(facts)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return history.listening_sessions(facts)


def daily_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return history.daily_listening_time(facts)


def iso_week_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return history.iso_week_listening_time(facts)


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return history.daily_active_listeners(facts)


def listener_reach_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, tracks = _inputs(spark, data_dir)
    return history.listener_reach_per_week(facts, tracks)


def iso_week_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, tracks = _inputs(spark, data_dir)
    return charts.iso_week_top_artists(facts, tracks, TOP_K)


def weekly_reset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, tracks = _inputs(spark, data_dir)
    return charts.weekly_reset_stats(facts, tracks, TOP_K)


def rolling_chart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, tracks = _inputs(spark, data_dir)
    return charts.rolling_chart_snapshots(facts, tracks, TOP_K, DAYS)


def unresolved_track_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, tracks = _inputs(spark, data_dir)
    return history.unresolved_track_plays(facts, tracks)


def publish_stats(
    spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, stats_path: str | None = None
) -> DataFrame:
    """Overwrite the stats document and return it as published."""
    facts, tracks = _inputs(spark, data_dir)
    path = stats_path or f"{new_work_dir(spark, 'stats')}/stats"
    sinks.write_stats_document(charts.publish_stats(facts, tracks, as_of, DAYS, TOP_K), path)
    return spark.read.schema(schemas.STATS_DOCUMENT).json(path)


def publish_stats_per_listener(
    spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF, stats_path: str | None = None
) -> DataFrame:
    """One stats document per listener, written as JSON Lines (one document per line)."""
    facts, tracks = _inputs(spark, data_dir)
    path = stats_path or f"{new_work_dir(spark, 'stats')}/per-listener"
    document = charts.publish_stats(facts, tracks, as_of, DAYS, TOP_K, by=["listener_id"])
    sinks.write_stats(document, path)
    schema = T.StructType([T.StructField("listener_id", T.LongType())] + schemas.STATS_DOCUMENT.fields)
    return spark.read.schema(schema).json(path)


# --- diagnostics --------------------------------------------------------------


def conflicting_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return diagnostics.conflicting_replays(quarantine_valid_plays(spark, data_dir), facts)


def late_plays_behind_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    plays = stage(quarantine_valid_plays(spark, data_dir), new_work_dir(spark, "plays"))
    return diagnostics.late_plays_behind_cursor(plays, facts)


def future_dated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = contract.valid_plays(_tagged(spark, data_dir, with_fetch=True))
    return diagnostics.future_dated_plays(valid)


# --- approximate reports ------------------------------------------------------


def approx_distinct_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, tracks = _inputs(spark, data_dir)
    return sketches.approx_distinct_listeners_per_artist(facts, tracks)


def approx_listening_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return sketches.approx_listening_time_quantiles(facts)


def approx_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _inputs(spark, data_dir)
    return sketches.approx_top_tracks(facts)


def approx_weekly_top_artists(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    facts, tracks = _inputs(spark, data_dir)
    return sketches.approx_weekly_top_artists(facts, tracks, as_of, DAYS, TOP_K)

