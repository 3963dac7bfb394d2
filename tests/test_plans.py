"""Physical plans: built-in expressions only, filters at the scan, partial aggregates, bounded top-k."""

from __future__ import annotations

import re

import pytest

from encore.operators import loading
from encore.plans import jobs


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


REPORTS = [
    "top_artists_weekly",
    "top_tracks_per_listener",
    "publish_stats",
    "weekly_reset_stats",
    "rolling_chart_snapshots",
    "flatten_plays",
    "quarantine_rejected_plays",
    "new_facts",
    "latest_plays",
    "replay_runs_in_fetch_order",
    "approx_distinct_listeners_per_artist",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_the_data_path(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_window_bounds_reach_the_scan(spark, sf0001):
    text = plan(jobs.rolling_window(spark, sf0001))
    assert "GreaterThanOrEqual(play_date" in text and "GreaterThanOrEqual(played_ts" in text


def test_charts_count_per_track_before_the_join(spark, sf0001):
    text = plan(jobs.top_artists_weekly(spark, sf0001))
    assert "partial_count" in text and "TakeOrderedAndProject" in text
    assert text.index("partial_count") > text.index("Join")


def test_per_listener_top_k_is_limited_before_the_shuffle(spark, sf0001):
    for name in ("top_artists_per_listener", "latest_plays"):
        text = plan(getattr(jobs, name)(spark, sf0001))
        assert "WindowGroupLimit" in text, name


def test_new_plays_are_compared_with_stored_plays_of_their_dates_only(spark, sf0001, work):
    facts, _ = jobs._inputs(spark, sf0001)
    facts.write.partitionBy("play_date").parquet(f"{work}/facts")
    jobs.quarantine_valid_plays(spark, sf0001).write.parquet(f"{work}/plays")
    text = plan(loading.new_facts(spark.read.parquet(f"{work}/plays"), spark.read.schema(facts.schema).parquet(f"{work}/facts")))
    filters = next(line for line in text.splitlines() if line.startswith("PartitionFilters") and "dynamicpruning" in line)
    assert "play_date" in filters and ">=" in filters and "<=" in filters


def test_copies_of_pages_are_removed_by_hash(spark, sf0001):
    assert "SortAggregate" not in plan(jobs.flatten_plays(spark, sf0001))


def test_document_charts_share_one_rollup_and_limit_before_the_shuffle(spark, sf0001):
    from encore.operators import charts

    facts, tracks = jobs._inputs(spark, sf0001)
    text = plan(charts.publish_stats(facts, tracks, jobs.REPORT_AS_OF))
    assert "Expand" in text and "WindowGroupLimit" in text
    scans = re.findall(r"^\(\d+\) Scan parquet", text, re.M)
    assert len(scans) <= 3
