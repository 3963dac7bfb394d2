"""Landed pages: classification, items and flattened plays against the brute-force reading."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from encore import schemas
from encore.operators import pages as page_ops
from encore.plans import jobs
from tests import oracle
from tests.compare import assert_same_rows, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_read_play_pages(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = oracle.read_play_pages(oracle.table(folder, "play_pages"))
    assert_same_rows(spark_rows(jobs.read_play_pages(spark, folder)), expected, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_bad_pages(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pages = oracle.table(folder, "play_pages")
    expected = []
    for p in oracle.distinct_by(pages, "page_id"):
        status, _, _ = oracle.page_status(p["body"])
        if status != "ok":
            expected.append((p["page_id"], p["listener_id"], oracle.naive(p["fetched_at"]), status, len(p["body"])))
    assert_same_rows(spark_rows(jobs.bad_pages(spark, folder)), expected, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_explode_items(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = [
        (p["page_id"], pos, played_at, has_track)
        for p, pos, played_at, _, has_track in oracle.items(oracle.table(folder, "play_pages"))
    ]
    assert_same_rows(spark_rows(jobs.explode_items(spark, folder)), expected, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_plays(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = [oracle.batch_tuple(r) for r in oracle.flatten_plays(oracle.table(folder, "play_pages"))]
    assert_same_rows(spark_rows(jobs.flatten_plays(spark, folder)), expected, scale)


def page(page_id, body, listener_id=7):
    return (page_id, listener_id, dt.datetime(2025, 1, 1, 12, 0), None, body)


def item(played_at="2025-01-01T10:00:00.000Z", **track):
    base = {"id": "t1", "name": "First Light", "duration_ms": 180000, "artists": [{"name": "Harbor"}]}
    base.update(track)
    return {"played_at": played_at, "track": base}


def odd_pages(spark):
    # Made-up pages for the test, one odd case each.
    bodies = [
        json.dumps({"items": [item()], "limit": 50, "next": None}, indent=4),
        '{"items": [{"track": {"id": "t1"}, "played_at": "2025-01-01T10:00:00Z"}',  # cut off
        json.dumps({"error": {"status": 429, "message": "rate limited"}}),
        json.dumps({"items": []}),
        json.dumps({"items": {"not": "an array"}}),
        "[1, 2, 3]",
        json.dumps({"items": []}) + " trailing text",
        json.dumps(
            {
                "items": [
                    {"played_at": "2025-01-01T10:00:00Z", "track": None},
                    {"played_at": "2025-01-01T10:00:01Z", "track": {}},
                    {"played_at": "2025-01-01T10:00:02Z"},
                    {"played_at": "2025-01-01T10:00:03Z", "track": {"restricted": True}},
                    "not an object",
                    item(artists=[]),
                    item(artists=[{}]),
                    item(artists=None),
                    item(artists=[{"name": "A"}, {"name": "B"}]),
                    item(duration_ms="180000"),
                    item(duration_ms=1.5),
                    item(duration_ms=None),
                    item(played_at="2025-01-01T10:00:00+00:00"),
                    item(played_at="2025-13-45T10:00:00Z"),
                    item(played_at=None),
                    item(name=" Ünïcödé  "),
                    json.dumps(item()),
                    [item()],
                ]
            },
            ensure_ascii=True,
        ),
    ]
    rows = [page(i + 1, b) for i, b in enumerate(bodies)]
    rows.append(page(1, bodies[0]))  # the same file landed twice
    rows.append(page(99, bodies[0], listener_id=None))
    return rows


def test_odd_pages_match_the_brute_force_reading(spark):
    rows = odd_pages(spark)
    df = spark.createDataFrame(rows, schemas.PLAY_PAGES)
    as_dicts = [dict(zip(["page_id", "listener_id", "fetched_at", "after_ms", "body"], r)) for r in rows]
    assert_same_rows(spark_rows(page_ops.read_play_pages(df)), oracle.read_play_pages(as_dicts), "status")
    expected = [oracle.batch_tuple(r) for r in oracle.flatten_plays(as_dicts)]
    assert_same_rows(spark_rows(page_ops.flatten_plays(df)), expected, "flatten")


def test_odd_pages_named_cases(spark):
    df = spark.createDataFrame(odd_pages(spark), schemas.PLAY_PAGES)
    status = {r.page_id: r.status for r in page_ops.read_play_pages(df).collect()}
    assert status == {1: "ok", 2: "corrupt", 3: "no_items", 4: "ok", 5: "no_items", 6: "corrupt", 7: "corrupt", 8: "ok", 99: "ok"}
    flat = {r.item_pos: r for r in page_ops.flatten_plays(df).where("page_id = 8").collect()}
    assert set(flat) == {3, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15}
    assert flat[3].track_id is None
    assert flat[5].artist_name == "Unknown"
    assert flat[6].artist_name is None
    assert flat[7].artist_name == "Unknown"
    assert flat[8].artist_name == "A"
    assert flat[9].duration_ms is None and flat[10].duration_ms is None and flat[11].duration_ms is None
    assert flat[12].played_ts == dt.datetime(2025, 1, 1, 10, 0)
    assert flat[13].played_ts is None
    assert flat[14].played_at is None
    assert flat[15].track_name == " Ünïcödé  "
    items = {r.item_pos: r for r in page_ops.explode_items(df).where("page_id = 8").collect()}
    assert not items[16].has_track and items[16].played_at is None
    assert not items[17].has_track and items[17].played_at is None
    listener = {r.page_id: r.listener_id for r in page_ops.flatten_plays(df).collect()}
    assert listener[99] == 0
