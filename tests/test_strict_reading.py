"""Strings that hold the text of an object, loads that reject whole pages or batches, and track versions."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from encore import schemas
from encore.operators import contract, pages as page_ops, tracks as track_ops
from encore.plans import load
from encore.sources.tables import Warehouse

NOON = dt.datetime(2025, 1, 1, 12)
TRACK = {"id": "t1", "name": "n", "duration_ms": 1000, "artists": [{"id": "a1", "name": "a"}], "album": {"name": "b"}}


def pages_of(spark, *bodies):
    rows = [(i, 7, NOON, None, json.dumps({"items": items})) for i, items in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.PLAY_PAGES)


def documents_of(spark, *bodies):
    rows = [(i, "t1", NOON + dt.timedelta(hours=i), 200, json.dumps(body)) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.TRACK_DOCUMENTS)


def item(minute: int, **changes):
    return {"played_at": f"2025-01-01T10:{minute:02}:00.000Z", "track": {**TRACK, **changes}}


def test_a_track_that_is_a_string_is_no_track(spark):
    pages = pages_of(spark, [item(0), {"played_at": "2025-01-01T10:01:00Z", "track": json.dumps(TRACK)}, item(2)])
    found = {r.item_pos: r.has_track for r in page_ops.explode_items(pages).collect()}
    assert found == {0: True, 1: False, 2: True}
    assert {r.item_pos for r in page_ops.flatten_plays(pages).collect()} == {0, 2}


def test_strings_in_place_of_albums_and_artists(spark):
    album, artists = json.dumps(TRACK["album"]), json.dumps(TRACK["artists"])
    docs = documents_of(
        spark, TRACK, {**TRACK, "album": album}, {**TRACK, "artists": artists}, {**TRACK, "artists": [json.dumps(TRACK["artists"][0])]})
    assert [r.lookup_id for r in track_ops.flatten_tracks(docs).collect()] == [0]
    reasons = {r.lookup_id: r.reason for r in track_ops.skipped_track_documents(docs).collect()}
    assert reasons == {1: "no_album", 2: "no_artists", 3: "bad_first_artist"}


def test_one_bad_play_keeps_its_whole_page_out(spark, work):
    pages = pages_of(spark, [item(0), item(1, duration_ms=0)], [item(2)])
    warehouse = Warehouse(spark, f"{work}/warehouse")
    run = load.run_load(spark, pages, documents_of(spark, TRACK), warehouse, gate="pages")
    assert [r.played_at for r in warehouse.facts().collect()] == ["2025-01-01T10:02:00.000Z"]
    report = spark.read.parquet(f"{warehouse.root}/rejected_pages/run={run.run_id}").collect()
    assert [tuple(r) for r in report] == [(0, "duration_not_positive", 1)]


def test_one_bad_play_keeps_the_whole_batch_out(spark, work):
    pages = pages_of(spark, [item(0), item(1, duration_ms=0)], [item(2)])
    warehouse = Warehouse(spark, f"{work}/warehouse")
    with pytest.raises(contract.ContractViolation):
        load.run_load(spark, pages, documents_of(spark, TRACK), warehouse, gate="batch")
    assert warehouse.facts().isEmpty() and warehouse.tracks().isEmpty()


def test_track_versions_start_where_an_attribute_changes(spark):
    stored = spark.createDataFrame([("t1", "n", "a", "a1", "b", 0), ("t2", None, None, None, None, None)], schemas.TRACKS)
    docs = documents_of(spark, TRACK, {**TRACK, "name": "N"}, {**TRACK, "name": "N"}, TRACK)
    found = track_ops.track_attribute_history(stored, docs).orderBy("track_id", "version").collect()
    at = [None, NOON + dt.timedelta(hours=1), NOON + dt.timedelta(hours=3)]
    assert [(r.track_id, r.version, r.track_name, r.valid_from, r.valid_to) for r in found] == [
        ("t1", 1, "n", at[0], at[1]), ("t1", 2, "N", at[1], at[2]), ("t1", 3, "n", at[2], None), ("t2", 1, None, None, None)]
