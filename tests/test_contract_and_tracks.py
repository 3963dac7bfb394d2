"""The play contract and the track documents, against the brute-force reading."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from encore import schemas
from encore.operators import contract
from encore.plans import jobs
from tests import oracle
from tests.compare import assert_same_rows, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_violation_report_and_quarantine(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    flat = oracle.flatten_plays(oracle.table(folder, "play_pages"))
    counts = {rule: 0 for rule in oracle.RULES}
    rejected, valid = [], []
    for row in flat:
        broken = oracle.reasons(row)
        for rule in broken:
            counts[rule] += 1
        (rejected.append((*oracle.batch_tuple(row), tuple(broken))) if broken else valid.append(oracle.batch_tuple(row)))
    assert_same_rows(spark_rows(jobs.contract_violation_report(spark, folder)), list(counts.items()), "report")
    assert_same_rows(spark_rows(jobs.quarantine_valid_plays(spark, folder)), valid, "valid")
    assert_same_rows(spark_rows(jobs.quarantine_rejected_plays(spark, folder)), rejected, "rejected")
    assert len(valid) + len(rejected) == len(flat)


def test_strict_gate_raises_with_report(spark, sf001):
    with pytest.raises(contract.ContractViolation) as err:
        jobs.enforce_contract_strict(spark, sf001)
    assert err.value.report["duration_not_positive"] > 0
    assert "duration_not_positive" in str(err.value)


def test_strict_gate_passes_clean_and_empty_batches(spark):
    row = (1, 0, 7, "2025-01-01T10:00:00.000Z", "t1", "n", "a", 1000, dt.datetime(2025, 1, 1, 10))
    clean = spark.createDataFrame([row], schemas.PLAY_BATCH)
    assert contract.enforce_strict(clean).count() == 1
    empty = spark.createDataFrame([], schemas.PLAY_BATCH)
    assert contract.enforce_strict(empty).count() == 0


def test_check_schema(spark, sf001):
    rows = {r.column_name: r for r in jobs.check_schema(spark, sf001).collect()}
    assert set(rows) == {"played_at", "track_id", "track_name", "artist_name", "duration_ms"}
    assert all(r.present and r.type_ok for r in rows.values())
    wrong = spark.createDataFrame([], "played_at string, track_id string, duration_ms string")
    bad = {r.column_name: r for r in contract.check_schema(spark, wrong.schema).collect()}
    assert not bad["track_name"].present and not bad["duration_ms"].type_ok and bad["played_at"].type_ok


@pytest.mark.parametrize("scale", SCALES)
def test_validate_landed_page(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pages = oracle.table(folder, "play_pages")
    flat = oracle.flatten_plays(pages)
    expected = []
    for p in oracle.distinct_by(pages, "page_id"):
        status, _, _ = oracle.page_status(p["body"])
        mine = [r for r in flat if r["page_id"] == p["page_id"]]
        bad = sum(1 for r in mine if oracle.reasons(r))
        expected.append((p["page_id"], len(mine), bad, status in ("ok", "no_items") and bad == 0))
    assert_same_rows(spark_rows(jobs.validate_landed_page(spark, folder)), expected, scale)


def test_preview_rows(spark, sf001):
    valid = oracle.valid_plays(oracle.table(sf001, "play_pages"))
    valid.sort(key=lambda r: (r["listener_id"], r["played_at"], r["page_id"], r["item_pos"]))
    expected = [
        (i + 1, r["listener_id"], r["played_at"], r["track_id"], r["track_name"], r["artist_name"], r["duration_ms"])
        for i, r in enumerate(valid[:3])
    ]
    assert_same_rows(spark_rows(jobs.preview_rows(spark, sf001)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_and_skipped_tracks(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    docs = oracle.table(folder, "track_documents")
    assert_same_rows(spark_rows(jobs.flatten_tracks(spark, folder)), oracle.flatten_tracks(docs), "usable")
    skipped = []
    for d in oracle.distinct_by(docs, "lookup_id"):
        usable, reason, _ = oracle.document_fields(d)
        if d["http_status"] == 200 and not usable:
            skipped.append((d["lookup_id"], d["track_id"], reason))
    assert_same_rows(spark_rows(jobs.skipped_track_documents(spark, folder)), skipped, "skipped")


@pytest.mark.parametrize("scale", SCALES)
def test_track_lookup_diagnostics(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    docs = oracle.table(folder, "track_documents")
    usable = oracle.flatten_tracks(docs)
    resolved = {row[1] for row in usable}
    failed = {}
    for d in docs:
        if d["track_id"] not in resolved:
            ids, statuses = failed.setdefault(d["track_id"], (set(), set()))
            ids.add(d["lookup_id"])
            statuses.add(d["http_status"])
    expected = [(t, len(ids), sorted(st)) for t, (ids, st) in failed.items()]
    assert_same_rows(spark_rows(jobs.failed_track_lookups(spark, folder)), expected, "failed")

    by_lookup = {d["lookup_id"]: d for d in docs}
    relinked = []
    for row in usable:
        body = oracle.strict(by_lookup[row[0]]["body"])[1]
        if isinstance(body.get("id"), str) and body["id"] != row[1]:
            relinked.append((row[0], row[1], body["id"]))
    assert_same_rows(spark_rows(jobs.relinked_track_documents(spark, folder)), relinked, "relinked")

    stored = {t[0]: t[1:] for t in oracle.track_tuples(oracle.table(folder, "dim_tracks"))}
    latest = {}
    for row in usable:
        d = by_lookup[row[0]]
        k = (d["fetched_at"], d["lookup_id"])
        if row[1] not in latest or k > latest[row[1]][0]:
            latest[row[1]] = (k, row[2:])
    stale = []
    for tid, (_, attrs) in latest.items():
        if tid in stored and stored[tid] != attrs:
            stale.append((tid, stored[tid][4], attrs[4], stored[tid][:4] != attrs[:4]))
    assert_same_rows(spark_rows(jobs.stale_track_attributes(spark, folder)), stale, "stale")
