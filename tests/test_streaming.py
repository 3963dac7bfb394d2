"""The ingest stream: equal to the batch reading, restart-safe, and exactly-once per micro-batch."""

from __future__ import annotations

import collections
import datetime as dt
import os
import pathlib

import pytest
from encore.operators import  loading
from encore.operators import pages as page_ops
from encore.plans.load import REJECTED_SCHEMA
from encore.sources.tables import  read_pages
from encore.streaming.ingest import (
    start_dedup_within_watermark,
)
from tests import oracle


def expected_stream_facts(folder, pages=None):
    pages, facts = pages or oracle.table(folder, "play_pages"), oracle.table(folder, "fact_listening_history")
    stored = {(f["listener_id"], f["played_at"]) for f in facts}
    best = {}
    for r in oracle.valid_plays(pages):
        k = (r["listener_id"], r["played_at"])
        order = (r["fetched_at"], r["page_id"], r["item_pos"])
        if k not in stored and (k not in best or order < best[k][0]):
            best[k] = (order, r)
    rows = oracle.stored_tuples(facts)
    for k, (_, r) in best.items():
        rows.append(oracle.fact_tuple(k[0], k[1], r["track_id"], r["duration_ms"], r["played_ts"]))
    return rows


def expected_stream_tracks(folder, pages=None):
    pages, tracks = pages or oracle.table(folder, "play_pages"), oracle.table(folder, "dim_tracks")
    docs = oracle.table(folder, "track_documents")
    facts = oracle.table(folder, "fact_listening_history")
    return oracle.track_tuples(tracks) + oracle.new_tracks(pages, facts, tracks, docs, plays=oracle.valid_plays(pages))


def expected_chart_log(folder):
    """Every window's plays counted anew after each stretch of pages."""
    stretches, read, before, log = collections.defaultdict(list), [], {}, []
    for page in oracle.table(folder, "play_pages"):
        at = oracle.naive(page["fetched_at"])
        stretches[at.replace(hour=at.hour // 12 * 12, minute=0, second=0, microsecond=0)].append(page)

    def windows(facts, tracks):
        artist, out = {t[0]: t[2] for t in tracks}, collections.defaultdict(collections.Counter)
        for f in facts:
            if f[2] in artist:
                slot = f[4].replace(hour=f[4].hour // 12 * 12, minute=0, second=0, microsecond=0)
                for i in range(14):
                    out[slot - dt.timedelta(hours=12 * i)][artist[f[2]]] += 1
        return out

    before = windows(oracle.stored_tuples(oracle.table(folder, "fact_listening_history")), oracle.track_tuples(oracle.table(folder, "dim_tracks")))
    for start in sorted(stretches):
        read += stretches[start]
        now = windows(expected_stream_facts(folder, read), expected_stream_tracks(folder, read))
        for window, plays in now.items():
            if plays.total() > before.get(window, collections.Counter()).total():
                best = sorted(plays.items(), key=lambda p: (-p[1], p[0] is None, p[0] or ""))[:5]
                log += [(start, window, window + dt.timedelta(days=7), i, *p) for i, p in enumerate(best, 1)]
        before = now
    return log


def test_keys_of_a_watermark_are_kept_in_few_partitions(spark, sf0001, work):
    session, before = spark.newSession(), "50"
    session.conf.set("spark.sql.shuffle.partitions", before)
    read_pages(session, sf0001).write.parquet(f"{work}/pages")
    start_dedup_within_watermark(session, f"{work}/pages", f"{work}/out", f"{work}/checkpoint", state_partitions=3).awaitTermination()
    kept = [p.name for p in pathlib.Path(f"{work}/checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert sorted(kept) == ["0", "1", "2"]
    assert session.conf.get("spark.sql.shuffle.partitions") == before


@pytest.mark.parametrize("body, status", [
    ("{'error': 1}", "corrupt"), ('{"items": []} {"a":1}', "corrupt"), ('{"items":[]} x}', "corrupt"), ('{"items":[]', "corrupt"),
    ('[{"items": []}]', "corrupt"), ('{"error": {"status": 500}}', "no_items"), (' {"items": []}\n', "ok"),
    ('{"items": []}, "x": 1', "corrupt"), ('{"items": []},"end":1} junk', "corrupt"), ('{"items": 5}', "no_items"), ("{'items': 5}", "corrupt"),
    ('{"items": [], "x": "\t"}', "corrupt"), ("{}", "no_items"), ("", "corrupt"), ("null", "corrupt"), (None, "corrupt"),
])
def test_only_one_valid_json_object_is_a_page(spark, body, status):
    row = (1, 2, None, None, body)
    frame = spark.createDataFrame([row], "page_id long, listener_id long, fetched_at timestamp, after_ms long, body string")
    assert page_ops.read_play_pages(frame).first()["status"] == status
