"""Brute-force, row-by-row versions of the jobs, in plain Python.

They follow the stated semantics directly (strict ``json.loads``, loops over
pages in order) and serve only as the expected side of comparisons.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

RULES = [
    "played_at_null",
    "played_at_pattern",
    "played_at_unparsed",
    "track_id_null",
    "track_name_null",
    "artist_name_null",
    "duration_null",
    "duration_not_positive",
]
PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}T.*Z$")
UTC = dt.timezone.utc


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def strict(text):
    def bad(value):
        raise ValueError(value)

    if text is None:
        return ("bad", None)
    try:
        return ("ok", json.loads(text, parse_constant=bad))
    except (ValueError, TypeError):
        return ("bad", None)


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return ts


def parse_played_at(text):
    try:
        value = dt.datetime.fromisoformat(text or "")
    except ValueError:
        return None
    if "T" not in text or value.tzinfo is None:
        return None
    value = value.astimezone(UTC).replace(tzinfo=None)
    return value.replace(microsecond=value.microsecond // 1000 * 1000)


def epoch_ms(ts):
    return (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)


def distinct_by(rows, key):
    seen, out = set(), []
    for row in rows:
        if row[key] not in seen:
            seen.add(row[key])
            out.append(row)
    return out


def page_status(body):
    state, doc = strict(body)
    if state == "bad" or not isinstance(doc, dict):
        return "corrupt", 0, None
    if isinstance(doc.get("items"), list):
        return "ok", len(doc["items"]), doc["items"]
    return "no_items", 0, None


def read_play_pages(pages):
    out = []
    for p in distinct_by(pages, "page_id"):
        status, n, _ = page_status(p["body"])
        out.append((p["page_id"], p["listener_id"], naive(p["fetched_at"]), status, n))
    return out


def items(pages):
    for p in distinct_by(pages, "page_id"):
        status, _, elements = page_status(p["body"])
        if status != "ok":
            continue
        for pos, item in enumerate(elements):
            if isinstance(item, dict):
                track = item.get("track")
                yield p, pos, as_text(item.get("played_at")), track, isinstance(track, dict) and len(track) > 0
            else:
                yield p, pos, None, None, False


def flatten_plays(pages, default_listener_id=0):
    out = []
    for p, pos, played_at, track, has_track in items(pages):
        if not has_track:
            continue
        artists = track.get("artists")
        if isinstance(artists, list) and artists:
            first = artists[0]
            artist = as_text(first.get("name")) if isinstance(first, dict) else None
        else:
            artist = "Unknown"
        duration = track.get("duration_ms")
        if not (isinstance(duration, int) and not isinstance(duration, bool) and -(2**63) <= duration < 2**63):
            duration = None
        listener = p["listener_id"] if p["listener_id"] is not None else default_listener_id
        out.append(
            {
                "page_id": p["page_id"],
                "item_pos": pos,
                "listener_id": listener,
                "played_at": played_at,
                "track_id": as_text(track.get("id")),
                "track_name": as_text(track.get("name")),
                "artist_name": artist,
                "duration_ms": duration,
                "played_ts": parse_played_at(played_at),
                "fetched_at": naive(p["fetched_at"]),
            }
        )
    return out


def reasons(row):
    broken = []
    pa, ts, d = row["played_at"], row["played_ts"], row["duration_ms"]
    if pa is None:
        broken.append("played_at_null")
    if pa is not None and not PATTERN.search(pa):
        broken.append("played_at_pattern")
    if pa is not None and ts is None:
        broken.append("played_at_unparsed")
    if row["track_id"] is None:
        broken.append("track_id_null")
    if row["track_name"] is None:
        broken.append("track_name_null")
    if row["artist_name"] is None:
        broken.append("artist_name_null")
    if d is None:
        broken.append("duration_null")
    if d is not None and d <= 0:
        broken.append("duration_not_positive")
    return sorted(broken)


BATCH = ["page_id", "item_pos", "listener_id", "played_at", "track_id", "track_name", "artist_name", "duration_ms", "played_ts"]


def batch_tuple(row):
    return tuple(row[c] for c in BATCH)


def valid_plays(pages):
    return [r for r in flatten_plays(pages) if not reasons(r)]


def cursors(facts):
    out = {}
    for f in facts:
        ms = epoch_ms(naive(f["played_ts"]))
        out[f["listener_id"]] = max(out.get(f["listener_id"], ms), ms)
    return out


def fact_tuple(listener, played_at, track_id, duration, ts):
    return (listener, played_at, track_id, duration, ts, ts.date())


def stored_tuples(facts):
    return [
        (f["listener_id"], f["played_at"], f["track_id"], f["duration_ms"], naive(f["played_ts"]), f["play_date"])
        for f in facts
    ]


def new_facts(pages, facts, use_cursor=True):
    cur = cursors(facts)
    stored = {(f["listener_id"], f["played_at"]) for f in facts}
    best = {}
    for r in valid_plays(pages):
        c = cur.get(r["listener_id"])
        if use_cursor and c is not None and epoch_ms(r["played_ts"]) <= c:
            continue
        k = (r["listener_id"], r["played_at"])
        cand = (r["track_id"], r["duration_ms"], r["played_ts"])
        if k not in best or cand[:2] < best[k][:2]:
            best[k] = cand
    return [fact_tuple(k[0], k[1], v[0], v[1], v[2]) for k, v in best.items() if k not in stored]


def new_plays(pages, facts):
    cur = cursors(facts)
    return [
        r
        for r in valid_plays(pages)
        if cur.get(r["listener_id"]) is None or epoch_ms(r["played_ts"]) > cur[r["listener_id"]]
    ]


def document_fields(doc_row):
    """(usable, reason, attributes) of one lookup, following the dimension rules."""
    if doc_row["http_status"] != 200:
        return False, None, None
    state, body = strict(doc_row["body"])
    if state == "bad" or not isinstance(body, dict):
        return False, "not_json", None
    if "name" not in body:
        return False, "no_name", None
    album = body.get("album")
    if not (isinstance(album, dict) and "name" in album):
        return False, "no_album", None
    artists = body.get("artists")
    if not (isinstance(artists, list) and artists):
        return False, "no_artists", None
    first = artists[0]
    if not (isinstance(first, dict) and "id" in first and "name" in first):
        return False, "bad_first_artist", None
    popularity = body["popularity"] if "popularity" in body else 0
    if popularity is not None and not (isinstance(popularity, int) and not isinstance(popularity, bool)):
        popularity = None
    attrs = (
        as_text(body.get("name")),
        as_text(first.get("name")),
        as_text(first.get("id")),
        as_text(album.get("name")),
        popularity,
    )
    return True, None, attrs


def flatten_tracks(documents):
    out = []
    for d in distinct_by(documents, "lookup_id"):
        usable, _, attrs = document_fields(d)
        if usable:
            out.append((d["lookup_id"], d["track_id"], *attrs))
    return out


def least_nulls_last(rows):
    def k(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    return min(rows, key=k)


def new_tracks(pages, facts, tracks, documents, plays=None):
    known = {t["track_id"] for t in tracks}
    plays = new_plays(pages, facts) if plays is None else plays
    uncached = {r["track_id"] for r in plays} - known
    by_id = {}
    for row in flatten_tracks(documents):
        if row[1] in uncached:
            by_id.setdefault(row[1], []).append(row[2:])
    return [(tid, *least_nulls_last(rows)) for tid, rows in by_id.items()]


def track_tuples(tracks):
    return [
        (t["track_id"], t["track_name"], t["artist_name"], t["artist_id"], t["album_name"], t["popularity"])
        for t in tracks
    ]
