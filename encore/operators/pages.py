"""Landed play pages: classify each file, explode its items and flatten them into plays.

Bodies are parsed once against a declared schema with strict JSON options:
``items`` as an array of ``(played_at, track)`` objects, with ``track`` kept
as raw text until its keys are tested (a missing, null or empty track is
dropped, while a non-empty track with the wrong fields stays and meets the
contract). An element that is not an object fails that reading for its whole
page; only such pages are read a second time, with ``items`` as raw texts
parsed one by one, so a bad element cannot spoil its page.

Copies of a landed file share their ``page_id``. They are removed after
flattening, as equal rows among the narrow play rows, rather than on the raw bodies, so the
shuffle carries a few columns instead of whole pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import JSON_OPTIONS, ends_with_its_value, is_nonempty_object, once, parse_played_at

OK, NO_ITEMS, CORRUPT = "ok", "no_items", "corrupt"


def _parsed_ok(doc: F.Column) -> F.Column:
    return doc.isNotNull() & doc["_corrupt_record"].isNull()


def classify_pages(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every landed row with ``status``, ``n_items`` and its ``items``; no deduplication.

    ``items`` is an array of ``(played_at, track)`` structs, null for an
    element that is not an object. ``keep`` names further columns to keep.
    """
    pages = pages.select("page_id", "listener_id", "fetched_at", "body", *keep)
    parsed = once(pages, "doc", F.from_json("body", schemas.PAGE_JSON, JSON_OPTIONS))
    parsed = once(parsed, "whole", ends_with_its_value(F.col("body")))
    fast_ok = _parsed_ok(F.col("doc")) & F.col("whole")
    # Only pages the first reading rejects are read again: with raw items
    # (an element that is not an object), as a bare object (items not an
    # array), or not at all (corrupt text).
    unread = F.col("whole") & ~_parsed_ok(F.col("doc"))
    second = once(parsed, "raw", F.when(unread, F.from_json("body", schemas.PAGE_RAW_ITEMS_JSON, JSON_OPTIONS)))
    raw_ok = _parsed_ok(F.col("raw"))
    bare = F.from_json("body", "error string, _corrupt_record string", JSON_OPTIONS)
    status = (
        F.when(~F.col("whole"), F.lit(CORRUPT))
        .when(fast_ok, F.when(F.col("doc.items").isNotNull(), F.lit(OK)).otherwise(F.lit(NO_ITEMS)))
        .when(raw_ok, F.when(F.col("raw.items").isNotNull(), F.lit(OK)).otherwise(F.lit(NO_ITEMS)))
        .when(_parsed_ok(bare), F.lit(NO_ITEMS))
        .otherwise(F.lit(CORRUPT))
    )
    second = once(second, "status", status)
    one_by_one = F.transform(F.col("raw.items"), lambda x: F.from_json(x, schemas.ITEM_JSON))
    # Raw texts lose the quotes of a string element, so a string holding object
    # text would read as an object; each element's JSON kind is taken from a
    # Variant reading of the page (left as is if that reading fails).
    kinds = F.expr("transform(try_variant_get(try_parse_json(body), '$.items', 'array<variant>'), e -> schema_of_variant(e))")
    objects_only = F.zip_with(one_by_one, kinds, lambda x, kind: F.when(kind.startswith("OBJECT"), x))
    items = F.when(fast_ok, F.col("doc.items")).otherwise(F.when(kinds.isNull(), one_by_one).otherwise(objects_only))
    # Likewise a track that is a string holding object text; only pages with such a track are read for it.
    track_kinds = F.expr(
        "transform(try_variant_get(try_parse_json(body), '$.items', 'array<variant>'),"
        " e -> schema_of_variant(try_variant_get(e, '$.track', 'variant')))")
    no_text = F.zip_with(items, track_kinds, lambda x, kind: F.when(kind == "STRING", x.withField("track", F.lit(None).cast("string"))).otherwise(x))
    has_text = F.col("body").rlike(r'"track"\s*:\s*"') & track_kinds.isNotNull()
    items = F.when(has_text, no_text).otherwise(items)
    read = once(second, "items", F.when(F.col("status") == OK, items))
    n_items = F.coalesce(F.size("items"), F.lit(0)).cast("int")
    return read.select("page_id", "listener_id", "fetched_at", "body", "status", F.greatest(n_items, F.lit(0)).alias("n_items"), "items", *keep)


def read_play_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct page: ``page_id, listener_id, fetched_at, status, n_items``."""
    return (
        classify_pages(pages)
        .select("page_id", "listener_id", "fetched_at", "status", "n_items")
        .distinct()
    )


def bad_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages that are cut off or carry no items, with their length in code points."""
    return (
        classify_pages(pages)
        .where(F.col("status") != OK)
        .select(
            "page_id",
            "listener_id",
            "fetched_at",
            F.col("status").alias("reason"),
            F.char_length("body").cast("int").alias("n_chars"),
        )
        .distinct()
    )


def page_items(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per item of every parsed page (copies not yet removed)."""
    ok = classify_pages(pages, keep).where(F.col("status") == OK)
    exploded = ok.select(
        "page_id", "listener_id", "fetched_at", *keep, F.posexplode("items").alias("item_pos", "item")
    )
    return once(exploded, "has_track", is_nonempty_object(F.col("item.track"))).select(
        "page_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        "listener_id",
        "fetched_at",
        F.col("item.played_at").alias("played_at"),
        F.col("item.track").alias("track_json"),
        "has_track",
        *keep,
    )


def explode_items(pages: DataFrame) -> DataFrame:
    """``page_id, item_pos, played_at, has_track`` for every item of every distinct parsed page."""
    return (
        page_items(pages)
        .select("page_id", "item_pos", "played_at", "has_track")
        .distinct()
    )


def first_artist_name(track_json: F.Column, artists: F.Column) -> F.Column:
    """The first artist's name; ``'Unknown'`` only when the list is missing, null or empty.

    ``artists`` is the parsed list. It is null both when the list is absent
    and when an element is not an object; only then is the raw list read, to
    tell a non-empty list (whose first element may lack a name) from none.
    """
    raw = F.from_json(track_json, "artists string")["artists"]
    raw_size = F.coalesce(F.json_array_length(raw), F.lit(0))
    from_raw = F.when(raw_size > 0, F.get_json_object(raw, "$[0].name")).otherwise(F.lit("Unknown"))
    return (
        F.when(F.size(artists) > 0, F.get(artists, 0)["name"])
        .when(artists.isNotNull(), F.lit("Unknown"))
        .otherwise(from_raw)
    )


def flatten_plays(
    pages: DataFrame,
    default_listener_id: int = 0,
    with_fetch: bool = False,
    dedupe: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The play batch: items with a usable track, flattened into the contract columns.

    ``with_fetch`` keeps the page's ``fetched_at`` for jobs that pick the
    earliest copy of a play. ``dedupe=False`` skips removing copies of a
    landed file, for a stream whose files are landed once each. ``keep`` names
    further columns of the pages that their plays keep.
    """
    items = once(page_items(pages, keep).where("has_track"), "track", F.from_json("track_json", schemas.TRACK_JSON))
    items = once(items, "played_ts", parse_played_at(F.col("played_at")))
    track = F.col("track")
    cols = [
        "page_id",
        "item_pos",
        F.coalesce("listener_id", F.lit(default_listener_id).cast("long")).alias("listener_id"),
        "played_at",
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        first_artist_name(F.col("track_json"), track["artists"]).alias("artist_name"),
        track["duration_ms"].alias("duration_ms"),
        "played_ts",
    ]
    if with_fetch:
        cols.append("fetched_at")
    flat = items.select(*cols, *keep)
    return flat.distinct() if dedupe else flat


def page_rows(pages: DataFrame, default_listener_id: int = 0) -> DataFrame:
    """Every distinct page with its items flattened: one row per item, one per page without items.

    Each row carries its page's ``status`` and ``n_items`` and the item's
    ``has_track``; the play columns are those of ``flatten_plays`` (null on a
    page's own row). A load reads the pages once through this and takes both
    its play batch (``has_track`` rows) and its page counts from it.
    """
    classified = classify_pages(pages)
    exploded = classified.select(
        "page_id", "listener_id", "fetched_at", "status", "n_items",
        F.posexplode_outer("items").alias("item_pos", "item"),
    )
    track_json, played_at, track = F.col("item.track"), F.col("item.played_at"), F.col("parsed")
    exploded = once(exploded, "parsed", F.from_json(track_json, schemas.TRACK_JSON))
    exploded = once(exploded, "played_ts", parse_played_at(played_at))
    rows = exploded.select(
        "page_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.coalesce("listener_id", F.lit(default_listener_id).cast("long")).alias("listener_id"),
        played_at.alias("played_at"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        first_artist_name(track_json, track["artists"]).alias("artist_name"),
        track["duration_ms"].alias("duration_ms"),
        "played_ts",
        "fetched_at",
        "status",
        "n_items",
        (F.col("item_pos").isNotNull() & is_nonempty_object(track_json)).alias("has_track"),
    )
    return rows.distinct()


def duplicate_landings(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Ids landed more than once: ``source, id, copies``."""

    def repeated(df: DataFrame, key: str, source: str) -> DataFrame:
        return (
            df.groupBy(F.col(key).alias("id"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "id", "copies")
        )

    return repeated(pages, "page_id", "play_pages").unionByName(
        repeated(documents, "lookup_id", "track_documents")
    )
