"""Landed track lookups: usable documents become dimension rows, the rest are counted.

A document is usable when the lookup answered 200 and the body is a JSON
object with a ``name``, an ``album`` object with a ``name``, and a non-empty
``artists`` array whose first element has ``id`` and ``name``. Key presence is
read from the raw text, so a key holding JSON null still counts as present.
The dimension row is keyed by the id that was requested, never the body's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import JSON_OPTIONS, ends_with_its_value, has_key, once

# Reasons a successful lookup gives no row, in the order they are tested.
SKIP_REASONS = ["not_json", "no_name", "no_album", "no_artists", "bad_first_artist"]

TRACK_ATTRIBUTES = ["track_name", "artist_name", "artist_id", "album_name", "popularity"]


def _is(kind: str, path: str) -> Column:
    """The body's value at ``path`` is an object or array, not a string that holds the text of one.

    Only bodies with a string in such a place are read for it.
    """
    found = F.expr(f"schema_of_variant(try_variant_get(try_parse_json(body), '{path}', 'variant'))")
    text = F.col("body").rlike(r'"(?:album|artists)"\s*:\s*\[?\s*"')
    return F.when(text, F.coalesce(found.startswith(kind), F.lit(False))).otherwise(F.lit(True))


def examine_documents(documents: DataFrame) -> DataFrame:
    """Each landed lookup with its parsed fields and ``skip_reason`` (null when usable); copies are not removed."""
    documents = documents.select("lookup_id", "track_id", "fetched_at", "http_status", "body")
    parsed = once(documents, "doc", F.from_json("body", schemas.DOCUMENT_JSON, JSON_OPTIONS))
    first = F.get_json_object(F.col("doc.artists"), "$[0]")
    parsed = once(parsed, "first_artist", first)
    bare = F.from_json("body", "error string, _corrupt_record string", JSON_OPTIONS)
    valid = ends_with_its_value(F.col("body")) & bare.isNotNull() & bare["_corrupt_record"].isNull()
    reason = (
        F.when(F.col("body").isNull() | ~valid, F.lit("not_json"))
        .when(~has_key(F.col("body"), "name"), F.lit("no_name"))
        .when(~(has_key(F.col("doc.album"), "name") & _is("OBJECT", "$.album")), F.lit("no_album"))
        .when((F.coalesce(F.json_array_length("doc.artists"), F.lit(0)) == 0) | ~_is("ARRAY", "$.artists"), F.lit("no_artists"))
        .when(
            ~(has_key(F.col("first_artist"), "id") & has_key(F.col("first_artist"), "name") & _is("OBJECT", "$.artists[0]")),
            F.lit("bad_first_artist"),
        )
    )
    artist = F.from_json("first_artist", schemas.ARTIST_JSON)
    album = F.from_json("doc.album", "name string")
    popularity = F.when(has_key(F.col("body"), "popularity"), F.col("doc.popularity")).otherwise(F.lit(0))
    return once(parsed, "skip_reason", reason).select(
        "lookup_id",
        "track_id",
        "fetched_at",
        "http_status",
        "body",
        "skip_reason",
        F.col("doc.name").alias("track_name"),
        artist["name"].alias("artist_name"),
        artist["id"].alias("artist_id"),
        album["name"].alias("album_name"),
        popularity.cast("int").alias("popularity"),
    )


def flatten_tracks(documents: DataFrame, with_fetch: bool = False) -> DataFrame:
    """One row per usable lookup: ``lookup_id``, the requested ``track_id`` and the five attributes."""
    examined = examine_documents(documents).where(
        (F.col("http_status") == 200) & F.col("skip_reason").isNull()
    )
    cols = ["lookup_id", "track_id", *TRACK_ATTRIBUTES]
    if with_fetch:
        cols.append("fetched_at")
    return examined.select(*cols).distinct()


def skipped_track_documents(documents: DataFrame) -> DataFrame:
    """Successful lookups that give no dimension row, with the first reason that applies."""
    return (
        examine_documents(documents)
        .where((F.col("http_status") == 200) & F.col("skip_reason").isNotNull())
        .select("lookup_id", "track_id", F.col("skip_reason").alias("reason"))
        .distinct()
    )


def relinked_track_documents(documents: DataFrame) -> DataFrame:
    """Usable documents whose own string ``id`` differs from the requested id."""
    usable = examine_documents(documents).where(
        (F.col("http_status") == 200) & F.col("skip_reason").isNull()
    )
    own_id = F.expr("try_variant_get(try_parse_json(body), '$.id', 'string')")
    is_text = F.expr("schema_of_variant(variant_get(try_parse_json(body), '$.id')) = 'STRING'")
    return (
        usable.select("lookup_id", "track_id", own_id.alias("body_track_id"), is_text.alias("is_text"))
        .where(F.col("is_text") & (F.col("body_track_id") != F.col("track_id")))
        .select("lookup_id", "track_id", "body_track_id")
        .distinct()
    )


def failed_track_lookups(documents: DataFrame) -> DataFrame:
    """Requested ids that no lookup resolved: attempts and the distinct statuses seen."""
    resolved = flatten_tracks(documents).select("track_id").distinct()
    return (
        documents.select("lookup_id", "track_id", "http_status")
        .join(resolved, "track_id", "left_anti")
        .groupBy("track_id")
        .agg(
            F.countDistinct("lookup_id").alias("attempts"),
            F.array_sort(F.collect_set("http_status")).alias("statuses"),
        )
    )


def stale_track_attributes(tracks: DataFrame, documents: DataFrame) -> DataFrame:
    """Stored tracks whose latest usable document disagrees with the frozen row."""
    latest = (
        flatten_tracks(documents, with_fetch=True)
        .groupBy("track_id")
        .agg(F.max(F.struct("fetched_at", "lookup_id", *TRACK_ATTRIBUTES)).alias("doc"))
    )
    joined = tracks.join(latest, "track_id")
    text_changed = None
    for name in ["track_name", "artist_name", "artist_id", "album_name"]:
        same = F.col(name).eqNullSafe(F.col(f"doc.{name}"))
        text_changed = ~same if text_changed is None else (text_changed | ~same)
    popularity_changed = ~F.col("popularity").eqNullSafe(F.col("doc.popularity"))
    return joined.where(text_changed | popularity_changed).select(
        "track_id",
        F.col("popularity").alias("stored_popularity"),
        F.col("doc.popularity").alias("latest_popularity"),
        text_changed.alias("name_changed"),
    )


def track_attribute_history(tracks: DataFrame, documents: DataFrame) -> DataFrame:
    """Every version of each track's attributes with the time from which it was seen.

    The stored row comes first, then usable documents as they were fetched. One
    that says the same as the one before it starts no version.
    """
    stored = tracks.withColumns({"fetched_at": F.lit(None).cast("timestamp"), "lookup_id": F.lit(None).cast("long")})
    seen = stored.unionByName(flatten_tracks(documents, with_fetch=True))
    in_order = Window.partitionBy("track_id").orderBy("fetched_at", "lookup_id")
    values = F.struct(*TRACK_ATTRIBUTES)
    versions = seen.withColumn("same", values.eqNullSafe(F.lag(values).over(in_order))).where(~F.col("same"))
    return versions.select(
        "track_id",
        F.row_number().over(in_order).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"),
        *TRACK_ATTRIBUTES,
    )


def shared_name_tracks(tracks: DataFrame) -> DataFrame:
    """Track and artist name pairs held by two or more track ids."""
    return (
        tracks.groupBy("track_name", "artist_name")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("track_id")).alias("track_ids"))
        .where(F.col("n") >= 2)
    )
