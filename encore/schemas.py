"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: landed tables, the play batch, the warehouse tables and
the stats document all have a fixed ``StructType``.
"""

from pyspark.sql import types as T

PLAY_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("listener_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("after_ms", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

TRACK_DOCUMENTS = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FACTS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("played_at", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("played_ts", T.TimestampType()),
        T.StructField("play_date", T.DateType()),
    ]
)

TRACKS = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
    ]
)

# The flattened play batch: the five contract columns plus where each play came from.
PLAY_BATCH = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("listener_id", T.LongType()),
        T.StructField("played_at", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("played_ts", T.TimestampType()),
    ]
)

# The play contract's columns and their logical types, in contract order.
CONTRACT_COLUMNS = [
    ("played_at", "string"),
    ("track_id", "string"),
    ("track_name", "string"),
    ("artist_name", "string"),
    ("duration_ms", "bigint"),
]

# Fields of one item of a play page, and of the track object inside it.
PAGE_JSON = "items array<struct<played_at: string, track: string>>, _corrupt_record string"
PAGE_RAW_ITEMS_JSON = "items array<string>, _corrupt_record string"
ITEM_JSON = "played_at string, track string"
TRACK_JSON = "id string, name string, duration_ms bigint, artists array<struct<name:string>>"
DOCUMENT_JSON = "id string, name string, popularity int, album string, artists string"
ARTIST_JSON = "id string, name string"

ARTIST_CHART = T.ArrayType(
    T.StructType([T.StructField("artist_name", T.StringType()), T.StructField("plays", T.LongType())])
)
TRACK_CHART = T.ArrayType(
    T.StructType(
        [
            T.StructField("track_name", T.StringType()),
            T.StructField("artist_name", T.StringType()),
            T.StructField("plays", T.LongType()),
        ]
    )
)
ALBUM_CHART = T.ArrayType(
    T.StructType(
        [
            T.StructField("album_name", T.StringType()),
            T.StructField("artist_name", T.StringType()),
            T.StructField("plays", T.LongType()),
        ]
    )
)

STATS_DOCUMENT = T.StructType(
    [
        T.StructField("last_updated", T.StringType()),
        T.StructField("total_listening_time", T.StringType()),
        T.StructField("top_artists_weekly", ARTIST_CHART),
        T.StructField("top_tracks_weekly", TRACK_CHART),
        T.StructField("top_albums_weekly", ALBUM_CHART),
    ]
)
