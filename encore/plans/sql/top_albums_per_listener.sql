-- Top five album_name/artist_name groups over the trailing seven days ending 2025-01-03 UTC, per listener.
WITH counts AS (
    SELECT listener_id, d.album_name, d.artist_name, count(*) AS plays
    FROM fact_listening_history f JOIN dim_tracks d ON f.track_id = d.track_id
    WHERE f.played_ts >= TIMESTAMPTZ '2025-01-03 00:00:00+00' - INTERVAL 7 DAY
    GROUP BY listener_id, d.album_name, d.artist_name
)
SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, album_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS INTEGER) AS rank, album_name, artist_name, plays
FROM counts
QUALIFY rank <= 5
