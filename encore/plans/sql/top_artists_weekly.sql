-- Top five artist_name groups over the trailing seven days ending 2025-01-03 UTC.
WITH counts AS (
    SELECT d.artist_name, count(*) AS plays
    FROM fact_listening_history f JOIN dim_tracks d ON f.track_id = d.track_id
    WHERE f.played_ts >= TIMESTAMPTZ '2025-01-03 00:00:00+00' - INTERVAL 7 DAY
    GROUP BY d.artist_name
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_name ASC NULLS LAST) AS INTEGER) AS rank, artist_name, plays
FROM counts
QUALIFY rank <= 5
