-- Top five artists of every ISO week across all listeners.
WITH counts AS (
    SELECT strftime(f.played_ts AT TIME ZONE 'UTC', '%G-W%V') AS iso_week, d.artist_name, count(*) AS plays
    FROM fact_listening_history f JOIN dim_tracks d ON f.track_id = d.track_id
    GROUP BY 1, 2
)
SELECT iso_week, CAST(row_number() OVER (PARTITION BY iso_week ORDER BY plays DESC, artist_name ASC NULLS LAST) AS INTEGER) AS rank,
       artist_name, plays
FROM counts
QUALIFY rank <= 5
