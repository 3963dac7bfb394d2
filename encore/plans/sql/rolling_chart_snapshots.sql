-- Top five artists of every seven-day window starting at 00:00 and 12:00 UTC.
WITH plays AS (
    SELECT time_bucket(INTERVAL 12 HOUR, f.played_ts AT TIME ZONE 'UTC') AS slot, d.artist_name
    FROM fact_listening_history f JOIN dim_tracks d ON f.track_id = d.track_id
),
windows AS (
    SELECT slot - i * INTERVAL 12 HOUR AS window_start, artist_name
    FROM plays, range(14) r(i)
),
counts AS (
    SELECT window_start, artist_name, count(*) AS plays FROM windows GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, artist_name ASC NULLS LAST) AS INTEGER) AS rank,
       artist_name, plays
FROM counts
QUALIFY rank <= 5
