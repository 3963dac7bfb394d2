-- Exact distinct listeners and plays per artist and ISO week, over plays with a dimension row.
SELECT strftime(f.played_ts AT TIME ZONE 'UTC', '%G-W%V') AS iso_week, d.artist_name,
       count(DISTINCT f.listener_id) AS listeners, count(*) AS plays
FROM fact_listening_history f JOIN dim_tracks d ON f.track_id = d.track_id
GROUP BY 1, 2
