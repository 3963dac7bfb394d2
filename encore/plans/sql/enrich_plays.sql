-- Stored plays joined to their track's names.
SELECT f.listener_id, f.played_at, f.track_id, f.duration_ms, f.played_ts, d.track_name, d.artist_name, d.album_name
FROM fact_listening_history f JOIN dim_tracks d ON f.track_id = d.track_id
