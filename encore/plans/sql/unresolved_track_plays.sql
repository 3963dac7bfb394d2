-- Stored plays of tracks with no dimension row, per track.
SELECT f.track_id, count(*) AS plays, count(DISTINCT f.listener_id) AS listeners, CAST(sum(f.duration_ms) AS BIGINT) AS total_ms
FROM fact_listening_history f ANTI JOIN dim_tracks d ON f.track_id = d.track_id
GROUP BY f.track_id
