-- Plays and listening time per listener and UTC day.
SELECT listener_id, CAST(played_ts AT TIME ZONE 'UTC' AS DATE) AS play_date, count(*) AS plays,
       CAST(sum(duration_ms) AS BIGINT) AS total_ms
FROM fact_listening_history
GROUP BY 1, 2
