-- Distinct listeners, plays and listening time per UTC day.
SELECT CAST(played_ts AT TIME ZONE 'UTC' AS DATE) AS play_date, count(DISTINCT listener_id) AS listeners,
       count(*) AS plays, CAST(sum(duration_ms) AS BIGINT) AS total_ms
FROM fact_listening_history
GROUP BY 1
