-- Stored plays at or after 2025-01-03 UTC minus seven days.
SELECT listener_id, played_at, track_id, duration_ms, played_ts, play_date
FROM fact_listening_history WHERE played_ts >= TIMESTAMPTZ '2025-01-03 00:00:00+00' - INTERVAL 7 DAY
