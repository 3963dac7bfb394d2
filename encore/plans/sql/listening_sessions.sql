WITH gaps AS (
    SELECT *, lag(played_ts) OVER plays AS before, lead(played_ts) OVER plays AS after
    FROM fact_listening_history
    WINDOW plays AS (PARTITION BY listener_id ORDER BY played_ts, played_at)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR played_ts > before + INTERVAL 30 MINUTE)
        OVER (PARTITION BY listener_id ORDER BY played_ts, played_at) AS session
    FROM gaps
)
SELECT listener_id, min(played_ts) AS session_start, max(played_ts) AS last_play, count(*) AS plays,
    CAST(sum(least(duration_ms, coalesce(epoch_ms(after) - epoch_ms(played_ts), duration_ms))) AS BIGINT) AS listened_ms
FROM numbered
GROUP BY listener_id, session
