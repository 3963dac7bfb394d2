-- Sum of duration over every stored play, and its hours-and-minutes text.
WITH t AS (SELECT CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms FROM fact_listening_history)
SELECT total_ms,
       concat(CAST(total_ms // 3600000 AS VARCHAR), 'h ', CAST((total_ms % 3600000) // 60000 AS VARCHAR), 'm') AS total_listening_time
FROM t
