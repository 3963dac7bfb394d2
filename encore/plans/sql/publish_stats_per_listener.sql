-- The stats document of every listener with stored plays, over that listener's plays only.
WITH joined AS (
    SELECT f.listener_id, d.track_name, d.artist_name, d.album_name
    FROM fact_listening_history f JOIN dim_tracks d ON f.track_id = d.track_id
    WHERE f.played_ts >= TIMESTAMPTZ '2025-01-03 00:00:00+00' - INTERVAL 7 DAY
),
a_counts AS (
    SELECT listener_id, artist_name, count(*) AS plays FROM joined GROUP BY listener_id, artist_name
),
a_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, artist_name ASC NULLS LAST) AS rank FROM a_counts QUALIFY rank <= 5
),
a_lists AS (
    SELECT listener_id, list(struct_pack(artist_name := artist_name, plays := plays) ORDER BY rank) AS chart FROM a_ranked GROUP BY listener_id
),
t_counts AS (
    SELECT listener_id, track_name, artist_name, count(*) AS plays FROM joined GROUP BY listener_id, track_name, artist_name
),
t_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS rank FROM t_counts QUALIFY rank <= 5
),
t_lists AS (
    SELECT listener_id, list(struct_pack(track_name := track_name, artist_name := artist_name, plays := plays) ORDER BY rank) AS chart FROM t_ranked GROUP BY listener_id
),
b_counts AS (
    SELECT listener_id, album_name, artist_name, count(*) AS plays FROM joined GROUP BY listener_id, album_name, artist_name
),
b_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, album_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS rank FROM b_counts QUALIFY rank <= 5
),
b_lists AS (
    SELECT listener_id, list(struct_pack(album_name := album_name, artist_name := artist_name, plays := plays) ORDER BY rank) AS chart FROM b_ranked GROUP BY listener_id
),
total AS (SELECT listener_id, CAST(sum(duration_ms) AS BIGINT) AS ms FROM fact_listening_history GROUP BY listener_id)
SELECT total.listener_id,
       '2025-01-03T00:00:00.000000' AS last_updated,
       concat(CAST(ms // 3600000 AS VARCHAR), 'h ', CAST((ms % 3600000) // 60000 AS VARCHAR), 'm') AS total_listening_time,
       coalesce(a_lists.chart, []) AS top_artists_weekly,
       coalesce(t_lists.chart, []) AS top_tracks_weekly,
       coalesce(b_lists.chart, []) AS top_albums_weekly
FROM total
LEFT JOIN a_lists USING (listener_id)
LEFT JOIN t_lists USING (listener_id)
LEFT JOIN b_lists USING (listener_id)
