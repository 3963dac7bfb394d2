-- The stats document: total over all stored plays, top five charts over the seven days before 2025-01-03 UTC.
WITH joined AS (
    SELECT d.track_name, d.artist_name, d.album_name
    FROM fact_listening_history f JOIN dim_tracks d ON f.track_id = d.track_id
    WHERE f.played_ts >= TIMESTAMPTZ '2025-01-03 00:00:00+00' - INTERVAL 7 DAY
),
a_counts AS (
    SELECT artist_name, count(*) AS plays FROM joined GROUP BY artist_name
),
a_ranked AS (
    SELECT *, row_number() OVER (ORDER BY plays DESC, artist_name ASC NULLS LAST) AS rank FROM a_counts QUALIFY rank <= 5
),
a_lists AS (
    SELECT list(struct_pack(artist_name := artist_name, plays := plays) ORDER BY rank) AS chart FROM a_ranked 
),
t_counts AS (
    SELECT track_name, artist_name, count(*) AS plays FROM joined GROUP BY track_name, artist_name
),
t_ranked AS (
    SELECT *, row_number() OVER (ORDER BY plays DESC, track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS rank FROM t_counts QUALIFY rank <= 5
),
t_lists AS (
    SELECT list(struct_pack(track_name := track_name, artist_name := artist_name, plays := plays) ORDER BY rank) AS chart FROM t_ranked 
),
b_counts AS (
    SELECT album_name, artist_name, count(*) AS plays FROM joined GROUP BY album_name, artist_name
),
b_ranked AS (
    SELECT *, row_number() OVER (ORDER BY plays DESC, album_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS rank FROM b_counts QUALIFY rank <= 5
),
b_lists AS (
    SELECT list(struct_pack(album_name := album_name, artist_name := artist_name, plays := plays) ORDER BY rank) AS chart FROM b_ranked 
),
total AS (SELECT CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS ms FROM fact_listening_history)
SELECT '2025-01-03T00:00:00.000000' AS last_updated,
       concat(CAST(ms // 3600000 AS VARCHAR), 'h ', CAST((ms % 3600000) // 60000 AS VARCHAR), 'm') AS total_listening_time,
       coalesce((SELECT chart FROM a_lists), []) AS top_artists_weekly,
       coalesce((SELECT chart FROM t_lists), []) AS top_tracks_weekly,
       coalesce((SELECT chart FROM b_lists), []) AS top_albums_weekly
FROM total
