-- Track and artist name pairs held by two or more track ids.
SELECT track_name, artist_name, count(*) AS n, list_sort(list(track_id)) AS track_ids
FROM dim_tracks
GROUP BY track_name, artist_name
HAVING count(*) >= 2
