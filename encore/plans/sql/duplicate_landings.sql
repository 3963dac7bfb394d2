-- Page and lookup ids landed more than once.
SELECT 'play_pages' AS source, page_id AS id, count(*) AS copies FROM play_pages GROUP BY page_id HAVING count(*) > 1
UNION ALL
SELECT 'track_documents' AS source, lookup_id AS id, count(*) AS copies FROM track_documents GROUP BY lookup_id HAVING count(*) > 1
