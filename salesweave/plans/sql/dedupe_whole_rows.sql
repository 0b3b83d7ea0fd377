SELECT min(row_id) AS first_row_id, * EXCLUDE (row_id, source_file, arrived_at), count(*) AS copies
FROM circana_feed
GROUP BY ALL
