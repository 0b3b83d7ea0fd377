SELECT provider, column_name, regexp_replace(cleaned, '[0-9]+', '9', 'g') AS shape, count(*) AS row_count,
       min(cleaned) AS example
FROM ({{feed_cells}})
WHERE cleaned IS NOT NULL AND parsed IS NULL
GROUP BY ALL
