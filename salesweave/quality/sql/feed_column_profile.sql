SELECT provider, column_name, count(*) AS row_count, count(*) - count(raw) AS null_count,
       count(raw) - count(cleaned) AS blank_count, count(*) FILTER (raw != cleaned) AS repaired_count,
       count(cleaned) FILTER (parsed IS NULL) AS unparsed_count, count(DISTINCT parsed) AS distinct_count,
       max(length(raw))::INT AS max_length
FROM ({{feed_cells}})
GROUP BY ALL
