-- History rows with their week, the table's latest week, and their distance from it in weeks.
SELECT *, max(week) OVER () AS latest_week, (latest_week - week) // 7 AS age
FROM (SELECT *, date_trunc('week', retail_week_start)::DATE AS week FROM sales_history)
