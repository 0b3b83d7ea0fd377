WITH curated AS (SELECT * FROM sales_history)
SELECT * FROM ({{default_summary}})
