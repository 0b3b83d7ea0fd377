WITH curated AS ({{valid_winners}})
SELECT * FROM ({{default_summary}})
