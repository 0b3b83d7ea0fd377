WITH harmonized AS ({{harmonize_feeds}}), products AS ({{clean_products}}), customers AS ({{clean_customers}})
SELECT * FROM (
    WITH feed_rows AS (SELECT * FROM harmonized WHERE arrived_at < TIMESTAMP '2021-06-01'),
         curated AS (SELECT * FROM ({{ranked_pairings}}) WHERE place = 1 AND rejection_reason IS NULL)
    SELECT * FROM ({{default_summary}})
)
UNION ALL
SELECT * FROM (
    WITH feed_rows AS (SELECT * FROM harmonized WHERE arrived_at >= TIMESTAMP '2021-06-01'),
         curated AS (SELECT * FROM ({{ranked_pairings}}) WHERE place = 1 AND rejection_reason IS NULL)
    SELECT * FROM ({{default_summary}})
)
