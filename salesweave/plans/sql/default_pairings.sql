-- The ranked pairings of all three feeds with both masters.
WITH feed_rows AS ({{harmonize_feeds}}), products AS ({{clean_products}}), customers AS ({{clean_customers}})
SELECT * FROM ({{ranked_pairings}})
