-- The master pairings with their place within their deduplication key, and what is wrong with them.
SELECT *,
       row_number() OVER (dedupe_key ORDER BY units DESC NULLS LAST,
                          list_position(['internal', 'circana', 'nielsen'], __source),
                          row_id, product_row_id, customer_row_id) AS place,
       count(*) OVER dedupe_key AS pairings,
       nullif(concat_ws(',',
           CASE WHEN retail_week_start IS NULL OR upc IS NULL OR retailer IS NULL OR channel IS NULL
                     OR units IS NULL OR net_sales IS NULL THEN 'missing_required' END,
           CASE WHEN units < 0 OR net_sales < 0 THEN 'negative_values' END), '') AS rejection_reason
FROM ({{master_pairings}})
WINDOW dedupe_key AS (PARTITION BY fiscal_week, upc, retailer, banner, region, channel, __source_file)
