WITH letters AS (
    WITH feed_rows AS ({{harmonize_feeds}}), products AS ({{clean_products}}),
         customers AS (SELECT * FROM ({{clean_customers}}) WHERE false)
    SELECT * EXCLUDE (product_row_id, customer_row_id, place, pairings, rejection_reason)
    FROM ({{ranked_pairings}})
    WHERE place = 1 AND rejection_reason IS NOT NULL
), feed_rows AS (SELECT * FROM letters), products AS (SELECT * FROM ({{clean_products}}) WHERE false),
customers AS ({{clean_customers}})
SELECT fiscal_week, upc, retailer, banner, region, channel, __source_file, __source, row_id, brand, units, net_sales,
       rejection_reason
FROM ({{ranked_pairings}})
WHERE place = 1
