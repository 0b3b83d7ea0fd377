WITH feed_rows AS ({{harmonize_feeds}}), unmatched AS (
    SELECT 'product' AS master, upc AS missing_key, * FROM feed_rows ANTI JOIN ({{clean_products}}) USING (upc)
    UNION ALL
    SELECT 'customer', retailer, * FROM feed_rows ANTI JOIN ({{clean_customers}}) USING (retailer)
)
SELECT master, missing_key, count(*) AS row_count, count(DISTINCT __source) AS provider_count,
       sum(if(net_sales > 0, net_sales, 0)) AS positive_sales,
       min(retail_week_start) AS first_date, max(retail_week_start) AS last_date
FROM unmatched
WHERE missing_key IS NOT NULL
GROUP BY ALL
