WITH reports AS (
    SELECT *, date_trunc('week', retail_week_start + 3)::DATE AS week, [banner, region, channel] AS outlet
    FROM ({{harmonize_feeds}})
    WHERE net_sales > 0
)
SELECT c.row_id AS circana_row_id, n.row_id AS nielsen_row_id, week, upc, retailer, c.net_sales AS circana_sales,
       n.net_sales AS nielsen_sales, nullif(n.net_sales / c.net_sales, 'NaN') AS sales_ratio
FROM reports c JOIN reports n USING (week, upc, retailer, outlet)
WHERE c.__source = 'circana' AND n.__source = 'nielsen'
  AND n.arrived_at BETWEEN c.arrived_at - INTERVAL 14 DAYS AND c.arrived_at + INTERVAL 14 DAYS
