WITH feed_rows AS (SELECT * FROM ({{harmonize_feeds}}) WHERE __source = 'internal'),
products AS ({{clean_products}}), customers AS (SELECT * FROM ({{clean_customers}}) WHERE false),
totalled AS (
    SELECT fiscal_week, flow_type, channel, brand, sum(units) AS units, sum(net_sales) AS net_sales,
           sum(sum(net_sales)) OVER (PARTITION BY fiscal_week, flow_type, channel) AS bucket_total_sales
    FROM ({{ranked_pairings}})
    WHERE place = 1 AND rejection_reason IS NULL AND gtin IS NOT NULL
    GROUP BY fiscal_week, flow_type, channel, brand
)
{{price_and_share}}
