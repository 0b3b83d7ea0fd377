WITH feed_rows AS (
    SELECT * REPLACE (CASE WHEN week(retail_week_start) = 53 THEN (isoyear(retail_week_start) + 1) * 100 + 1
                           ELSE yearweek(retail_week_start) + 1 END::VARCHAR AS fiscal_week)
    FROM ({{harmonize_feeds}})
    WHERE __source = 'nielsen'
), products AS ({{clean_products}}), customers AS ({{clean_customers}}),
totalled AS (
    SELECT fiscal_week, category, channel, brand, sum(units) AS units, sum(net_sales) AS net_sales,
           sum(sum(net_sales)) OVER (PARTITION BY fiscal_week, category, channel) AS bucket_total_sales
    FROM ({{ranked_pairings}})
    WHERE place = 1 AND rejection_reason IS NULL
    GROUP BY fiscal_week, category, channel, brand
)
{{price_and_share}}
