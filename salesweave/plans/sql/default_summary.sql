-- The weekly aggregate, by the default dimensions, of the including statement's curated rows.
WITH totalled AS (
    SELECT fiscal_week, retailer, channel, region, brand, sum(units) AS units, sum(net_sales)::DOUBLE AS net_sales,
           sum(sum(net_sales)) OVER (PARTITION BY fiscal_week, retailer, channel, region)::DOUBLE AS bucket_total_sales
    FROM curated
    GROUP BY fiscal_week, retailer, channel, region, brand
)
{{price_and_share}}
