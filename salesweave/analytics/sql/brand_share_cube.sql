WITH levels AS (
    SELECT provider, fiscal_week, ['channel_region', 'channel', 'region', 'total'][grouping(channel, region) + 1] AS level,
           channel, region, brand, sum(units) AS units, sum(net_sales)::DOUBLE AS net_sales
    FROM sales_history
    GROUP BY provider, fiscal_week, brand, CUBE (channel, region)
), totalled AS (
    SELECT *, sum(net_sales) OVER (PARTITION BY provider, fiscal_week, level, channel, region) AS bucket_total_sales
    FROM levels
)
{{price_and_share}}
