WITH totalled AS (
    SELECT fiscal_week, __source, channel, brand, sum(units) AS units, sum(net_sales) AS net_sales,
           sum(sum(net_sales)) OVER (PARTITION BY fiscal_week, __source, channel) AS bucket_total_sales
    FROM ({{valid_winners}})
    GROUP BY fiscal_week, __source, channel, brand
)
{{price_and_share}}
