WITH totalled AS (
    SELECT *, sum(net_sales) OVER (PARTITION BY fiscal_week, retailer, channel, region) AS bucket_total_sales
    FROM ({{valid_winners}})
)
SELECT fiscal_week, retail_week_start, upc, gtin, brand, segment, category, packsize, retailer, banner, region,
       channel, units, net_sales, avg_price_per_unit, promo_flag, market_share, __source, __source_file
FROM ({{price_and_share}})
