-- Adds both ratios to the including statement's totalled rows.
SELECT *, CASE WHEN units > 0 THEN nullif(net_sales / units, 'NaN') END AS avg_price_per_unit,
       CASE WHEN bucket_total_sales > 0 THEN nullif(net_sales / bucket_total_sales, 'NaN') END AS market_share
FROM totalled
