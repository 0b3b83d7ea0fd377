-- The history summed per provider, retailer, product and week.
SELECT provider, retailer, upc, date_trunc('week', retail_week_start)::DATE AS week, sum(units) AS units,
       sum(net_sales)::DOUBLE AS net_sales, coalesce(bool_or(promo_flag), false) AS promoted
FROM sales_history
GROUP BY ALL
