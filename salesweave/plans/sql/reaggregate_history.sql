WITH totalled AS (
    SELECT fiscal_week, category, promo_flag, brand, sum(units) AS units, sum(net_sales)::DOUBLE AS net_sales,
           sum(sum(net_sales)) OVER (PARTITION BY fiscal_week, category, promo_flag)::DOUBLE AS bucket_total_sales
    FROM sales_history
    GROUP BY fiscal_week, category, promo_flag, brand
)
{{price_and_share}}
