WITH totalled AS (
    SELECT fiscal_week, provider, source_file, upc, retailer, banner, region, channel, brand, units, net_sales,
           (sum(net_sales) OVER (PARTITION BY fiscal_week))::DOUBLE AS bucket_total_sales
    FROM sales_history
)
{{price_and_share}}
