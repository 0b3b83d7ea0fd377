WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fiscal_week, retail_week_start, upc, gtin, brand, segment, category,
                                              packsize, retailer, banner, region, channel, units, net_sales,
                                              promo_flag, provider, source_file) AS copy
    FROM sales_history
)
SELECT fiscal_week, count(*) AS rows_before, count(*) FILTER (copy = 1) AS rows_after,
       sum(net_sales)::DOUBLE AS sales_before, (sum(net_sales) FILTER (copy = 1))::DOUBLE AS sales_after,
       count(DISTINCT source_file) FILTER (copy > 1) AS files_affected
FROM numbered
GROUP BY fiscal_week
