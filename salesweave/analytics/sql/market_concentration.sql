WITH brands AS (
    SELECT fiscal_week, retailer, channel, region, brand, sum(net_sales) AS sales FROM sales_history GROUP BY ALL
)
SELECT fiscal_week, retailer, channel, region, sum(sales)::DOUBLE AS bucket_total_sales,
       count(*) FILTER (sales > 0) AS brand_count, first(brand ORDER BY sales DESC, brand NULLS LAST) AS leader_brand,
       max(sales) / bucket_total_sales AS leader_share, list_sum(max(sales, 3)) / bucket_total_sales AS top3_share,
       sum(sales::DOUBLE ** 2) / bucket_total_sales ** 2 AS hhi
FROM brands
GROUP BY fiscal_week, retailer, channel, region
HAVING sum(sales) > 0
