WITH products AS (
    SELECT fiscal_week, region, category, upc, sum(units) AS units, sum(net_sales) AS sales FROM sales_history GROUP BY ALL
)
SELECT * EXCLUDE sales, (row_number() OVER (market ORDER BY sales DESC, upc))::INT AS sales_rank,
       sales::DOUBLE AS net_sales, net_sales / nullif(sum(sales) OVER market, 0) AS category_share
FROM products
WINDOW market AS (PARTITION BY fiscal_week, region, category)
QUALIFY sales_rank <= 5
