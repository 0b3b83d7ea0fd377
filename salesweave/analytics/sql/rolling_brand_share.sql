WITH brands AS (
    SELECT retailer, brand, date_trunc('week', retail_week_start)::DATE AS week, sum(net_sales) AS sales
    FROM sales_history
    GROUP BY ALL
)
SELECT retailer, brand, week,
       (sum(sales) OVER (own RANGE INTERVAL 3 WEEKS PRECEDING))::DOUBLE AS sales_4w,
       (sum(sales) OVER (own RANGE INTERVAL 12 WEEKS PRECEDING))::DOUBLE AS sales_13w,
       (sum(sales) OVER (own RANGE INTERVAL 51 WEEKS PRECEDING))::DOUBLE AS sales_52w,
       sales_4w / nullif(sum(sales) OVER (store RANGE INTERVAL 3 WEEKS PRECEDING), 0) AS share_4w,
       sales_13w / nullif(sum(sales) OVER (store RANGE INTERVAL 12 WEEKS PRECEDING), 0) AS share_13w,
       sales_52w / nullif(sum(sales) OVER (store RANGE INTERVAL 51 WEEKS PRECEDING), 0) AS share_52w
FROM brands
WINDOW own AS (PARTITION BY retailer, brand ORDER BY week), store AS (PARTITION BY retailer ORDER BY week)
