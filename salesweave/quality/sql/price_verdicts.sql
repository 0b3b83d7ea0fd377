-- History rows with units and sales, and whether their price is far above or below their product's median.
WITH priced AS (
    SELECT *, net_sales::DOUBLE / units AS unit_price FROM sales_history WHERE units > 0 AND net_sales > 0
), medians AS (
    SELECT upc, median(unit_price) AS median_price FROM priced GROUP BY upc HAVING count(*) >= 10
)
SELECT *, CASE WHEN unit_price > 3 * median_price THEN 'high' WHEN unit_price < median_price / 3 THEN 'low' END AS direction
FROM priced LEFT JOIN medians USING (upc)
