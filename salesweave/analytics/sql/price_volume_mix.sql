WITH products AS (
    SELECT retailer, isoyear(retail_week_start)::INT AS sales_year, upc, sum(units) AS q, sum(net_sales)::DOUBLE AS s
    FROM sales_history
    WHERE units > 0 AND net_sales > 0
    GROUP BY ALL
), compared AS (
    SELECT retailer, sales_year, new.q AS q1, new.s AS s1, old.q AS q0, old.s AS s0, s0 / q0 AS p0,
           q0 IS NOT NULL AND q1 IS NOT NULL AS kept
    FROM products new FULL JOIN (SELECT * REPLACE (sales_year + 1 AS sales_year) FROM products) old
         USING (retailer, sales_year, upc)
)
SELECT retailer, sales_year, sum(s1) AS net_sales, sum(s0) AS prior_sales,
       sum(if(s0 IS NULL, s1, 0)) AS new_sales, sum(if(s1 IS NULL, s0, 0)) AS lost_sales,
       nullif(sum(q1) FILTER (kept) / sum(q0) FILTER (kept), 'NaN') AS volume_index,
       nullif(sum(q1 * p0) / sum(s0) FILTER (kept) / nullif(volume_index, 0), 'NaN') AS mix_index,
       nullif(sum(s1) FILTER (kept) / nullif(sum(q1 * p0), 0), 'NaN') AS price_index
FROM compared
GROUP BY retailer, sales_year
HAVING count(s0) > 0 AND count(s1) > 0
