WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY __source, row_id) AS copy FROM ({{valid_winners}}))
SELECT retailer, fiscal_week, count(*) AS curated_rows, count(*) FILTER (copy = 1) AS feed_rows,
       sum(net_sales) AS curated_sales, sum(net_sales) FILTER (copy = 1) AS feed_sales,
       CASE WHEN feed_sales > 0 THEN nullif(curated_sales / feed_sales, 'NaN') END AS inflation
FROM numbered
GROUP BY retailer, fiscal_week
HAVING max(copy) > 1
