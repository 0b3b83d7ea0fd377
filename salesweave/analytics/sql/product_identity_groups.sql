WITH RECURSIVE codes AS MATERIALIZED (
    SELECT upc, gtin FROM ({{clean_products}}) WHERE upc IS NOT NULL UNION SELECT upc, gtin FROM sales_history
), reach AS (
    SELECT DISTINCT upc, upc AS other FROM codes
    UNION
    SELECT reach.upc, b.upc FROM reach JOIN codes a ON a.upc = reach.other JOIN codes b USING (gtin)
), sales AS (
    SELECT upc AS other, sum(net_sales) AS net_sales FROM sales_history GROUP BY upc
)
SELECT upc, min(other) AS group_upc, count(*) AS group_size, coalesce(sum(net_sales), 0)::DOUBLE AS group_sales
FROM reach LEFT JOIN sales USING (other)
GROUP BY upc
