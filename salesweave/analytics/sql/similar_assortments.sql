WITH listings AS (
    SELECT retailer, upc, count(*) OVER (PARTITION BY retailer) AS size
    FROM (SELECT DISTINCT retailer, upc FROM sales_history WHERE units > 0)
    QUALIFY size >= 3
)
SELECT a.retailer AS retailer_a, b.retailer AS retailer_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM listings a JOIN listings b ON a.upc = b.upc AND a.retailer < b.retailer
GROUP BY a.retailer, b.retailer, a.size, b.size
HAVING similarity >= 0.5
