WITH ranked AS (
    SELECT upc, sum(net_sales) AS sales, row_number() OVER best_first AS sales_rank,
           sum(sum(net_sales)) OVER best_first AS so_far, sum(sum(net_sales)) OVER () AS total
    FROM sales_history
    GROUP BY upc
    WINDOW best_first AS (ORDER BY sum(net_sales) DESC, upc)
)
SELECT upc, sales::DOUBLE AS net_sales, sales_rank, so_far::DOUBLE / nullif(total, 0) AS cumulative_share,
       CASE WHEN (so_far - sales) * 100 < total * 80 THEN 'A' WHEN (so_far - sales) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
