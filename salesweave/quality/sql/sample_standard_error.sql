-- The standard error of total sales as estimated from 25 rows per provider and week.
SELECT sqrt(sum(size * greatest(size - 25, 0) * variance / 25)) AS standard_error
FROM (SELECT count(*) AS size, var_samp(net_sales) AS variance FROM sales_history GROUP BY provider, fiscal_week)
