WITH RECURSIVE sums AS (
    SELECT provider, fiscal_week, retailer, [category] AS shelf, upc, sum(net_sales)::DOUBLE AS sales
    FROM sales_history
    GROUP BY ALL
), panels AS (
    SELECT p.*, e.sales AS erp_sales, p.sales > 0 AND e.sales > 0 AS is_overlap
    FROM sums p LEFT JOIN (FROM sums WHERE provider = 'internal') e USING (fiscal_week, retailer, shelf, upc)
    WHERE p.provider != 'internal'
), fit AS (
    SELECT provider, retailer, shelf, sum(sales) AS seen, sum(erp_sales) AS actual, 0 AS pass,
           1::DOUBLE AS by_retailer, 1::DOUBLE AS by_category
    FROM panels
    WHERE is_overlap
    GROUP BY ALL
    UNION ALL
    SELECT * REPLACE (sum(actual) OVER same / sum(seen * by_retailer) OVER same AS by_category)
    FROM (SELECT * REPLACE (pass + 1 AS pass, sum(actual) OVER own / sum(seen * by_category) OVER own AS by_retailer)
          FROM fit
          WHERE pass < 20
          WINDOW own AS (PARTITION BY provider, retailer))
    WINDOW same AS (PARTITION BY provider, shelf)
)
SELECT provider, retailer, shelf[1] AS category, sum(sales) AS panel_sales, count(*) FILTER (is_overlap) AS overlap_count,
       coalesce(max(by_retailer), 1) * coalesce(max(by_category), 1) AS factor, panel_sales * factor AS calibrated_sales
FROM panels
LEFT JOIN (SELECT provider, retailer, arg_max(by_retailer, pass) AS by_retailer FROM fit GROUP BY ALL)
     USING (provider, retailer)
LEFT JOIN (SELECT provider, shelf, arg_max(by_category, pass) AS by_category FROM fit GROUP BY ALL)
     USING (provider, shelf)
GROUP BY provider, retailer, shelf
