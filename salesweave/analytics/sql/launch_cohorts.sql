WITH dated AS (
    SELECT *, date_trunc('week', retail_week_start)::DATE AS week FROM sales_history WHERE units > 0
), new_products AS (
    SELECT upc, min(week) AS launch, date_trunc('quarter', min(week))::DATE AS cohort,
           count(*) OVER (PARTITION BY date_trunc('quarter', min(week))) AS cohort_size
    FROM dated
    GROUP BY upc
    HAVING min(week) >= (SELECT min(week) + 91 FROM dated)
)
SELECT cohort, ((week - launch) // 7)::INT AS age_weeks, cohort_size, count(DISTINCT upc) AS selling_products,
       count(DISTINCT (upc, retailer)) AS listings, sum(net_sales)::DOUBLE AS net_sales
FROM dated JOIN new_products USING (upc)
GROUP BY ALL
