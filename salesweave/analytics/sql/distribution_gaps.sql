WITH weeks AS (
    SELECT retailer, upc, date_trunc('week', retail_week_start)::DATE AS week, sum(net_sales) AS sales
    FROM sales_history
    WHERE units > 0
    GROUP BY ALL
)
SELECT retailer, upc, week + 7 AS gap_start, lead(week) OVER series - 7 AS gap_end,
       ((gap_end - week) // 7)::INT AS gap_weeks, (sum(sales) OVER (series ROWS 3 PRECEDING))::DOUBLE / 4 AS usual_sales,
       usual_sales * gap_weeks AS lost_sales
FROM weeks
WINDOW series AS (PARTITION BY retailer, upc ORDER BY week)
QUALIFY gap_weeks >= 2 AND lag(week, 3) OVER series = week - 21
