WITH weeks AS (
    SELECT *, sum(units) OVER (series RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING) AS before,
           sum(units) OVER (series RANGE BETWEEN INTERVAL 7 DAYS FOLLOWING AND INTERVAL 7 DAYS FOLLOWING) AS after,
           coalesce(lag(promoted) OVER series AND lag(week) OVER series = week - 7, false) AS continues
    FROM ({{series_weeks}})
    WINDOW series AS (PARTITION BY provider, retailer, upc ORDER BY week)
), runs AS (
    SELECT *, max(if(continues, NULL, week)) OVER (PARTITION BY provider, retailer, upc ORDER BY week) AS start_week
    FROM weeks
    WHERE promoted
)
SELECT provider, retailer, upc, start_week, max(week) AS end_week, count(*)::INT AS week_count, sum(units) AS units,
       sum(net_sales) AS net_sales, first(before ORDER BY week) AS units_before, last(after ORDER BY week) AS units_after
FROM runs
GROUP BY ALL
