WITH dated AS (
    SELECT *, date_trunc('week', retail_week_start)::DATE AS week, arrived_at >= week + INTERVAL 28 DAYS AS is_late
    FROM ({{harmonize_feeds}})
    WHERE retail_week_start IS NOT NULL
)
SELECT __source, week, count(*) FILTER (NOT is_late) AS on_time_rows, count(*) FILTER (is_late) AS late_rows,
       sum(if(NOT is_late AND net_sales > 0, net_sales, 0)) AS on_time_sales,
       sum(if(is_late AND net_sales > 0, net_sales, 0)) AS late_sales, max(arrived_at) AS last_arrival
FROM dated
GROUP BY ALL
