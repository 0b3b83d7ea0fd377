WITH counted AS (
    SELECT *, date_trunc('week', retail_week_start + 3)::DATE AS week
    FROM ({{valid_winners}})
    WHERE flow_type IS DISTINCT FROM 'sell_in'
    QUALIFY row_number() OVER (PARTITION BY __source, week, upc, retailer, banner, region, channel
                               ORDER BY arrived_at DESC, row_id DESC) = 1
), reports AS (
    SELECT week, retailer, upc, __source, sum(net_sales) AS sales FROM counted GROUP BY ALL
)
SELECT week, retailer, upc, max(sales) FILTER (__source = 'internal') AS internal_sales,
       max(sales) FILTER (__source = 'circana') AS circana_sales,
       max(sales) FILTER (__source = 'nielsen') AS nielsen_sales, count(*)::INT AS provider_count,
       CASE WHEN count(*) > 1 AND min(sales) > 0 THEN nullif(max(sales) / min(sales), 'NaN') END AS max_to_min_ratio
FROM reports
GROUP BY ALL
