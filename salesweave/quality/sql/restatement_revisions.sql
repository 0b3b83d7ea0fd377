WITH keys AS (
    SELECT __source, fiscal_week, list([units, net_sales] ORDER BY arrived_at, row_id) AS reports,
           sum(net_sales) AS pooled
    FROM ({{valid_winners}})
    GROUP BY __source, flow_type, fiscal_week, upc, retailer, banner, region, channel
)
SELECT __source, fiscal_week, count(*) AS key_count, count(*) FILTER (len(reports) > 1) AS restated_keys,
       count(*) FILTER (reports[1] != reports[-1]) AS changed_keys, sum(reports[1][2]) AS first_sales,
       sum(reports[-1][2]) AS latest_sales, sum(pooled) AS pooled_sales
FROM keys
GROUP BY ALL
