WITH withdrawn AS (
    SELECT source_file FROM ({{resent_files}})
    UNION SELECT source_file FROM circana_feed WHERE strftime(arrived_at, '%Y-%m') = '2021-03'
),
published AS (SELECT *, __source_file IN (FROM withdrawn) AS goes FROM ({{valid_winners}})),
totalled AS (
    SELECT fiscal_week, retailer, channel, region, brand,
           sum(units) FILTER (NOT goes) AS units, sum(net_sales) FILTER (NOT goes) AS net_sales,
           sum(sum(net_sales) FILTER (NOT goes)) OVER (PARTITION BY fiscal_week, retailer, channel, region)
               AS bucket_total_sales,
           count(*) FILTER (goes) AS withdrawn_rows, coalesce(sum(net_sales) FILTER (goes), 0) AS withdrawn_sales
    FROM published
    GROUP BY fiscal_week, retailer, channel, region, brand
    HAVING NOT bool_and(goes)
)
{{price_and_share}}
