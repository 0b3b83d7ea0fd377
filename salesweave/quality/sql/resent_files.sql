WITH files AS (
    SELECT __source AS provider, __source_file AS source_file, min(arrived_at) AS arrived_at, count(*) AS row_count,
           list_sort(list([retail_week_start, fiscal_week, upc, gtin, retailer, banner, region, channel, category,
                           segment, brand, packsize, units, net_sales, promo_flag, flow_type, remark])) AS content
    FROM ({{raw_feed_rows}})
    GROUP BY ALL
)
SELECT provider, source_file,
       first(source_file) OVER (PARTITION BY provider, content ORDER BY arrived_at, source_file) AS original_file,
       row_count
FROM files
QUALIFY source_file != original_file
