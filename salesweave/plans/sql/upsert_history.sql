WITH both_sides AS (
    SELECT provider, fiscal_week, upc, retailer, banner, region, channel, units, net_sales::DOUBLE AS net_sales,
           source_file, false AS is_incoming
    FROM sales_history
    QUALIFY row_number() OVER (PARTITION BY provider, fiscal_week, upc, retailer, banner, region, channel
                               ORDER BY loaded_at DESC, source_file DESC, units DESC, net_sales DESC) = 1
    UNION ALL
    SELECT __source, fiscal_week, upc, retailer, banner, region, channel, units, net_sales, __source_file, true
    FROM ({{valid_winners}})
    WHERE flow_type IS DISTINCT FROM 'sell_in'
    QUALIFY row_number() OVER (PARTITION BY __source, fiscal_week, upc, retailer, banner, region, channel
                               ORDER BY arrived_at DESC, row_id DESC) = 1
)
SELECT * EXCLUDE is_incoming,
       CASE WHEN count(*) OVER same_key = 2 THEN 'updated' WHEN is_incoming THEN 'inserted' ELSE 'kept' END AS action
FROM both_sides
WINDOW same_key AS (PARTITION BY provider, fiscal_week, upc, retailer, banner, region, channel)
QUALIFY is_incoming = max(is_incoming) OVER same_key
