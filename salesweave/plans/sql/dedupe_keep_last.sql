SELECT fiscal_week, upc, retailer, banner, region, channel, __source_file, __source, row_id, net_sales, promo_flag,
       count(*) OVER same_key AS copies
FROM ({{harmonize_feeds}})
WINDOW same_key AS (PARTITION BY fiscal_week, upc, retailer, banner, region, channel, __source_file)
QUALIFY row_number() OVER (same_key ORDER BY list_position(['internal', 'circana', 'nielsen'], __source), row_id) = copies
