-- The three feeds under canonical names, values untouched.
SELECT 'internal' AS __source, row_id, source_file AS __source_file, arrived_at, week_start_date AS retail_week_start,
       fiscal_week, upc_code AS upc, gtin_code AS gtin, customer_name AS retailer, retailer_banner AS banner,
       area AS region, sales_channel AS channel, prod_category AS category, prod_segment AS segment,
       prod_brand AS brand, pack_size AS packsize, quantity_units AS units, net_revenue AS net_sales,
       on_promo AS promo_flag, flow_type, remark
FROM erp_feed
UNION ALL
SELECT 'circana', row_id, source_file, arrived_at, week_start, NULL, upc, NULL, retailer, banner, market, channel,
       category, segment, brand, pack, units, dollar_sales, promo, NULL, NULL
FROM circana_feed
UNION ALL
SELECT 'nielsen', row_id, source_file, arrived_at, week_beg_dt, NULL, upc, NULL, retlr, bnr, geo, chnl,
       cat, seg, brd, pack_sz, unit_sls, net_sls, promo_ind, NULL, NULL
FROM nielsen_feed
