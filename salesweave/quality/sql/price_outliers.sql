SELECT provider, source_file, fiscal_week, upc, retailer, banner, region, channel, units, net_sales, unit_price,
       median_price, direction
FROM ({{price_verdicts}})
WHERE direction IS NOT NULL
