SELECT fiscal_week, retailer, channel, region, brand,
       sum(if(promo_flag, units, 0)) AS promo_units, sum(if(promo_flag, 0, units)) AS non_promo_units,
       sum(if(promo_flag, net_sales, 0)) AS promo_sales, sum(if(promo_flag, 0, net_sales)) AS non_promo_sales,
       CASE WHEN sum(net_sales) > 0 THEN nullif(promo_sales / sum(net_sales), 'NaN') END AS promo_sales_share
FROM ({{valid_winners}})
GROUP BY fiscal_week, retailer, channel, region, brand
