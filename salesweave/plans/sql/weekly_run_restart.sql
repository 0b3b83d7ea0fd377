SELECT fiscal_week,
       count(*) FILTER (rejection_reason IS NULL) AS curated_rows,
       count(DISTINCT (retailer, channel, region, brand)) FILTER (rejection_reason IS NULL) AS aggregate_rows,
       count(rejection_reason) AS rejected_rows,
       coalesce(sum(net_sales) FILTER (rejection_reason IS NULL), 0) AS curated_sales,
       curated_sales AS aggregate_sales
FROM ({{default_pairings}})
WHERE place = 1
GROUP BY fiscal_week
