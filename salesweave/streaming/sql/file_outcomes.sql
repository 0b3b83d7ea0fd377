-- What becomes of each file's rows, week by week.
SELECT __source_file, fiscal_week, coalesce(rejection_reason, 'curated') AS outcome, count(*) AS row_count,
       sum(units) FILTER (rejection_reason IS NULL) AS units,
       sum(net_sales) FILTER (rejection_reason IS NULL) AS net_sales
FROM ({{default_pairings}})
WHERE place = 1
GROUP BY ALL
