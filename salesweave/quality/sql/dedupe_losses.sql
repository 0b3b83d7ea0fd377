WITH reached AS (
    SELECT fiscal_week, upc, retailer, banner, region, channel, __source_file, __source, row_id, units, net_sales,
           rejection_reason IS NULL AS is_valid, min(place) = 1 AS won
    FROM ({{default_pairings}})
    GROUP BY ALL
)
SELECT fiscal_week, upc, retailer, banner, region, channel, __source_file,
       max(__source) FILTER (won) AS winner_source, max(row_id) FILTER (won) AS winner_row_id,
       max(units) FILTER (won) AS winner_units, max(is_valid) FILTER (won) AS winner_valid,
       count(*) - 1 AS lost_rows, count(*) FILTER (is_valid AND NOT won) AS lost_valid_rows,
       sum(if(is_valid AND NOT won, net_sales, 0)) AS lost_valid_sales
FROM reached
GROUP BY ALL
HAVING count(*) > 1
