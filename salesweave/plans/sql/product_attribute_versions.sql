WITH weekly AS (
    SELECT upc, date_trunc('week', retail_week_start)::DATE AS week, brand, segment, category, packsize
    FROM sales_history
    GROUP BY upc, week, brand, segment, category, packsize
    QUALIFY row_number() OVER (PARTITION BY upc, week ORDER BY sum(net_sales) DESC, brand NULLS LAST,
                               segment NULLS LAST, category NULLS LAST, packsize NULLS LAST) = 1
), changes AS (
    SELECT *, [brand, segment, category, packsize] IS DISTINCT FROM
              lag([brand, segment, category, packsize]) OVER (PARTITION BY upc ORDER BY week) AS changed
    FROM weekly
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY upc ORDER BY week))::INT AS version FROM changes
)
SELECT upc, version, brand, segment, category, packsize, min(week) AS valid_from,
       lead(min(week)) OVER (PARTITION BY upc ORDER BY version) AS valid_to, count(*) AS weeks_seen
FROM numbered
GROUP BY upc, version, brand, segment, category, packsize
