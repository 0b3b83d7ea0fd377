WITH weekly AS (
    SELECT __source, retailer, date_trunc('week', retail_week_start)::DATE AS week, count(*) AS n
    FROM ({{harmonize_feeds}})
    WHERE retailer IS NOT NULL AND retail_week_start IS NOT NULL
    GROUP BY ALL
), due AS (
    SELECT __source, retailer, week + days AS week, avg(n) AS expected_rows
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS days FROM weekly)
    GROUP BY __source, retailer, week + days
    HAVING count(*) = 4
)
SELECT *, (SELECT count(*)::INT FROM weekly o WHERE o.retailer = due.retailer AND o.week = due.week) AS other_providers
FROM due ANTI JOIN weekly USING (__source, retailer, week)
WHERE week <= (SELECT max(week) FROM weekly own WHERE own.__source = due.__source)
