WITH RECURSIVE fit AS (
    SELECT category, upc, date_trunc('week', retail_week_start)::DATE AS week, sum(units) AS units,
           sum(net_sales)::DOUBLE AS sales, 0 AS pass, 1::DOUBLE AS base_price, 1::DOUBLE AS level
    FROM ({{price_verdicts}})
    WHERE direction IS NULL AND category IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT * REPLACE (sum(sales) OVER same_week / nullif(sum(units * base_price) OVER same_week, 0) AS level)
    FROM (SELECT * REPLACE (pass + 1 AS pass, sum(sales / level) OVER product / sum(units) OVER product AS base_price)
          FROM fit
          WHERE pass < 20
          WINDOW product AS (PARTITION BY category, upc))
    WINDOW same_week AS (PARTITION BY category, week)
)
SELECT category, week, nullif(max(level) / first(max(level)) OVER (PARTITION BY category ORDER BY week), 'NaN') AS price_index,
       count(*) AS product_count
FROM fit
WHERE pass = 20
GROUP BY category, week
