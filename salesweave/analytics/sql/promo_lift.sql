WITH weeks AS ({{series_weeks}}), based AS (
    SELECT p.provider, p.retailer, p.upc, p.week, p.units, p.net_sales, count(b.week)::INT AS base_weeks,
           CASE WHEN count(b.week) >= 3 THEN sum(b.units) END AS base_units, sum(b.net_sales) AS base_sales
    FROM weeks p
    LEFT JOIN weeks b ON b.provider = p.provider AND b.retailer = p.retailer AND b.upc = p.upc
                     AND NOT b.promoted AND b.week BETWEEN p.week - 56 AND p.week - 7
    WHERE p.promoted
    GROUP BY ALL
)
SELECT * EXCLUDE (base_units, base_sales), base_units / base_weeks AS baseline_units,
       nullif(units / nullif(baseline_units, 0), 'NaN') AS lift,
       CASE WHEN units > 0 AND base_units > 0 AND base_sales > 0
            THEN nullif((net_sales / units) / (base_sales / base_units), 'NaN') END AS price_ratio
FROM based
