WITH weeks AS (
    SELECT provider, retailer, category, upc, fiscal_week, sum(units) AS units,
           coalesce(bool_or(promo_flag), false) AS promoted
    FROM sales_history
    WHERE category IS NOT NULL
    GROUP BY ALL
), shelves AS (
    SELECT provider, retailer, category, p.upc AS promoted_upc, a.upc AS affected_upc,
           count(*) FILTER (p.promoted) AS exposed, sum(a.units) FILTER (p.promoted) AS sold,
           avg(a.units) FILTER (NOT p.promoted) AS quiet_mean
    FROM weeks p JOIN weeks a USING (provider, retailer, category, fiscal_week)
    WHERE p.upc != a.upc AND NOT a.promoted
    GROUP BY ALL
    HAVING exposed >= 3 AND count(*) - exposed >= 3
)
SELECT category, promoted_upc, affected_upc, count(*) AS shelf_count, sum(exposed)::BIGINT AS exposed_weeks,
       sum(sold) AS exposed_units, sum(quiet_mean * exposed) AS expected_units,
       nullif(exposed_units / nullif(expected_units, 0), 'NaN') AS volume_ratio
FROM shelves
GROUP BY category, promoted_upc, affected_upc
