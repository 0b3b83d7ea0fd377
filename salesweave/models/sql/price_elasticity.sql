WITH centred AS (
    SELECT upc, (provider, retailer, banner, region, channel, promo_flag) AS cell,
           ln(nullif(unit_price, 0)) - avg(ln(nullif(unit_price, 0))) OVER same_cell AS x,
           ln(units) - avg(ln(units)) OVER same_cell AS y
    FROM ({{price_verdicts}})
    WHERE direction IS NULL
    WINDOW same_cell AS (PARTITION BY upc, provider, retailer, banner, region, channel, promo_flag)
), moments AS (
    SELECT upc, count(*) AS observations, count(DISTINCT cell) AS cell_count,
           sum(x * x) AS sxx, sum(x * y) AS sxy, sum(y * y) AS syy
    FROM centred
    GROUP BY upc
)
SELECT upc, observations, cell_count, if(abs(sxy) < 1e-9, 0, sxy / sxx) AS elasticity,
       if(abs(sxy) < 1e-9, 0, sxy * sxy / (sxx * syy)) AS r_squared
FROM moments
WHERE observations >= 30 AND sxx > 0.001
