WITH brands AS (
    SELECT date_trunc('week', retail_week_start)::DATE AS week, channel, category, brand, [channel, category] AS market,
           [channel, category, brand] AS series, sum(net_sales)::DOUBLE AS net_sales
    FROM sales_history
    GROUP BY ALL
), markets AS (
    SELECT week, market, nullif(sum(net_sales), 0) AS total FROM brands GROUP BY ALL
)
SELECT b.week, b.channel, b.category, b.brand, b.net_sales, b.net_sales / m.total AS market_share,
       coalesce(bw.net_sales, 0) / mw.total AS prior_week_share, coalesce(ba.net_sales, 0) / ma.total AS prior_year_share,
       b.net_sales / nullif(ba.net_sales, 0) AS year_sales_ratio
FROM brands b
JOIN markets m ON m.market = b.market AND m.week = b.week
LEFT JOIN markets mw ON mw.market = b.market AND mw.week = b.week - 7
LEFT JOIN markets ma ON ma.market = b.market AND ma.week = b.week - 364
LEFT JOIN brands bw ON bw.series = b.series AND bw.week = b.week - 7
LEFT JOIN brands ba ON ba.series = b.series AND ba.week = b.week - 364
