WITH listings AS (
    SELECT fiscal_week, upc, [retailer, banner, region, channel] AS outlet, sum(units) AS units, sum(net_sales) AS sales
    FROM sales_history
    WHERE units > 0
    GROUP BY ALL
), sized AS (
    SELECT *, sum(sales) OVER (PARTITION BY fiscal_week, outlet) AS size,
           sum(sales) OVER (PARTITION BY fiscal_week) AS week_size,
           count(DISTINCT outlet) OVER (PARTITION BY fiscal_week) AS week_outlets
    FROM listings
)
SELECT fiscal_week, upc, count(*) AS outlet_count, count(*) / max(week_outlets) AS numeric_distribution,
       sum(size)::DOUBLE / nullif(max(week_size), 0) AS weighted_distribution, sum(units) / count(*) AS units_per_outlet
FROM sized
GROUP BY ALL
