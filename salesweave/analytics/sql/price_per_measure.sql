WITH packs AS (
    SELECT *, regexp_extract(replace(lower(packsize), ' ', ''), '^(?:(\d+)x)?(\d+(?:\.\d+)?)([a-z]+)$',
                             ['multiplier', 'number', 'unit']) AS pack
    FROM sales_history
), conversions(unit, target, factor) AS (
    VALUES ('oz', 'kg', 0.028349523125), ('lb', 'kg', 0.45359237), ('g', 'kg', 0.001), ('kg', 'kg', 1),
           ('floz', 'l', 0.0295735295625), ('ml', 'l', 0.001), ('l', 'l', 1), ('ct', 'ct', 1)
), brands AS (
    SELECT fiscal_week, category, coalesce(target, 'unknown') AS measure, brand, sum(net_sales)::DOUBLE AS net_sales,
           sum(units * coalesce(try_cast(pack.multiplier AS DOUBLE), 1) * try_cast(pack.number AS DOUBLE) * factor) AS volume
    FROM packs LEFT JOIN conversions ON pack.unit = conversions.unit
    GROUP BY ALL
)
SELECT *, nullif(net_sales / nullif(volume, 0), 'NaN') AS price_per_measure,
       nullif(volume / nullif(sum(volume) OVER (PARTITION BY fiscal_week, category, measure), 0), 'NaN') AS volume_share
FROM brands
