WITH brands AS (
    SELECT fiscal_year, fiscal_quarter, fiscal_period, channel, brand, sum(units) AS units, sum(net_sales) AS sales
    FROM sales_history LEFT JOIN fiscal_calendar ON retail_week_start BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT * EXCLUDE sales, sales::DOUBLE AS net_sales,
       net_sales / nullif(sum(sales) OVER (PARTITION BY fiscal_year, fiscal_period, channel), 0) AS market_share,
       CASE WHEN fiscal_year IS NOT NULL
            THEN sum(sales) OVER (PARTITION BY fiscal_year, channel, brand ORDER BY fiscal_period)
       END::DOUBLE AS year_to_date_sales
FROM brands
