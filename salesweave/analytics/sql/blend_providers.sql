WITH kept AS (
    SELECT * FROM sales_history
    QUALIFY rank() OVER (PARTITION BY fiscal_week, retailer, upc
                         ORDER BY list_position(['internal', 'circana', 'nielsen'], provider)) = 1
        AND row_number() OVER (PARTITION BY fiscal_week, retailer, upc, provider, banner, region, channel
                               ORDER BY loaded_at DESC, source_file DESC, net_sales DESC, units DESC,
                                        category DESC NULLS LAST, brand DESC NULLS LAST) = 1
), brands AS (
    SELECT fiscal_week, category, brand, sum(units) AS units, sum(net_sales)::DOUBLE AS net_sales,
           sum(if(provider = 'internal', net_sales, 0))::DOUBLE AS internal_sales
    FROM kept
    GROUP BY ALL
)
SELECT *, net_sales / nullif(sum(net_sales) OVER (PARTITION BY fiscal_week, category), 0) AS market_share FROM brands
