WITH own AS (
    SELECT fiscal_week, retailer, upc, sum(units) AS units, sum(net_sales) AS sales
    FROM sales_history
    WHERE units > 0 AND net_sales > 0
    GROUP BY ALL
), compared AS (
    SELECT own.*, sum(rival.sales)::DOUBLE / sum(rival.units) AS rival_price
    FROM own JOIN own rival USING (fiscal_week, upc)
    WHERE own.retailer != rival.retailer
    GROUP BY ALL
)
SELECT fiscal_week, retailer, count(*) AS product_count, sum(sales)::DOUBLE AS net_sales,
       sum(units * rival_price) AS sales_at_rival_prices,
       nullif(net_sales / nullif(sales_at_rival_prices, 0), 'NaN') AS price_index
FROM compared
GROUP BY fiscal_week, retailer
