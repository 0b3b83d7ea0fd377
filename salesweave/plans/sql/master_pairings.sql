-- Every pairing of feed_rows with products and customers, all three of which the including statement defines.
SELECT f.* REPLACE (coalesce(f.brand, p.brand) AS brand, coalesce(f.segment, p.segment) AS segment,
                    coalesce(f.category, p.category) AS category, coalesce(f.packsize, p.packsize) AS packsize,
                    coalesce(f.banner, c.banner) AS banner, coalesce(f.region, c.region) AS region,
                    coalesce(f.channel, c.channel) AS channel),
       p.row_id AS product_row_id, c.row_id AS customer_row_id
FROM feed_rows f
LEFT JOIN products p ON f.upc IS NOT DISTINCT FROM p.upc
LEFT JOIN customers c ON f.retailer IS NOT DISTINCT FROM c.retailer
