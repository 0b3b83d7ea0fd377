WITH products AS (SELECT upc, arg_min(COLUMNS(* EXCLUDE (upc, row_id)), row_id) FROM ({{clean_products}}) GROUP BY upc),
customers AS (
    SELECT retailer, arg_min(COLUMNS(* EXCLUDE (retailer, row_id)), row_id) FROM ({{clean_customers}}) GROUP BY retailer
), filled AS (
    SELECT provider, source_file, fiscal_week, upc, retailer, h.channel, net_sales,
           coalesce(h.brand, p.brand) AS brand, coalesce(h.segment, p.segment) AS segment,
           coalesce(h.category, p.category) AS category, coalesce(h.packsize, p.packsize) AS packsize,
           coalesce(h.banner, c.banner) AS banner, coalesce(h.region, c.region) AS region,
           list_count([h.brand, h.segment, h.category, h.packsize, h.banner, h.region]) AS known_before
    FROM sales_history h LEFT JOIN products p USING (upc) LEFT JOIN customers c USING (retailer)
)
SELECT * EXCLUDE known_before,
       (list_count([brand, segment, category, packsize, banner, region]) - known_before)::INT AS filled_count
FROM filled
WHERE filled_count > 0
