-- The clean rows of both masters in one shape, with their attributes' names and values as lists.
SELECT 'product' AS master, upc AS master_key, row_id, ['brand', 'segment', 'category', 'packsize'] AS names,
       [brand, segment, category, packsize] AS cells
FROM ({{clean_products}})
UNION ALL
SELECT 'customer', retailer, row_id, ['banner', 'region', 'channel'], [banner, region, channel]
FROM ({{clean_customers}})
