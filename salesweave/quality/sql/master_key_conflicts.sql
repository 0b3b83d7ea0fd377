SELECT 'product' AS master, upc AS master_key, count(*) AS row_count, min(row_id) AS first_row_id,
       count(DISTINCT [brand, segment, category, packsize]) AS variants,
       concat_ws(',', if(count(DISTINCT brand) > 1, 'brand', NULL), if(count(DISTINCT segment) > 1, 'segment', NULL),
                 if(count(DISTINCT category) > 1, 'category', NULL),
                 if(count(DISTINCT packsize) > 1, 'packsize', NULL)) AS conflicting_columns
FROM ({{clean_products}})
GROUP BY upc
HAVING count(*) > 1
UNION ALL
SELECT 'customer', retailer, count(*), min(row_id), count(DISTINCT [banner, region, channel]),
       concat_ws(',', if(count(DISTINCT banner) > 1, 'banner', NULL), if(count(DISTINCT region) > 1, 'region', NULL),
                 if(count(DISTINCT channel) > 1, 'channel', NULL))
FROM ({{clean_customers}})
GROUP BY retailer
HAVING count(*) > 1
