-- What every feed row says about its product and about its retailer, in the shape of master_rows.
WITH feed_rows AS ({{harmonize_feeds}})
SELECT 'product' AS master, upc AS master_key, ['brand', 'segment', 'category', 'packsize'] AS names,
       [brand, segment, category, packsize] AS cells
FROM feed_rows
UNION ALL
SELECT 'customer', retailer, ['banner', 'region', 'channel'], [banner, region, channel] FROM feed_rows
