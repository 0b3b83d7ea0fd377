-- One row per delivered cell: raw, cleaned, and parsed but spelled as text.
WITH cells AS (
    SELECT __source AS provider,
           unnest(['retail_week_start', 'upc', 'gtin', 'retailer', 'banner', 'region', 'channel', 'category',
                   'segment', 'brand', 'packsize', 'units', 'net_sales', 'promo_flag']) AS column_name,
           unnest([r.retail_week_start, r.upc, r.gtin, r.retailer, r.banner, r.region, r.channel, r.category,
                   r.segment, r.brand, r.packsize, r.units, r.net_sales, r.promo_flag]) AS raw,
           unnest([h.retail_week_start::VARCHAR, h.upc, h.gtin, h.retailer, h.banner, h.region, h.channel, h.category,
                   h.segment, h.brand, h.packsize, if(h.units = 0, '0', h.units::VARCHAR),
                   if(h.net_sales = 0, '0', h.net_sales::VARCHAR), h.promo_flag::VARCHAR]) AS parsed
    FROM ({{raw_feed_rows}}) r JOIN ({{harmonize_feeds}}) h USING (__source, row_id)
)
SELECT *, nullif(trim(regexp_replace(raw, '[\x00-\x20\x7F\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS cleaned
FROM cells
WHERE provider = 'internal' OR column_name != 'gtin'
