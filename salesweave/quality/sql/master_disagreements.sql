WITH feed_rows AS ({{harmonize_feeds}}), claims AS (
    UNPIVOT (SELECT upc AS master_key, __source, brand, segment, category, packsize FROM feed_rows)
    ON brand, segment, category, packsize
), outlet_claims AS (
    UNPIVOT (SELECT retailer, __source, banner, region, channel FROM feed_rows) ON banner, region, channel
), listed AS (
    UNPIVOT (SELECT upc AS master_key, row_id, brand, segment, category, packsize FROM ({{clean_products}}))
    ON brand, segment, category, packsize
), outlets_listed AS (
    UNPIVOT (SELECT retailer, row_id, banner, region, channel FROM ({{clean_customers}})) ON banner, region, channel
), accepted AS (
    SELECT master_key, name, list(value ORDER BY row_id) AS master_values
    FROM (FROM listed UNION ALL FROM outlets_listed)
    GROUP BY ALL
)
SELECT name AS attribute, master_key, __source, value AS feed_value, master_values[1] AS master_value,
       count(*) AS row_count
FROM (FROM claims UNION ALL FROM outlet_claims) JOIN accepted USING (master_key, name)
WHERE NOT list_contains(master_values, value)
GROUP BY ALL
