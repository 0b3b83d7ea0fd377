-- One cleaned, typed row per feed row.
WITH cleaned AS (
    SELECT __source, row_id, __source_file, arrived_at, flow_type, remark, promo_flag IS NOT NULL AS has_flag,
           nullif(trim(regexp_replace(COLUMNS(* EXCLUDE (__source, row_id, __source_file, arrived_at, flow_type, remark)),
                                      '[\x00-\x20\x7F\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS "\0"
    FROM ({{raw_feed_rows}})
), dated AS (
    SELECT *, CASE
        WHEN regexp_matches(retail_week_start, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match(retail_week_start, '\d{4}-\d\d?-\d\d?([ T].*)?')
            THEN try_strptime(regexp_extract(retail_week_start, '^[\d-]+'), '%Y-%m-%d')
        WHEN regexp_full_match(retail_week_start, '\d\d?/\d\d?/\d{4}') THEN try_strptime(retail_week_start, '%m/%d/%Y')
        WHEN regexp_full_match(retail_week_start, '\d{8}') THEN try_strptime(retail_week_start, '%Y%m%d')
        WHEN regexp_full_match(retail_week_start, '\d{4}/\d\d?/\d\d?') THEN try_strptime(retail_week_start, '%Y/%m/%d')
    END::DATE AS day
    FROM cleaned
)
SELECT __source, row_id, __source_file, arrived_at, day AS retail_week_start,
       coalesce(fiscal_week, yearweek(day)::VARCHAR) AS fiscal_week,
       upc, gtin, retailer, banner, region, channel, category, segment, brand, packsize,
       CASE WHEN regexp_full_match(COLUMNS(['units', 'net_sales']), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
            THEN try_cast(COLUMNS(['units', 'net_sales']) AS DOUBLE) END AS "\0",
       CASE WHEN has_flag THEN coalesce(lower(promo_flag) IN ('1', 't', 'true', 'y', 'yes'), false) END AS promo_flag,
       flow_type, remark
FROM dated
