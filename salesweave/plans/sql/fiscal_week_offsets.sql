WITH days AS (
    SELECT __source, retail_week_start, count(*) AS row_count, unnest([-26, -1, 0, 1, 13]) AS week_offset
    FROM ({{harmonize_feeds}})
    WHERE retail_week_start IS NOT NULL
    GROUP BY __source, retail_week_start
), moved AS (
    SELECT *, isoyear(retail_week_start) AS y, week(retail_week_start) + week_offset AS w,
           retail_week_start + 7 * week_offset AS day
    FROM days
)
SELECT __source, retail_week_start, week_offset,
       CASE WHEN w < 1 THEN printf('%d%02d', y - 1, greatest(1, w + 52))
            WHEN w > 53 THEN printf('%d%02d', y + 1, (w - 1) % 53 + 1)
            ELSE printf('%d%02d', y, w) END AS fiscal_week,
       printf('%d%02d', isoyear(day), week(day)) AS calendar_week, row_count
FROM moved
