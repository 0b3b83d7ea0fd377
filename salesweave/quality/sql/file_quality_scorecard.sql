WITH files AS (
    SELECT __source, __source_file, count(DISTINCT row_id) AS input_rows,
           count(DISTINCT row_id) FILTER (fiscal_week != yearweek(retail_week_start)::VARCHAR) AS week_conflicts,
           count(*) FILTER (place = 1 AND rejection_reason IS NULL) AS curated_rows,
           count(rejection_reason) FILTER (place = 1) AS rejected_rows,
           count(*) FILTER (place = 1 AND rejection_reason LIKE 'missing%') AS missing_required_rows,
           count(*) FILTER (place = 1 AND rejection_reason LIKE '%negative%') AS negative_value_rows
    FROM ({{default_pairings}})
    GROUP BY ALL
)
SELECT *, rejected_rows / nullif(curated_rows + rejected_rows, 0) AS reject_rate,
       sum(rejected_rows) OVER provider / nullif(sum(curated_rows + rejected_rows) OVER provider, 0)
           AS provider_reject_rate
FROM files
WINDOW provider AS (PARTITION BY __source)
