WITH paired AS ({{default_pairings}}),
     curated AS (SELECT * FROM paired WHERE place = 1 AND rejection_reason IS NULL),
     summary AS ({{default_summary}}),
     loaded AS (
         SELECT scope, count(row_id) AS row_count, count(DISTINCT __source_file) AS file_count
         FROM (VALUES ('internal'), ('circana'), ('nielsen')) providers(scope)
         LEFT JOIN ({{raw_feed_rows}}) ON scope = __source
         GROUP BY scope
     )
SELECT 'rows_loaded' AS metric, scope, row_count AS n FROM loaded
UNION ALL SELECT 'files_loaded', scope, file_count FROM loaded
UNION ALL SELECT 'joined', 'all', count(*) FROM paired
UNION ALL SELECT 'dropped', 'all', count(*) FROM paired WHERE place > 1
UNION ALL SELECT 'rejected', 'all', count(rejection_reason) FROM paired WHERE place = 1
UNION ALL SELECT 'curated', 'all', count(*) FROM curated
UNION ALL SELECT 'aggregated', 'all', count(*) FROM summary
UNION ALL SELECT 'curated_written', fiscal_week, count(*) FROM curated GROUP BY fiscal_week
UNION ALL SELECT 'aggregate_written', fiscal_week, count(*) FROM summary GROUP BY fiscal_week
